"""Exact deduplication: counting quotient filters find repeated fingerprints, bytes decide.

Every partition counts the fingerprints of its texts in quotient filters, one
per fingerprint range. The filters of a range merge without loss, because each
lists its fingerprints in order. Only texts whose fingerprint counts above one
are compared, whole, byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import read_table, small_batches, sorted_groups, stored, without
from reviewlens.operators.joins import broadcast_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class QuotientFilter:
    """Counts of 64-bit fingerprints. The high bits (quotient) say in which run an entry lies, the low ones are stored."""

    quotient_bits: int
    runs: np.ndarray  # entries of each quotient
    remainders: np.ndarray  # in order of quotient, then remainder
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        values, where = np.unique(fingerprints, return_inverse=True)
        bits = max(1, len(values).bit_length() - 1)
        low = np.uint64(64 - bits)
        runs = np.bincount((values >> low).astype(np.int64), minlength=1 << bits).astype(np.uint32)
        return cls(bits, runs, values & ((np.uint64(1) << low) - np.uint64(1)),
                   np.bincount(where, counts, len(values)).astype(np.int64))

    def fingerprints(self) -> np.ndarray:
        quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs)
        return (quotients << np.uint64(64 - self.quotient_bits)) | self.remainders

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls.of(np.concatenate([f.fingerprints() for f in filters]), np.concatenate([f.counts for f in filters]))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = [(t or "").encode().lower() for t in batch.column(1).to_pylist()]  # bytes.lower changes A-Z only
        yield pa.record_batch({
            "doc_id": batch.column(0),
            "text_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
            "fingerprint": pa.array(np.array([xxhash.xxh3_64_intdigest(t) for t in texts], np.uint64).view(np.int64)),
        })


def _partition_filters(shard_bits: int):
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.column(0).to_numpy().view(np.uint64) for b in batches]
        if not parts:
            return
        values = np.sort(np.concatenate(parts))
        shards = (values >> np.uint64(64 - shard_bits)).astype(np.int64)
        for shard in np.unique(shards):
            own = values[slice(*np.searchsorted(shards, [shard, shard + 1]))] << np.uint64(shard_bits)
            f = QuotientFilter.of(own, np.ones(len(own)))
            yield pa.record_batch({
                "shard": pa.array([shard], pa.int64()), "quotient_bits": pa.array([f.quotient_bits], pa.int64()),
                "runs": pa.array([f.runs.tobytes()], pa.binary()), "remainders": pa.array([f.remainders.tobytes()], pa.binary()),
                "counts": pa.array([f.counts.tobytes()], pa.binary()),
            })
    return build


def _repeated(shard_bits: int):
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["shard"]):
            rows = group.to_pylist()
            f = QuotientFilter.merged([
                QuotientFilter(r["quotient_bits"], np.frombuffer(r["runs"], np.uint32), np.frombuffer(r["remainders"], np.uint64),
                               np.frombuffer(r["counts"], np.int64)) for r in rows])
            found = (f.fingerprints()[f.counts > 1] >> np.uint64(shard_bits)) | np.uint64(rows[0]["shard"] << (64 - shard_bits))
            yield pa.record_batch({"fingerprint": pa.array(found.view(np.int64))})
    return merge


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of the long column fingerprint that occur more than once, each once."""
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_bits = max(1, (partitions - 1).bit_length())
    filters = fingerprints.select("fingerprint").mapInArrow(
        _partition_filters(shard_bits), "shard long, quotient_bits long, runs binary, remainders binary, counts binary")
    return filters.repartition("shard").sortWithinPartitions("shard").mapInArrow(_repeated(shard_bits), "fingerprint long")


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each row of docs (doc_id, text): which row stays among those with an equal text.

    Texts are equal when identical after lower-casing A-Z only; a null text
    counts as empty. Of equal texts the largest doc_id stays; null ids are
    smallest. Returns doc_id, keep_id, group_size, kept, text_sha256. An empty
    table gives no rows; columns other than doc_id and text are not read.
    """
    docs = docs.select("doc_id", "text")
    digests = stored(docs.mapInArrow(_digests, "doc_id long, text_sha256 string, fingerprint long"))
    suspects = broadcast_if_small(digests.join(repeated_fingerprints(digests), "fingerprint", "left_semi").select("doc_id"))
    # Grouping by the text itself compares whole texts; copies collapse before the shuffle.
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    classes = (docs.join(suspects, docs.doc_id.eqNullSafe(suspects.doc_id), "left_semi")
               .groupBy(text.alias("text")).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
               .where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return digests.join(classes, "text_sha256", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def copies_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_copies(read_table(spark, tables_dir, "documents"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """docs without the rows whose text another, later row repeats."""
    return without(docs, exact_copies(docs).where("not kept"))
