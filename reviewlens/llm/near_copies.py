"""Near-duplicate detection: fast similarity sketches, banding, exact verification.

A sketch holds one minimum per coordinate. Round after round, every shingle of
a document is hashed into one random coordinate, later rounds only filling what
is still empty; after as many rounds as there are coordinates, each round fills
a fixed one from all shingles. So no coordinate stays empty, and the share of
equal coordinates concentrates around the Jaccard similarity. Documents that
agree on a whole band of coordinates are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.tables import read_table, small_batches, sorted_groups, stored, without
from reviewlens.llm.words import MULTIPLIER, WHITE_SPACE, byte_codes, mix, shingles, word_hashes
from reviewlens.operators.joins import broadcast_if_small

CODES = byte_codes(WHITE_SPACE)
BANDS, ROWS = 20, 5  # a pair of similarity 0.8 shares no band with a chance of 0.0004, one of 0.85 of 0.000008
SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
BLOCK_ROWS, BLOCK_BYTES = 1000, 8 << 20  # what one comparison task holds from each side


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingles(word_hashes((text or "").encode(), CODES)[0], size))


def sketch(tokens: np.ndarray, size: int) -> np.ndarray:
    """The fast similarity sketch of a non-empty set of 64-bit tokens."""
    out = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    low = np.uint64((1 << 40) - 1)
    for turn in range(2 * size):
        hashes = mix(tokens + SEEDS[turn])
        if turn < size:
            bins = ((hashes >> np.uint64(40)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(out, bins, (np.uint64(turn) << np.uint64(40)) | (hashes & low))
        elif out[turn - size] == np.iinfo(np.uint64).max:
            out[turn - size] = (np.uint64(turn) << np.uint64(40)) | (hashes & low).min()
        if turn < size and not (out == np.iinfo(np.uint64).max).any():
            break
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One key per band of a sketch; keys of different bands differ."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, ROWS).T:
        keys = mix(keys * MULTIPLIER + column)
    return keys.view(np.int64)


def _signatures(size: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, sets, bands = [], [], []
            for text in batch.column(1).to_pylist():
                tokens = shingle_set(text, size)
                counts.append(len(tokens))
                sets.append(xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None)
                bands.append(band_keys(sketch(tokens, BANDS * ROWS)) if len(tokens) else None)
            yield pa.record_batch({"doc_id": batch.column(0), "n_shingles": pa.array(counts, pa.int64()),
                                   "set_hash": pa.array(sets, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})
    return sign


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) of sets with 100 * intersection >= percent * union, from exact intersection sizes."""
    sizes = np.array([len(s) for s in sets], np.int64)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[token] > 1
    owner, token = np.repeat(np.arange(len(sets)), sizes)[shared], token[shared]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    column = np.cumsum(np.diff(token, prepend=-1) != 0) - 1
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    i, j = np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common), 1))
    return i, j


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Of the pairs, as few as connect what they connect."""
    root, out = list(range(n)), []
    for a, b in zip(i.tolist(), j.tolist()):
        x, y = a, b
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[max(x, y)] = min(x, y)
            out.append((a, b))
    return out


def _links(size: int, percent: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in sorted_groups(batches, ["bucket", "block"]):
            ids = group.column("doc_id").to_pylist()
            pairs = similar_pairs([shingle_set(t, size) for t in group.column("text").to_pylist()], percent)
            for x, y in _forest(*pairs, len(ids)):
                a.append(ids[x])
                b.append(ids[y])
        yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return link


def _comparison_blocks(classes: DataFrame) -> DataFrame:
    """(doc_id, bucket, block): which documents to compare with each other.

    Bands that gather the same documents count once. A bucket too large for
    one task is dealt into k parts, and each pair of parts makes a block.
    """
    members = classes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum(F.col("n_shingles") * 8).alias("bytes"),
        F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("who")).where("size > 1")
    chosen = buckets.groupBy("size", "bytes", "who").agg(F.min("bucket").alias("bucket"))
    parts = F.ceil(F.greatest(F.col("size") / BLOCK_ROWS, F.col("bytes") / BLOCK_BYTES)).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda other: F.least(other, part).cast("long") * F.col("parts") + F.greatest(other, part))
    return members.join(chosen.select("bucket", parts.alias("parts")), "bucket").select(
        "doc_id", "bucket", F.explode(blocks).alias("block"))


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """For each row of docs (doc_id, text): its component of near-duplicates.

    Words are runs of characters other than space and U+0009 to U+000D, with
    A-Z lower-cased. Two documents are linked when their sets of distinct
    shingles satisfy 100 * intersection >= percent * union; a text with fewer
    words than a shingle is one shingle. Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links) and kept
    (doc_id = component_id). Null, empty and blank texts have no shingles and
    stay alone, as do rows without an id. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, set_hash binary, bands array<long>"))
    # Documents with the same set are one class, whose smallest doc_id stands for all.
    classes = stored(signed.where("set_hash is not null and doc_id is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    blocks = broadcast_if_small(_comparison_blocks(classes))
    compared = docs.join(blocks, "doc_id").repartition("bucket", "block").sortWithinPartitions("bucket", "block")
    links = compared.mapInArrow(_links(shingle_words, percent), "a long, b long")
    roots = connected_components(links)
    named = classes.join(roots, classes.doc_id == roots.node, "left").select(
        "set_hash", F.coalesce("component", "doc_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.join(named, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_copies_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component over links of three-word shingles and a similarity of 0.85."""
    return near_copies(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """docs with one document of each component of near-duplicates."""
    return without(docs, near_copies(docs).where("not kept"))
