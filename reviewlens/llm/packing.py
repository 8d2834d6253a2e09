"""Packing documents into training sequences with related documents side by side.

Documents are ordered by a min-hash of their weightiest terms and cut into
shards, so that related ones tend to meet at every size of the input. Each shard
has its own inverted index of token ids, weighted by BM25 with the term
frequencies of all documents. A window starts with a seed document; the index returns the
seed's unused neighbours, best first, which fill it up. The document that
crosses the end of the window is cut there, and its rest seeds the next one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import read_table, small_batches, stored
from reviewlens.llm.tokens import word_tokenizer
from reviewlens.llm.words import mix

WINDOW = 4096
END_ID = 2
SHARD_DOCUMENTS, SHARD_TOKENS = 2000, 2_500_000  # an index closes at either; a task builds one after the other
SHARDS_IN_TASK = 16
QUERY_TERMS = 16
SIGNATURE_TERMS = 4
K1, B = 1.2, 0.75
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def term_rarity(holders: np.ndarray, documents: int) -> np.ndarray:
    """BM25's weight of terms that so many of the documents hold."""
    return np.log1p((documents - holders + 0.5) / (holders + 0.5))


def term_weights(rarity: np.ndarray, times: np.ndarray, relative_length: np.ndarray | float) -> np.ndarray:
    """BM25 weights of terms that occur so many times in documents of this length, as a multiple of the mean."""
    return rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * relative_length))


def signature(ids: np.ndarray, rarity: np.ndarray, mean_length: float) -> bytes:
    """The smallest hashes of the document's weightiest terms, in order.

    The more of these terms two documents share, the likelier their signatures start alike.
    """
    ids = np.sort(ids, kind="stable")  # a radix sort for numbers of 16 bits
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    terms, times = ids[starts], np.diff(starts, append=len(ids))
    weights = term_weights(rarity[terms], times, len(ids) / mean_length)
    terms = terms[np.argsort(-weights, kind="stable")[:QUERY_TERMS]]
    return np.sort(mix(terms.astype(np.uint64)) >> np.uint64(32))[:SIGNATURE_TERMS].astype(">u4").tobytes()


class Index:
    """A BM25 inverted index over documents given as arrays of token ids.

    They can be part of a larger collection, given by the rarity of each token
    id and the mean length of its documents.
    """

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray | None = None, mean_length: float | None = None):
        sizes = np.array([len(d) for d in docs], np.int64)
        # One number for each token's id and document, as small as it can be: an index takes most of a task's memory.
        entries = np.concatenate(docs).astype(np.min_scalar_type((max(int(d.max()) for d in docs) + 1) * len(docs)))
        entries *= entries.dtype.type(len(docs))
        entries += np.repeat(np.arange(len(docs), dtype=entries.dtype), sizes)
        entries.sort()
        firsts = np.flatnonzero(np.append(True, entries[1:] != entries[:-1]))
        times = np.diff(firsts, append=len(entries)).astype(np.float32)
        terms, self.docs = np.divmod(entries[firsts], entries.dtype.type(len(docs)))
        starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])).astype(np.int32)
        holders = np.diff(starts, append=np.int32(len(terms)))
        rare = term_rarity(holders, len(docs)) if rarity is None else rarity[terms[starts]]
        lengths = (sizes / (mean_length or sizes.mean())).astype(np.float32)
        self.weights = term_weights(np.repeat(rare.astype(np.float32), holders), times, lengths[self.docs])
        self.term_starts, self.term_ends = np.repeat(starts, holders), np.repeat(starts + holders, holders)
        by_weight = np.argsort(-self.weights, kind="stable")
        by_doc = by_weight[np.argsort(self.docs[by_weight].astype(np.min_scalar_type(len(docs))), kind="stable")]
        ends = np.cumsum(np.bincount(self.docs, minlength=len(docs)))
        self.queries = [by_doc[a : min(a + QUERY_TERMS, b)].copy() for a, b in zip([0, *ends], ends)]

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """All unused documents that share any of the seed's weightiest terms, best first."""
        scores = np.zeros(len(unused))
        for entry in self.queries[seed]:
            part = slice(self.term_starts[entry], self.term_ends[entry])
            scores[self.docs[part]] += self.weights[part]
        found = np.flatnonzero(scores * unused > 0)
        return found[np.argsort(-scores[found], kind="stable")]


def reading_order(index: Index, docs: list[np.ndarray], window: int) -> Iterator[int]:
    """Every document once: each window's seed followed by its neighbours until the window is full."""
    unused, filled = np.ones(len(docs), bool), 0
    for first in range(len(docs)):
        seed = first
        while unused[seed]:
            unused[seed] = False
            yield seed
            filled += len(docs[seed])
            last = seed
            for doc in index.neighbours(seed, unused) if filled % window else ():
                if filled // window != (filled + len(docs[doc])) // window:
                    last = doc  # it crosses the end of the window and seeds the next one
                    break
                unused[doc] = False
                yield doc
                filled += len(docs[doc])
            seed = last


def sequence_lengths(total: int, window: int) -> list[int]:
    """Full windows, then the rest as powers of two, which need no padding."""
    rest = total % window
    return [window] * (total // window) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def _shards(batches: Iterable[pa.RecordBatch], kind: np.dtype) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Names and token ids of neighbouring rows, as many as one index may hold."""
    names, docs, tokens = [], [], 0
    for batch in small_batches(batches):
        for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            names.append(name)
            docs.append(np.frombuffer(ids, kind))
            tokens += len(docs[-1])
            if len(docs) == SHARD_DOCUMENTS or tokens >= SHARD_TOKENS:
                yield names, docs
                names, docs, tokens = [], [], 0
    if docs:
        yield names, docs


def _pack(window: int, kind: np.dtype, rarity: np.ndarray, mean_length: float):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        for names, docs in _shards(batches, kind):
            lengths, rows, offset = iter(sequence_lengths(sum(map(len, docs)), window)), [], 0
            room = next(lengths)
            for doc in reading_order(Index(docs, rarity, mean_length), docs, window):
                ids, start = docs[doc].astype("<u4"), 0
                while start < len(ids):
                    length = min(len(ids) - start, room - offset)
                    rows.append((names[doc], start, length, zlib.crc32(ids[start : start + length]), len(ids), sequence, offset))
                    start, offset = start + length, offset + length
                    if offset == room:
                        sequence, offset, room = sequence + 1, 0, next(lengths, 0)
            columns = [c.split()[0] for c in PIECES.split(", ")]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], columns)
    return pack


def _tokenize(path: str, end_id: int):
    """Each row's id and token ids, then a row for every term of the task with the number of rows that hold it."""
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        end, holders = np.array([end_id], tokenizer.kind).tobytes(), np.zeros(max(tokenizer.size, end_id + 1), np.int64)
        for batch in small_batches(batches):
            ids = [found + end for found in tokenizer.encode([t or "" for t in batch.column(1).to_pylist()])]
            for found in ids:
                holders[np.frombuffer(found, tokenizer.kind)] += 1  # once per document, however often it has the id
            yield pa.record_batch({"doc_id": batch.column(0), "ids": pa.array(ids, pa.binary()), "term": pa.nulls(len(ids), pa.int64()), "holders": pa.nulls(len(ids), pa.int64())})
        found = np.flatnonzero(holders)
        yield pa.record_batch({"doc_id": pa.nulls(len(found), pa.int64()), "ids": pa.nulls(len(found), pa.binary()), "term": pa.array(found, pa.int64()), "holders": pa.array(holders[found])})
    return tokenize


def _sign(kind: np.dtype, rarity: np.ndarray, mean_length: float):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            signatures = [signature(np.frombuffer(ids, kind), rarity, mean_length) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "ids": batch.column(1), "signature": pa.array(signatures, pa.binary())})
    return sign


def packed(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut and lay all docs (doc_id, text) into sequences of at most `window` tokens; see PIECES for the columns.

    Each document ends with end_id; a null or empty text is that id alone.
    Every id lies in exactly one piece, and the pieces of a sequence follow
    each other without gaps. Repeated rows are packed as often as they occur.
    An empty table gives no rows.
    """
    tokenizer = word_tokenizer(tokenizer_path)
    kind, terms = tokenizer.kind, max(tokenizer.size, end_id + 1)
    found = stored(docs.select("doc_id", "text").mapInArrow(_tokenize(tokenizer_path, end_id), "doc_id long, ids binary, term long, holders long"))
    tokens = found.where("ids is not null").select("doc_id", "ids")
    documents, size = tokens.agg(F.count("*"), F.sum(F.octet_length("ids"))).first()
    mean_length = (size or 0) / kind.itemsize / max(documents, 1)
    # At most one row per entry of the vocabulary.
    counted = found.where("term is not null").groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    holders = np.zeros(terms, np.int64)
    holders[counted["term"].to_numpy()] = counted["holders"].to_numpy()
    rarity = term_rarity(holders, documents)
    signed = tokens.mapInArrow(_sign(kind, rarity, mean_length), "doc_id long, ids binary, signature binary")
    # The row number splits documents with equal signatures, which can be more than a shard holds.
    order = ["signature", "row"]
    shards = documents // SHARD_DOCUMENTS
    tasks = max(1, shards // SHARDS_IN_TASK, min(shards, docs.sparkSession.sparkContext.defaultParallelism))
    shards = signed.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(tasks, *order)
    return shards.sortWithinPartitions(*order).select("doc_id", "ids").mapInArrow(_pack(window, kind, rarity, mean_length), PIECES)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packed(read_table(spark, tables_dir, "documents"), default_tokenizer())


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """docs as pieces of training sequences."""
    return packed(docs, default_tokenizer())
