"""Benchmark decontamination: which documents contain a test item, give or take a few words.

An item may differ from a passage by a share of its words. Cut into one piece
more than that error budget, at least one piece must appear unchanged. Exact
piece hits point to the places where Myers' bit-parallel algorithm then
measures the edit distance, counted in words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import read_table, small_batches, without
from reviewlens.llm.words import PUNCTUATION, byte_codes, shingles, word_hashes

CODES = byte_codes(PUNCTUATION)
ERROR_SHARE = 0.2
BLOCK_BYTES = 32 << 20  # of item text that one pass over the documents searches for
SIFT_BITS = 20


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words of a text; ASCII punctuation and white space separate them."""
    return word_hashes((text or "").lower().encode(), CODES)[0]


def edit_distance(item: list[int], passage: list[int]) -> tuple[int, int]:
    """The least edit distance between item and any stretch of passage, and where the first such stretch ends."""
    masks: dict[int, int] = defaultdict(int)
    for k, word in enumerate(item):
        masks[word] |= 1 << k
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rise, fall, distance = every, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(passage, 1):
        equal = masks.get(word, 0)
        carried = (((equal & rise) + rise) ^ rise) | equal
        up, down = fall | ~(carried | rise) & every, rise & carried
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & every, down << 1 & every
        rise, fall = down | ~(equal | fall | up) & every, up & (equal | fall)
        if distance < best[0]:
            best = (distance, end)
    return best


@dataclass
class Pieces:
    """The pieces of one length, sorted by hash, with a bitmap that sifts out most other hashes."""

    hashes: list[int] = field(default_factory=list)
    places: list[tuple[int, int]] = field(default_factory=list)  # item, first word of the piece in it

    def ready(self) -> Pieces:
        order = np.argsort(np.array(self.hashes, np.uint64), kind="stable")
        self.sorted = np.array(self.hashes, np.uint64)[order]
        self.places = [self.places[k] for k in order]
        self.sieve = np.zeros(1 << SIFT_BITS, bool)
        self.sieve[self.sorted >> np.uint64(64 - SIFT_BITS)] = True
        return self


class Matcher:
    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.items, self.pieces = [], defaultdict(Pieces)
        for name, text in items:
            words = words_of(text)
            if not len(words):
                continue
            budget = int(len(words) * error_share)
            cuts = np.linspace(0, len(words), budget + 2).astype(int).tolist()
            for a, b in zip(cuts, cuts[1:]):
                self.pieces[b - a].hashes.append(int(shingles(words[a:b], b - a)[0]))
                self.pieces[b - a].places.append((len(self.items), a))
            self.items.append((name, words.tolist(), budget))
        self.pieces = {length: p.ready() for length, p in self.pieces.items()}

    def matches(self, text: str | None) -> list[tuple[int, int]]:
        """(item, edit distance) for every item within its budget somewhere in the text."""
        words, tried = words_of(text), set()
        best: dict[int, int] = {}
        for length, pieces in self.pieces.items():
            if len(words) < length:
                continue
            runs = shingles(words, length)
            hits = np.flatnonzero(pieces.sieve[runs >> np.uint64(64 - SIFT_BITS)])
            first = np.searchsorted(pieces.sorted, runs[hits])
            end = np.searchsorted(pieces.sorted, runs[hits], "right")
            for hit, a, b in zip(hits[first < end].tolist(), first[first < end].tolist(), end[first < end].tolist()):
                for item, offset in pieces.places[a:b]:
                    name, own, budget = self.items[item]
                    start = hit - offset
                    if best.get(name, 1) == 0 or (item, start) in tried:
                        continue
                    tried.add((item, start))
                    distance, _ = edit_distance(own, words[max(0, start - budget) : start + len(own) + budget].tolist())
                    if distance <= min(budget, best.get(name, budget)):
                        best[name] = distance
        return sorted(best.items(), key=lambda match: (match[0] is None, match[0] or 0))


def _search(shared):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(*shared.value)
        for batch in small_batches(batches):
            found = [(doc, *match) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                     for match in matcher.matches(text)]
            yield pa.record_batch([pa.array([row[k] for row in found], pa.int64()) for k in range(3)], ["doc_id", "item_id", "distance"])
    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """(doc_id, item_id, distance) for every test item that a document contains.

    docs has doc_id and text, benchmark item_id and text. An item counts as
    contained when some stretch of the document is within error_share of the
    item's words, rounded down, in word edits; distance is the least number of
    edits. Null and wordless texts match nothing, rows without an id on either
    side report a null id. Items are searched in blocks of a bounded size, one
    pass over docs each; empty tables give no rows.
    """
    spark = docs.sparkSession
    docs, items = docs.select("doc_id", "text"), benchmark.select("item_id", "text").where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        shared = spark.sparkContext.broadcast(([tuple(r) for r in part.collect()], error_share))
        hits = docs.mapInArrow(_search(shared), "doc_id long, item_id long, distance long")
        found = hits if found is None else found.unionByName(hits)
    return found


def leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """docs without those that contain a benchmark item."""
    return without(docs, benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")))
