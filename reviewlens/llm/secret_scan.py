"""Secrets: fixed formats, and random strings told from ordinary identifiers by two character models.

Both models are Markov chains over character pairs. One learns from the values
that the fixed formats find, the other from all other long tokens. A token
whose log-likelihood ratio is high enough counts as a secret too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.spans import SPAN, counted, overlaps, written
from reviewlens.llm.tables import read_table, stored

KINDS = ["assign", "access", "hex", "random"]
NAMES = ["password", "passwd", "secret", "token", "apikey", "api_key"]
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
LEAST_RATIO, LEAST_PER_PAIR = 14.0, 0.6  # natural logarithms: of the whole token, and per character pair
SMOOTHING = 500  # pairs; enough that a few random strings among the ordinary tokens do not pass for ordinary
ASSUMED = 200  # pairs that both models assume to have seen, of any token characters alike
TOKEN_CHARACTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def formatted(text: str, lower: str) -> tuple[list[tuple[int, int, int]], list[str]]:
    """(kind, start, end) of every match of the fixed formats, by start and kind, and their secret values."""
    found = []
    if any(name in lower for name in NAMES):
        found += [((0, *m.span()), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [((1, *m.span()), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [((2, *m.span()), m[0]) for m in HEX.finditer(text)]
    found.sort(key=lambda f: (f[0][1], f[0][0]))
    return [span for span, _ in found], [value for _, value in found]


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    token = pa.struct([("start", pa.int64()), ("value", pa.string())])
    for batch in batches:
        rows = []
        for text in batch.column(1).to_pylist():
            text = text or ""
            long = [(m.start(), m[0]) for m in LONG.finditer(text)]
            spans, values = formatted(text, text.lower())
            rows.append(([{"kind": k, "start": a, "end": b} for k, a, b in spans], values,
                         [{"start": a, "value": v} for a, v in long if not overlaps(a, a + len(v), spans)]))
        base, values, others = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch({"doc_id": batch.column(0), "base": pa.array(base, pa.list_(span)),
                               "secrets": pa.array(values, pa.list_(pa.string())), "others": pa.array(others, pa.list_(token))})


def pairs_of(value: str) -> np.ndarray:
    """Each character and its successor as one number below 2**14."""
    codes = np.frombuffer(value.encode("ascii", "replace"), np.uint8).astype(np.int64)
    return codes[:-1] * 128 + codes[1:]


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << 14), np.int64)
    for batch in batches:
        for kind, column in enumerate(batch.columns):
            for values in column.to_pylist():
                for value in values:
                    np.add.at(counts[kind], pairs_of(value), 1)
    kind, pair = np.nonzero(counts)
    yield pa.record_batch({"kind": pa.array(kind, pa.int64()), "pair": pa.array(pair, pa.int64()), "count": pa.array(counts[kind, pair])})


def pair_ratios(counts: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of every character pair from its counts in secrets and in other tokens.

    Without any counts both models call all token characters equally likely, so
    that secrets differ from what they have seen of ordinary tokens at every size.
    """
    table = counts.reshape(2, 128, 128) + 0.0
    alike = np.full(128, 1e-4)
    alike[list(TOKEN_CHARACTERS)] = 1 / len(TOKEN_CHARACTERS)
    follow = (table.sum(1, keepdims=True) + ASSUMED * alike) / (table.sum((1, 2), keepdims=True) + ASSUMED)
    chance = (table + SMOOTHING * follow) / (table.sum(2, keepdims=True) + SMOOTHING)
    return np.log(chance[0] / chance[1]).ravel()


def _score(shared):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            ratios, added = shared.value, []
            for tokens in batch.column(2).to_pylist():
                own = [(t, ratios[pairs_of(t["value"])]) for t in tokens]
                added.append([{"kind": 3, "start": t["start"], "end": t["start"] + len(t["value"])}
                              for t, r in own if r.sum() >= LEAST_RATIO and r.mean() >= LEAST_PER_PAIR])
            yield pa.record_batch({"doc_id": batch.column(0), "base": batch.column(1), "added": pa.array(added, pa.list_(span))})
    return score


def secrets(docs: DataFrame) -> DataFrame:
    """The secrets in each row of docs (doc_id, text).

    Returns doc_id; n_assign, n_access and n_hex, the matches of the fixed
    formats; base_sha256, a digest of these spans; and spans, all spans with
    the random strings, as `kind:start:end` in characters, by start and kind.
    Null texts count as empty. An empty table gives no rows.
    """
    spark = docs.sparkSession
    found = stored(docs.select("doc_id", "text").mapInArrow(
        _find, f"doc_id long, base array<{SPAN}>, secrets array<string>, others array<struct<start:long,value:string>>"))
    counted_pairs = (found.select("secrets", F.col("others.value").alias("others")).mapInArrow(_count_pairs, "kind long, pair long, count long")
                     .groupBy("kind", "pair").agg(F.sum("count")).collect())  # at most 2 * 2**14 rows
    counts = np.zeros((2, 1 << 14))
    for kind, pair, count in counted_pairs:
        counts[kind, pair] = count
    shared = spark.sparkContext.broadcast(pair_ratios(counts))
    scored = found.select("doc_id", "base", "others").mapInArrow(_score(shared), f"doc_id long, base array<{SPAN}>, added array<{SPAN}>")
    by_start = F.transform(F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"], s["kind"], s["end"]))),
                           lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return scored.select("doc_id", *[counted("base", k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])],
                         F.sha2(written("base", KINDS), 256).alias("base_sha256"), written(by_start, KINDS).alias("spans"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document."""
    return secrets(read_table(spark, tables_dir, "documents"))
