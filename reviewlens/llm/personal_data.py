"""Personal data: fixed formats, and identifiers found by the contexts that formats appear in.

Matches of the fixed formats are seeds. The words around them are patterns,
and identifier-like tokens that occur between the same words are instances. A
graph of patterns and instances is scored in turns: a pattern by how many of
its instances are of a kind, an instance by its best pattern. Patterns that
enough different seeds confirm then mark instances no format describes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.spans import SPAN, counted, overlaps, written
from reviewlens.llm.tables import read_table, stored

KINDS = ["email", "ip", "card", "phone"]
TURNS = 3
LEAST_SEEDS, LEAST_SCORE = 5, 0.8  # different seeds a pattern needs, and its share of instances of the kind

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
IDENTIFIER = re.compile(r"[^\s,;:()\"']*[0-9@][^\s,;:()\"']*")
WORD_BEFORE, WORD_AFTER = re.compile(r"(\w+\W+\w+)\W*\Z"), re.compile(r"\W*(\w+)")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def local_start(text: str, last: int, at: int) -> int:
    """Where the run of local-part characters before `at` begins, not before `last`; only the run itself is read."""
    size = 64
    while True:
        begin = max(last, at - size)
        kept = len(text[begin:at].rstrip(LOCAL_PART))
        if kept or begin == last:
            return begin + kept
        size *= 2


def formatted(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every match of the fixed formats, by kind and start."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = local_start(text, last, at)
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            spans.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    if DIGIT.search(text):
        spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *match.span()))
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def contexts(text: str, start: int, end: int) -> list[str]:
    """The two words before a span and the word after it, lower-cased."""
    before, after = WORD_BEFORE.search(text, max(0, start - 60), start), WORD_AFTER.match(text, end, end + 30)
    found = ["<" + " ".join(re.findall(r"\w+", before[1].lower()))] if before else []
    return found + [">" + after[1].lower()] if after else found


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge = pa.struct([("pattern", pa.string()), ("instance", pa.int64()), ("seed", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        found, edges = [], []
        for text in batch.column(1).to_pylist():
            text = text or ""
            spans = formatted(text)
            marked = spans + [(None, *m.span()) for m in IDENTIFIER.finditer(text) if len(m[0]) > 5 and not overlaps(*m.span(), spans)] \
                if spans or "@" in text or DIGIT.search(text) else []
            found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            edges.append([{"pattern": p, "instance": xxhash.xxh3_64_intdigest(text[a:b]) - (1 << 63), "seed": k, "start": a, "end": b}
                          for k, a, b in marked for p in contexts(text, a, b)])
        yield pa.record_batch({"doc_id": batch.column(0), "base": pa.array(found, pa.list_(span)), "edges": pa.array(edges, pa.list_(edge))})


def confident_patterns(edges: DataFrame) -> DataFrame:
    """(pattern, kind, score) of patterns that mark identifiers of one kind.

    edges has pattern, instance and seed (the kind, or null). A pattern's score
    for a kind is the mean over its different instances; a seed counts 1, any
    other instance the best score that its patterns gave it in the turn before.
    """
    edges = stored(edges.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")))
    scores = [F.when(F.col("seed") == k, 1.0).otherwise(0.0).alias(f"s{k}") for k in range(len(KINDS))]
    instances = edges.select("pattern", "instance", "seed", *scores)
    for turn in range(TURNS):
        patterns = instances.groupBy("pattern").agg(F.count("seed").alias("seeds"), *[F.avg(f"s{k}").alias(f"p{k}") for k in range(len(KINDS))])
        patterns = stored(patterns.where(F.col("seeds") >= LEAST_SEEDS))
        if turn < TURNS - 1:
            best = edges.where("seed is null").join(patterns, "pattern").groupBy("instance").agg(*[F.max(f"p{k}").alias(f"b{k}") for k in range(len(KINDS))])
            instances = edges.join(best, "instance", "left").select("pattern", "instance", "seed", *[
                F.when(F.col("seed") == k, 1.0).when(F.col("seed").isNull(), F.coalesce(f"b{k}", F.lit(0.0))).otherwise(0.0).alias(f"s{k}")
                for k in range(len(KINDS))])
    best = F.greatest(*[F.col(f"p{k}") for k in range(len(KINDS))])
    kind = F.coalesce(*[F.when(F.col(f"p{k}") == best, k) for k in range(len(KINDS))])
    return patterns.select("pattern", kind.alias("kind"), best.alias("score")).where(F.col("score") >= LEAST_SCORE)


def personal_data(docs: DataFrame) -> DataFrame:
    """The spans of personal data in each row of docs (doc_id, text).

    Returns doc_id; n_email, n_ip, n_card and n_phone, the matches of the fixed
    formats; base_sha256, a digest of these spans; and spans, all spans with
    those found by context, as `kind:start:end` in characters, by kind and
    start. Null texts count as empty and have no spans. Rows without an id get
    the fixed formats only. An empty table gives no rows.
    """
    found = stored(docs.select("doc_id", "text").mapInArrow(
        _find, f"doc_id long, base array<{SPAN}>, edges array<struct<pattern:string,instance:long,seed:int,start:long,end:long>>"))
    edges = found.select("doc_id", F.inline("edges"))
    added = (edges.where("seed is null").join(confident_patterns(edges.select("pattern", "instance", "seed")), "pattern")
             .groupBy("doc_id", "start", "end").agg(F.max_by("kind", "score").alias("kind"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    every = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>"))))
    return found.join(added, "doc_id", "left").select(
        "doc_id", *[counted("base", k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(written("base", KINDS), 256).alias("base_sha256"), written(every, KINDS).alias("spans"))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document."""
    return personal_data(read_table(spark, tables_dir, "documents"))
