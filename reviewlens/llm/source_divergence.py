"""How the vocabulary of each source differs from the other sources of its language.

For each language a CountVectorizer learns the terms that enough documents
hold, and turns every document into its exact sparse vector of counts. Tasks add
up the vectors of a source before anything is shuffled. Two sources are then
compared on the terms that both have; terms that only one has, or neither,
follow from how many there are of each count.

A term's share in a source is p = 1 + floor(10**9 * (count + 2) / (N + 2 V)) for
N occurrences of V terms. The divergence of two shares is
floor((p - q)**2 / (p + q)). All of it is whole-number arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import read_table, stored
from reviewlens.operators.joins import broadcast_if_small
from reviewlens.session import fresh_dir

# For each UTF-8 byte the one it stands for in a term, 0 between terms: ASCII letters, of which A-Z are
# lower-cased, and everything beyond ASCII.
LETTERS = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 0 for b in range(256)], np.uint8)
LEAST_DOCUMENTS = 10
MOST_TERMS = 2**31 - 1  # no limit
TOP_TERMS = 10
FILLER = "0"  # no term can be a digit
PENDING = 1 << 21  # vector entries that a task adds up at a time


def terms(texts: pa.StringArray) -> pa.ListArray:
    """The terms of each text in order."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    letters = LETTERS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    inside = letters != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = ends[:-1][ends[:-1] < len(inside)]
    begins[firsts] = inside[firsts]  # a term does not go on into the next text
    starts, written = np.flatnonzero(begins), np.append(np.int32(0), np.cumsum(inside, dtype=np.int32))
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(written[starts], written[-1])), pa.py_buffer(letters[inside]))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ends).astype(np.int32)), words)


def _split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"source": batch.column(0), "words": terms(batch.column(1))})


def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all parts (keys, numbers) and the sum of each one's numbers."""
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, place, np.concatenate([n for _, n in parts]))
    return keys, sums


def sums(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The parts added up, in few pieces of bounded size; a key can be in more than one."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > PENDING:
            held = [added(held)]
            size = len(held[0][0])
            if 2 * size > PENDING:
                yield held[0]
                held, size = [], 0
    if held:
        yield added(held)


def _sum_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the sparse vectors of each source: source, index, count."""
    sources: dict[str, int] = {}

    def entries() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            indices, values = batch.column(1).field("indices"), batch.column(1).field("values")
            codes = np.array([sources.setdefault(s, len(sources)) for s in batch.column(0).to_pylist()], np.int64)
            yield np.repeat(codes, np.diff(indices.offsets.to_numpy())) << 32 | indices.flatten().to_numpy(), values.flatten().to_numpy().astype(np.int64)

    for keys, counts in sums(entries()):
        names = pa.array(list(sources), pa.string()).take(pa.array(keys >> 32))
        yield pa.record_batch({"source": names, "index": pa.array((keys & 0xFFFFFFFF).astype(np.int32)), "count": pa.array(counts)})


def vocabulary_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Counts (lang, source, index, count) of kept terms of docs (lang, source, text), and those terms as (lang, index, term)."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "languages")
    of = lambda lang: F.concat(F.lit("l"), F.hex(lang))  # names a folder whatever the language is called
    docs = docs.withColumn("of", of("lang"))
    docs.write.partitionBy("of").parquet(folder)
    docs = spark.read.schema(docs.schema).parquet(folder)
    counts = spark.createDataFrame([], "lang string, source string, index int, count long")
    names = spark.createDataFrame([], "lang string, index int, term string")
    # Made-up documents of one filler keep a vocabulary from being empty, which the vectorizer refuses.
    filler = spark.range(least_documents).select(F.array(F.lit(FILLER)).alias("words"))
    for lang in [r.lang for r in docs.select("lang").distinct().collect()]:
        own = docs.where(F.col("of") == of(F.lit(lang))).select("source", "text").mapInArrow(_split, "source string, words array<string>")
        model = CountVectorizer(inputCol="words", outputCol="vector", minDF=float(least_documents), vocabSize=MOST_TERMS).fit(own.select("words").unionByName(filler))
        vocabulary = pa.table({"index": pa.array(range(len(model.vocabulary)), pa.int32()), "term": model.vocabulary})
        names = names.unionByName(spark.createDataFrame(vocabulary).select(F.lit(lang).alias("lang"), "index", "term"))
        vectors = model.transform(own).select("source", "vector").mapInArrow(_sum_vectors, "source string, index int, count long")
        counts = counts.unionByName(vectors.select(F.lit(lang).alias("lang"), "source", "index", "count"))
    return stored(counts.groupBy("lang", "source", "index").agg(F.sum("count").alias("count"))), stored(names.where(F.col("term") != FILLER))


def shares(counts: np.ndarray, totals: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The share of each count, by long division in thousands, so that no number outgrows 64 bits."""
    rest, whole, out = counts + 2, totals + 2 * vocabulary, np.zeros(len(counts), np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _whole_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows again, sorted by language and term, cut only between terms."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        index, lang = table["index"].to_numpy(), table["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
        cut = int(np.argmax((index == index[-1]) & (lang == lang[-1])))
        yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None:
        yield held


def leaders(rows: np.ndarray, most: int) -> np.ndarray:
    """Of rows (source, value, index), those with the greatest values of each source and all that tie with the last of them."""
    rows = rows[:, np.lexsort((-rows[1], rows[0]))]
    last = np.minimum(np.searchsorted(rows[0], rows[0]) + most, np.searchsorted(rows[0], rows[0], "right")) - 1
    return rows[:, rows[1] >= rows[1][last]]


def _compare(top_terms: int):
    """From the rows of each term: what terms that two sources share add to the pair, and the terms that lead in a source."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources: dict[tuple[str, str], int] = {}
        leading = np.zeros((3, 0), np.int64)

        def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal leading
            for table in _whole_terms(batches):
                codes = np.array([sources.setdefault(s, len(sources)) for s in zip(table["lang"].to_pylist(), table["source"].to_pylist())], np.int64)
                index, count, total, vocabulary, everything = (table[c].to_numpy() for c in ("index", "count", "total", "vocabulary", "everything"))
                lang = table["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
                term = np.cumsum((np.diff(index, prepend=-1) != 0) | (np.diff(lang, prepend=-1) != 0)) - 1
                p, absent = shares(count, total, vocabulary), shares(np.zeros_like(count), total, vocabulary)
                whole = np.zeros(len(table), np.int64)
                np.add.at(whole, term, count)
                q = shares(whole[term], everything, vocabulary)
                leading = leaders(np.concatenate([leading, np.stack([codes, divergence(p, q), index])[:, p > q]], 1), top_terms)
                one, step = np.arange(len(table) - 1), 1
                while len(one := one[term[one] == term[one + step]]):
                    two = one + step
                    # Such a term stands in for one that only the first source has and one that only the second has.
                    yield codes[one] << 32 | codes[two], (divergence(p[one], p[two]) - divergence(p[one], absent[two])
                                                          - divergence(absent[one], p[two]) + divergence(absent[one], absent[two]))
                    step += 1
                    one = one[one + step < len(table)]

        def batch_of(first: np.ndarray, items: list, indices: list, values: np.ndarray) -> pa.RecordBatch:
            lang, source = zip(*(names[c] for c in first.tolist())) if len(first) else ((), ())
            return pa.record_batch([pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(items, pa.string()), pa.array(indices, pa.int32()),
                                    pa.array(values)], ["lang", "source", "item", "index", "value"])

        for keys, values in sums(pairs()):
            names = list(sources)
            yield batch_of(keys >> 32, [names[c][1] for c in (keys & 0xFFFFFFFF).tolist()], [None] * len(keys), values)
        names = list(sources)
        yield batch_of(leading[0], [None] * len(leading[0]), leading[2].tolist(), leading[1])
    return compare


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Every source of docs (text, lang, source) against the others, and the terms that mark it out.

    Returns lang, source, part, item, value and rank. Part "pair" has a row for
    each other source of the language with the divergence summed over all
    terms; part "term" the top terms that the source uses more than its language
    does. Greatest values come first, ties by item. Null values count as empty
    ones; repeated rows are documents of their own; an empty table gives no
    rows. Sources without any kept term still take part.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts, names = vocabulary_counts(docs, least_documents)
    sizes = names.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["total", "vocabulary"])
    groups = stored(groups.withColumn("everything", F.sum("total").over(Window.partitionBy("lang"))))

    compared = stored(counts.join(broadcast_if_small(groups), ["lang", "source"]).repartition("lang", "index").sortWithinPartitions("lang", "index")
                      .mapInArrow(_compare(top_terms), "lang string, source string, item string, index int, value long"))

    # Every pair as if the sources had no term in common: terms of each count in one of them, and those in neither.
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("other_total"))
    held = counts.groupBy("lang", "source", "count").agg(F.count("*").alias("terms")).unionByName(
        groups.where("vocabulary > 0").select("lang", "source", F.lit(0).cast("long").alias("count"), F.lit(None).cast("long").alias("terms")))
    share = lambda count, total: f"(1 + 1000000000BD * (cast({count} as decimal(20,0)) + 2) div (cast({total} as decimal(20,0)) + 2 * vocabulary))"
    apart = lambda p, q: f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"
    alone = (held.join(groups, ["lang", "source"]).join(other, "lang").where("source != item")
             .selectExpr("*", f"{share('count', 'total')} as p", f"{share('0', 'total')} as absent", f"{share('0', 'other_total')} as q")
             .selectExpr("lang", "source", "item", f"coalesce(terms * ({apart('p', 'q')} - {apart('absent', 'q')}), 0) as one_sided",
                         f"if(terms is null, vocabulary * {apart('absent', 'q')}, 0) as neither"))
    swapped = ["lang", F.col("item").alias("source"), F.col("source").alias("item")]
    common = compared.where("item is not null")
    pairs = (alone.select("lang", "source", "item", (F.col("one_sided") + F.col("neither")).alias("value"))
             .unionByName(alone.select(*swapped, F.col("one_sided").alias("value")))
             .unionByName(common.select("lang", "source", "item", "value")).unionByName(common.select(*swapped, "value"))
             .unionByName(groups.join(other, "lang").where("source != item").select("lang", "source", "item", F.lit(0).cast("long").alias("value")))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    leading = compared.where("item is null").join(names, ["lang", "index"]).select("lang", "source", F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns)
            .unionByName(leading.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top_terms).select(columns)))


def divergence_of_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source of the documents against the others of its language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
