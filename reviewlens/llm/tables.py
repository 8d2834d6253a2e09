"""Reading input tables, storing intermediate ones, and walking over rows inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.joins import broadcast_if_small
from reviewlens.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so that every later use reads them back.

    A lost executor costs no recomputation beyond its running tasks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id is not among those of dropped.

    Rows without an id stay; rows that share an id stay or go together. The ids
    are stored once. While they are few, each task filters its own rows and no
    text is shuffled.
    """
    ids = dropped.select("doc_id").where("doc_id is not null").distinct()
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(docs.columns)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """label (a number from 0) and text of about `rows` docs of each label, chosen by a hash of doc_id.

    The sample is drawn from labels (doc_id, label) before any text is read, so
    that only its short rows are broadcast and no text is shuffled. Rows
    without an id or a label stay out.
    """
    labels = labels.select("doc_id", F.col("label").cast("long").alias("label")).where("doc_id is not null and label >= 0")
    shares = [v for label, n in labels.groupBy("label").count().collect() for v in (F.lit(label).cast("long"), F.lit(rows / n))]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    chosen = labels.where(draw < F.element_at(F.create_map(*shares), F.col("label"))) if shares else labels
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`.

    Spark hands over thousands of texts at a time. A Python worker that turns
    them all into objects at once keeps much of that memory for its later tasks.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key as one table, from batches that are sorted by these keys."""
    open_rows: list[pa.RecordBatch] = []
    open_key = None
    for batch in batches:
        rows = list(zip(*(batch.column(batch.schema.get_field_index(k)).to_pylist() for k in keys)))
        start = 0
        for end in range(1, len(rows) + 1):
            if end < len(rows) and rows[end] == rows[start]:
                continue
            if open_rows and rows[start] != open_key:
                yield pa.Table.from_batches(open_rows)
                open_rows = []
            open_key = rows[start]
            open_rows.append(batch.slice(start, end - start))
            start = end
    if open_rows:
        yield pa.Table.from_batches(open_rows)
