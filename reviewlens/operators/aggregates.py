"""Grouped aggregates.

Every aggregate here is decomposable (count, sum, max), so Spark computes a
partial aggregate in each map task before the shuffle: a key that holds a
third of all rows still sends one partial row per task, not all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, column: str, drop_null: bool = True) -> DataFrame:
    """Each distinct value of `column` once, compared by exact bytes."""
    selected = df.select(column)
    if drop_null:
        selected = selected.where(F.col(column).isNotNull())
    return selected.distinct()


def average_by_key(df: DataFrame, key: str, value: str = "stars",
                   count_name: str = "review_count", avg_name: str = "avg_rating") -> DataFrame:
    """Per key: the row count and the mean of `value` as a 32-bit float.

    The mean is summed in double precision and rounded to FLOAT once. For
    ratings that are whole or half stars the double sum is exact, so the
    result is the correctly rounded single-precision mean, whatever the
    row order or partitioning.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(value).cast("float").alias(avg_name),
    )


def one_row_per_key(df: DataFrame, key: str = "business_id",
                    columns: tuple[str, ...] = ("full_address", "categories")) -> DataFrame:
    """Collapse rows sharing `key` to one whole row.

    The greatest `columns` tuple by bytes wins, a NULL field being lowest, so
    exact repeats collapse and conflicting records resolve the same way on
    every run.
    """
    best = df.groupBy(key).agg(F.max(F.struct(*columns)).alias("_best"))
    return best.select(key, *[F.col("_best")[c].alias(c) for c in columns])


def result_size(df: DataFrame, label: str = "Tree Map Size = ") -> DataFrame:
    """One row: `label` and the number of rows of `df` as a FLOAT."""
    return df.agg(F.count(F.lit(1)).cast("float").alias("size")).select(
        F.lit(label).alias("label"), "size"
    )
