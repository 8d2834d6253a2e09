"""Top-k and ordering.

A global top-k is `orderBy(...).limit(k)`, which Spark plans as
TakeOrderedAndProject: every task keeps its own k best rows and only those
meet in the final merge, so no full sort or single-task shuffle of the input
happens. A per-group top-k is a `row_number()` window with a `<= k` filter,
which Spark turns into a partial WindowGroupLimit before the shuffle, so a
hot group sends at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import ensure_checkpoint_dir


def rating_order(score: str = "avg_rating", key: str = "business_id") -> list[Column]:
    """Best score first; ties go to the smaller key by bytes (`b10` before `b9`)."""
    return [F.col(score).desc(), F.col(key).asc()]


def top_k_by(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows of `df` in `order`; all rows if there are fewer."""
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*order).limit(k)


def top_k(df: DataFrame, score: str = "avg_rating", key: str = "business_id", k: int = 10) -> DataFrame:
    """The k rows with the highest `score`, ties to the smaller `key` by bytes."""
    return top_k_by(df, k, rating_order(score, key))


def top_k_ranked(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """`top_k_by` with a 1-based rank column numbering the rows in `order`.

    The rank window runs over at most k rows, the output of the top-k.
    """
    best = top_k_by(df, k, order)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: str, k: int, order: list[Column],
                    rank_name: str = "rank") -> DataFrame:
    """The first k rows of every `group` in `order`, numbered from 1."""
    window = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(window)).where(F.col(rank_name) <= k)


def order_by_key(df: DataFrame, key: str) -> DataFrame:
    """`df` ordered by `key` bytes, ascending."""
    return df.orderBy(F.col(key).asc())


def numbered(df: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct non-NULL values of `column`, numbered from 0 in ascending order (text by bytes).

    Numbers sort like the values but take a fraction of the room of long ids
    when rows are shuffled. There may be up to 2**31 values.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    # The upper bits of these ids count the sorted partitions, the lower 33 the rows of one.
    values = values.select(column, F.monotonically_increasing_id().alias("id")).checkpoint()
    part = F.shiftright("id", 33)
    sizes = values.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"))
    return values.join(F.broadcast(starts), part == F.col("part")).select(
        column, (F.col("start") + F.col("id").bitwiseAND((1 << 33) - 1)).cast("int").alias(number))
