"""Removing everything that given users wrote, from every table that holds reviews.

A row belongs to the user it names. A row that names nobody, such as the event
that deletes a review, belongs to every user named by a row with the same
review_id in any of the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.joins import broadcast_if_small, semi_join
from reviewlens.session import ensure_checkpoint_dir

NAMELESS = "coalesce(user_id, '') = ''"


class RemainingRowsError(RuntimeError):
    """Raised when a written table still holds rows of a user who asked for erasure."""


def _ids(tables: dict[str, DataFrame]) -> DataFrame:
    """table (its name), review_id and user_id of every row."""
    return reduce(DataFrame.union, [t.select(F.lit(name).alias("table"), "review_id", "user_id") for name, t in tables.items()])


def authors(tables: dict[str, DataFrame]) -> DataFrame:
    """The distinct pairs of review_id and user_id that any table names, for reviews that also have a row that names nobody."""
    rows = _ids(tables)
    return semi_join(rows.where("user_id != ''").select("review_id", "user_id"), rows.where(NAMELESS), "review_id").distinct()


def owned_rows(rows: DataFrame, written_by: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """`rows`, each once for every user to whom it belongs, with that user_id.

    `written_by` holds the authors of reviews; with `users`, it should name no
    others, and only rows of these are returned.
    """
    named = rows.where("user_id != ''")
    if users is not None:
        named = named.join(users, "user_id", "left_semi").select(rows.columns)
    return named.union(rows.where(NAMELESS).drop("user_id").join(written_by, "review_id").select(rows.columns))


def receipts(tables: dict[str, DataFrame], requests: DataFrame, written_by: DataFrame) -> DataFrame:
    """One row per requesting user: how many rows of each table, in a column of its name, belong to them."""
    counts = owned_rows(_ids(tables), written_by, requests).groupBy("user_id").agg(
        *[F.count(F.when(F.col("table") == name, 1)).alias(name) for name in tables])
    return requests.join(counts, "user_id", "left").select("user_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in tables])


def erase_reviewers_job(tables: dict[str, DataFrame], requests: DataFrame, output_dir: str) -> DataFrame:
    """Write each table to `output_dir/<name>` without the rows that belong to a user of `requests` (user_id).

    All other rows stay as they are, repeats included, and in their order while
    the ids to erase are few enough to broadcast. The written tables are then
    searched for rows of these users; if any is left, the job fails and gives
    no receipts. Returns the receipts, also written to `output_dir/receipts`:
    user_id and a column per table with the number of removed rows. Requests by
    nobody (null or '') are ignored, repeated ones count once.
    """
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    users = broadcast_if_small(requests.select("user_id").where("user_id != ''").distinct())
    written_by = broadcast_if_small(authors(tables).join(users, "user_id", "left_semi").select("review_id", "user_id"))
    # A row is erased for the user it names or, if it names nobody, for its review; so it is looked up once.
    erased = broadcast_if_small(users.select(F.concat(F.lit("user "), "user_id").alias("erased")).union(
        written_by.select(F.concat(F.lit("review "), "review_id")).distinct()))
    for name, table in tables.items():
        kept = table.join(erased, F.expr(f"if({NAMELESS}, concat('review ', review_id), concat('user ', user_id)) = erased"), "left_anti")
        kept.select(table.columns).write.parquet(f"{output_dir}/{name}")
    written = {name: spark.read.parquet(f"{output_dir}/{name}") for name in tables}
    left = owned_rows(_ids(written), written_by, users).first()
    if left:
        raise RemainingRowsError(f"{output_dir}/{left.table} still holds rows of users who asked for erasure")
    receipts(tables, users, written_by).write.parquet(f"{output_dir}/receipts")
    return spark.read.parquet(f"{output_dir}/receipts")
