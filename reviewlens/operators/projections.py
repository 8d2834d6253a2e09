"""Row-wise operators: filters, projections and the category generator.

All are narrow transformations (no shuffle) that Catalyst can fuse with the
scan, so filters and column selections reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.categories import category_items, distinct_category_items
from reviewlens.functions.stars import stars_value


def filter_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose `column` contains `needle` as an exact, case-sensitive substring.

    NULL never matches. `East Palo Alto` contains `Palo Alto`; `palo alto`
    and `Palo  Alto` do not. The plain `contains` predicate is pushed into
    Parquet scans as a StringContains filter.
    """
    return df.where(F.col(column).contains(F.lit(needle)))


def filter_address_contains(businesses: DataFrame, needle: str = "Palo Alto") -> DataFrame:
    """Business rows, repeats kept, whose full_address contains `needle`."""
    return filter_contains(businesses, "full_address", needle)


def numeric_ratings(reviews: DataFrame) -> DataFrame:
    """(business_id, stars FLOAT) of every review with an id and a valid rating.

    Repeats are kept; an empty business_id is kept as ''.
    """
    value = stars_value(F.col("stars"))
    return reviews.select("business_id", value.alias("stars")).where(
        F.col("business_id").isNotNull() & F.col("stars").isNotNull()
    )


def valid_ratings(reviews: DataFrame, key: str) -> DataFrame:
    """(`key`, stars FLOAT) of every review with a non-NULL key and a valid rating."""
    value = stars_value(F.col("stars"))
    return reviews.select(key, value.alias("stars")).where(
        F.col(key).isNotNull() & F.col("stars").isNotNull()
    )


def reviewer_ratings(reviews: DataFrame) -> DataFrame:
    """(user_id, stars) of every review, verbatim: stars stay as written."""
    return reviews.select("user_id", "stars")


def explode_categories(df: DataFrame, column: str = "categories", key: str = "business_id",
                       distinct_per_row: bool = False) -> DataFrame:
    """One (key, category) row per category item of each row.

    Repeated items and repeated rows give repeated output rows unless
    `distinct_per_row` drops the repeats within one list.
    """
    items = distinct_category_items(F.col(column)) if distinct_per_row else category_items(F.col(column))
    return df.select(key, F.explode(items).alias("category"))
