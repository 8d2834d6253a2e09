"""Readers for the raw `::`-delimited business, review and rating files.

The files have no header, quoting or escaping: every line is one record whose
fields sit at fixed positions. The readers split lines with built-in column
functions (see `reviewlens.functions.text.split_fields`), so a text scan feeds
straight into generated code. They never raise on a malformed line; missing
fields come back as NULL and the jobs decide what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.stars import stars_value
from reviewlens.functions.text import FIELD_SEPARATOR, field_array, field_at, split_fields

BUSINESS_FIELDS = ("business_id", "full_address", "categories")
REVIEW_FIELDS = ("review_id", "user_id", "business_id", "stars")
RATING_FIELDS = ("business_id", "avg_rating")

LINE = "line"


def read_lines(spark: SparkSession, path: str | list[str], line_sep: str = "\n") -> DataFrame:
    """Text files as one row per line, in a column named `line`.

    Lines end at `line_sep` only, so a carriage return before it stays part
    of the line, as the raw files' readers must see it.
    """
    return spark.read.option("lineSep", line_sep).text(path).withColumnRenamed("value", LINE)


def parse_fields(lines: DataFrame, names: tuple[str, ...], sep: str = FIELD_SEPARATOR,
                 keep_line: bool = False) -> DataFrame:
    """Split the `line` column into the named positional fields.

    Each line is split once. The split array is produced by a generator (one
    row per line), which Catalyst does not inline into later filters, so a
    filter on the fields (a quarantine test, say) reuses the split instead of
    repeating it for every field it mentions.
    """
    keep = [F.col(LINE)] if keep_line else []
    split = lines.select(*keep, F.explode(F.array(field_array(F.col(LINE), sep))).alias("_fields"))
    return split.select(*keep, *[field_at(F.col("_fields"), i).alias(n) for i, n in enumerate(names)])


def parse_business_lines(lines: DataFrame, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """business_id, full_address, categories from raw business lines, unvalidated."""
    return parse_fields(lines, BUSINESS_FIELDS, sep)


def parse_review_lines(lines: DataFrame, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """review_id, user_id, business_id, stars (as text) from raw review lines."""
    return parse_fields(lines, REVIEW_FIELDS, sep)


def read_business(spark: SparkSession, path: str | list[str], sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Scan a business file into three text columns."""
    return parse_business_lines(read_lines(spark, path), sep)


def read_reviews(spark: SparkSession, path: str | list[str], sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Scan a review file into four text columns; stars are not parsed."""
    return parse_review_lines(read_lines(spark, path), sep)


def parse_rating_lines(lines: DataFrame, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """business_id and a FLOAT avg_rating from stored `business_id::avg_rating` lines.

    A line whose second field is not a finite number fails the query with an
    error naming the line, because a rating table with a lost row would give
    a wrong result silently.
    """
    business_id, rating = split_fields(F.col(LINE), 2, sep)
    value = stars_value(rating)
    checked = F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("unreadable rating line: "), F.col(LINE)))
    )
    return lines.select(business_id.alias("business_id"), checked.cast("float").alias("avg_rating"))


def read_ratings(spark: SparkSession, path: str | list[str], sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Read a stored `business_id::avg_rating` table back into typed columns."""
    return parse_rating_lines(read_lines(spark, path), sep)
