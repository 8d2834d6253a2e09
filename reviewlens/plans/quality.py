"""Data-quality reports on the business and review tables.

They find what makes the rating jobs disagree with intuition: reviews of
unknown businesses, businesses nobody reviewed, conflicting business
records, repeated review rows and star texts that do not read as ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.stars import is_valid_stars
from reviewlens.operators.joins import DEFAULT_BROADCAST_BYTES, key_set, semi_join
from reviewlens.plans.sql import stars_value_sql


def orphan_reviews(reviews: DataFrame, businesses: DataFrame,
                   max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Review rows, repeats kept, whose non-NULL business_id no business row has."""
    named = reviews.where(F.col("business_id").isNotNull())
    return semi_join(named, businesses, "business_id", how="left_anti",
                     max_broadcast_bytes=max_broadcast_bytes)


def businesses_without_reviews(businesses: DataFrame, reviews: DataFrame,
                               max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Distinct business ids of the business table that no review row names.

    Review ids are reduced to their distinct set first (partial aggregation
    per task), so a business holding a third of all reviews costs one row.
    """
    ids = key_set(businesses, "business_id")
    return semi_join(ids, reviews, "business_id", how="left_anti",
                     max_broadcast_bytes=max_broadcast_bytes, distinct_keys=True)


def conflicting_business_records(businesses: DataFrame) -> DataFrame:
    """Business ids with two or more different (full_address, categories) records.

    record_count counts the id's rows; variant_count its distinct pairs, NULL
    equal to NULL and different from ''.
    """
    variants = businesses.groupBy("business_id", "full_address", "categories").agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_id = variants.groupBy("business_id").agg(
        F.sum("rows").alias("record_count"), F.count(F.lit(1)).alias("variant_count")
    )
    return per_id.where(F.col("variant_count") >= 2)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct whole review row (NULL equal to NULL)."""
    return reviews.select("review_id", "user_id", "business_id", "stars").distinct()


def invalid_review_stars(reviews: DataFrame) -> DataFrame:
    """Each distinct star text that is not a valid rating (NULL included), with its row count."""
    return (
        reviews.where(~is_valid_stars(F.col("stars")))
        .groupBy("stars")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


ORPHAN_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars FROM reviews r
WHERE business_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
"""

BUSINESSES_WITHOUT_REVIEWS_SQL = """
SELECT DISTINCT business_id FROM businesses b
WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.business_id = b.business_id)
"""

CONFLICTING_BUSINESS_RECORDS_SQL = """
SELECT business_id, count(*) AS record_count,
       count(DISTINCT (full_address, categories)) AS variant_count
FROM businesses GROUP BY business_id
HAVING count(DISTINCT (full_address, categories)) >= 2
"""

DEDUPLICATE_REVIEWS_SQL = "SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews"

INVALID_REVIEW_STARS_SQL = f"""
SELECT stars, count(*) AS row_count FROM reviews
WHERE {stars_value_sql('stars')} IS NULL GROUP BY stars
"""
