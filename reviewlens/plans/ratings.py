"""Rating queries: averages per business and reviewer, and the top-rated lists.

Averages only count reviews whose stars read as a valid rating (see
`reviewlens.functions.stars`) and whose key is not NULL. Each average is one
grouped aggregate with map-side partial aggregation; each ranking is a
TakeOrderedAndProject over the per-business rows, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.aggregates import average_by_key, distinct_values, one_row_per_key, result_size
from reviewlens.operators.joins import attach_details
from reviewlens.operators.projections import valid_ratings
from reviewlens.operators.ranking import order_by_key, rating_order, top_k, top_k_ranked
from reviewlens.plans.sql import CHOSEN_BUSINESS_SQL, stars_value_sql
from reviewlens.session import ensure_checkpoint_dir

DEFAULT_K = 10


def average_rating_by_business(reviews: DataFrame) -> DataFrame:
    """business_id, review_count (valid reviews), avg_rating (FLOAT mean)."""
    return average_by_key(valid_ratings(reviews, "business_id"), "business_id")


def ratings_by_business_id(reviews: DataFrame) -> DataFrame:
    """Every business's average rating, ordered by business_id bytes."""
    return order_by_key(average_rating_by_business(reviews).drop("review_count"), "business_id")


def top_rated(reviews: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k businesses with the highest average, ties to the smaller id.

    There is no minimum review count: one 5.0 review outranks many 4.9s.
    """
    averages = average_rating_by_business(reviews).drop("review_count")
    return top_k(averages, k=k)


def top_k_rated(reviews: DataFrame, k: int = 25) -> DataFrame:
    """`top_rated` for any k, with a 1-based rank."""
    averages = average_rating_by_business(reviews).drop("review_count")
    return top_k_ranked(averages, k, rating_order())


def top_rated_min_reviews(reviews: DataFrame, k: int = DEFAULT_K, min_reviews: int = 5) -> DataFrame:
    """Top k among businesses with at least `min_reviews` valid reviews."""
    averages = average_rating_by_business(reviews).where(F.col("review_count") >= min_reviews)
    return top_k(averages, k=k).select("business_id", "review_count", "avg_rating")


def top_rated_result_size(reviews: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The size row that leads the top-rated text output: label and row count."""
    return result_size(top_rated(reviews, k))


def top_rated_details(reviews: DataFrame, businesses: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The top k businesses with address and categories, ordered by business_id.

    Details are attached after the cut, so a top business missing from the
    business table keeps its place with '' details. Only the businesses rows
    of the k chosen ids are collapsed (semi join against the broadcast top k),
    and the at most k collapsed rows are broadcast into the left join: both
    broadcasts are bounded by k, and the business table is read once without
    a shuffle of its own. The k rows are checkpointed to the shared folder so
    that the reviews are aggregated once although the top k is used twice.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    best = top_rated(reviews, k).checkpoint(eager=True)
    candidates = businesses.join(F.broadcast(best.select("business_id")), "business_id", "left_semi")
    details = one_row_per_key(candidates, "business_id")
    joined = attach_details(best, details, "business_id", broadcast_details=True)
    return order_by_key(joined, "business_id").select(
        "business_id", "full_address", "categories", "avg_rating"
    )


def attach_business_details(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every rated business with the address and categories of its chosen row.

    Both sides are aggregated by business_id, so they arrive hash-partitioned
    on the join key and the left join adds no further shuffle.
    """
    ratings = average_rating_by_business(reviews).drop("review_count")
    details = one_row_per_key(businesses, "business_id")
    return attach_details(ratings, details, "business_id").select(
        "business_id", "full_address", "categories", "avg_rating"
    )


def reviewer_average_rating(reviews: DataFrame) -> DataFrame:
    """user_id, review_count (valid reviews), avg_rating (FLOAT mean given)."""
    return average_by_key(valid_ratings(reviews, "user_id"), "user_id")


def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Each distinct non-NULL user_id once ('' is a user)."""
    return distinct_values(reviews, "user_id")


def most_active_reviewers(reviews: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k users with the most review rows (stars unchecked), ranked from 1."""
    counts = (
        reviews.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    return top_k_ranked(counts, k, rating_order("review_count", "user_id"))


_V = stars_value_sql("stars")

AVERAGE_RATING_BY_BUSINESS_SQL = f"""
SELECT business_id, count(*) AS review_count, CAST(avg(v) AS FLOAT) AS avg_rating
FROM (SELECT business_id, {_V} AS v FROM reviews)
WHERE business_id IS NOT NULL AND v IS NOT NULL
GROUP BY business_id
"""

RATINGS_BY_BUSINESS_ID_SQL = f"""
SELECT business_id, avg_rating FROM ({AVERAGE_RATING_BY_BUSINESS_SQL}) ORDER BY business_id
"""

TOP_RATED_SQL = f"""
SELECT business_id, avg_rating FROM ({AVERAGE_RATING_BY_BUSINESS_SQL})
ORDER BY avg_rating DESC, business_id LIMIT 10
"""

TOP_K_RATED_SQL = f"""
SELECT business_id, avg_rating,
       CAST(row_number() OVER (ORDER BY avg_rating DESC, business_id) AS INTEGER) AS rank
FROM ({AVERAGE_RATING_BY_BUSINESS_SQL})
ORDER BY avg_rating DESC, business_id LIMIT 25
"""

TOP_RATED_MIN_REVIEWS_SQL = f"""
SELECT business_id, review_count, avg_rating FROM ({AVERAGE_RATING_BY_BUSINESS_SQL})
WHERE review_count >= 5 ORDER BY avg_rating DESC, business_id LIMIT 10
"""

TOP_RATED_RESULT_SIZE_SQL = f"""
SELECT 'Tree Map Size = ' AS label, CAST(count(*) AS FLOAT) AS size FROM ({TOP_RATED_SQL})
"""

TOP_RATED_DETAILS_SQL = f"""
SELECT t.business_id, coalesce(c.full_address, '') AS full_address,
       coalesce(c.categories, '') AS categories, t.avg_rating
FROM ({TOP_RATED_SQL}) t LEFT JOIN ({CHOSEN_BUSINESS_SQL}) c USING (business_id)
ORDER BY t.business_id
"""

ATTACH_BUSINESS_DETAILS_SQL = f"""
SELECT t.business_id, coalesce(c.full_address, '') AS full_address,
       coalesce(c.categories, '') AS categories, t.avg_rating
FROM ({AVERAGE_RATING_BY_BUSINESS_SQL}) t LEFT JOIN ({CHOSEN_BUSINESS_SQL}) c USING (business_id)
"""

REVIEWER_AVERAGE_RATING_SQL = f"""
SELECT user_id, count(*) AS review_count, CAST(avg(v) AS FLOAT) AS avg_rating
FROM (SELECT user_id, {_V} AS v FROM reviews)
WHERE user_id IS NOT NULL AND v IS NOT NULL
GROUP BY user_id
"""

DISTINCT_REVIEWERS_SQL = "SELECT DISTINCT user_id FROM reviews WHERE user_id IS NOT NULL"

MOST_ACTIVE_REVIEWERS_SQL = """
SELECT user_id, count(*) AS review_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank
FROM reviews WHERE user_id IS NOT NULL AND user_id <> ''
GROUP BY user_id ORDER BY review_count DESC, user_id LIMIT 10
"""
