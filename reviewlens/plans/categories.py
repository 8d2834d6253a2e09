"""Category queries over the chosen row of every business.

A business belongs to the distinct category items of its chosen row (the
greatest (full_address, categories) among rows sharing its id). Reviews are
first reduced per business (or per business and star value), and only those
small per-business rows are joined with the category pairs: a review of a
business with 100 categories is never copied 100 times, and a hot business
contributes one row per category, not one per review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.aggregates import one_row_per_key
from reviewlens.operators.projections import explode_categories, valid_ratings
from reviewlens.operators.ranking import rating_order, top_k_per_group
from reviewlens.plans.ratings import AVERAGE_RATING_BY_BUSINESS_SQL, average_rating_by_business
from reviewlens.plans.sql import CHOSEN_BUSINESS_SQL, category_items_sql, stars_value_sql


def business_categories(businesses: DataFrame) -> DataFrame:
    """Distinct (business_id, category) pairs of every business's chosen row."""
    chosen = one_row_per_key(businesses, "business_id")
    return explode_categories(chosen, distinct_per_row=True)


def average_rating_by_category(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per category: businesses with a valid review, valid reviews, mean stars (double)."""
    per_business = valid_ratings(reviews, "business_id").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("stars").cast("double")).alias("total")
    )
    joined = business_categories(businesses).join(per_business, "business_id")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("business_count"),
        F.sum("n").alias("review_count"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
    )


def top_rated_per_category(reviews: DataFrame, businesses: DataFrame, k: int = 3) -> DataFrame:
    """The k best-rated businesses of every category, ranked from 1."""
    ratings = average_rating_by_business(reviews).drop("review_count")
    joined = business_categories(businesses).join(ratings, "business_id")
    ranked = top_k_per_group(joined, "category", k, rating_order())
    return ranked.select("category", "rank", "business_id", "avg_rating")


def median_stars_by_category(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per category, the ceil(n/2)-th smallest of its n valid review stars.

    Reviews are counted per (business, star value) and then per (category,
    star value): a histogram whose size is the number of distinct star
    values, independent of the review count. The median is read off the
    running count of that histogram, so it is exact while costing no more
    than a sketch.
    """
    per_business = valid_ratings(reviews, "business_id").groupBy("business_id", "stars").agg(
        F.count(F.lit(1)).alias("n")
    )
    histogram = (
        business_categories(businesses)
        .join(per_business, "business_id")
        .groupBy("category", "stars")
        .agg(F.sum("n").alias("n"))
    )
    running = Window.partitionBy("category").orderBy("stars").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("category")
    marked = histogram.select(
        "category",
        "stars",
        F.sum("n").over(running).alias("at_or_below"),
        F.sum("n").over(whole).alias("total"),
    )
    middle = F.ceil(F.col("total") / 2)
    return marked.groupBy("category").agg(
        F.min(F.when(F.col("at_or_below") >= middle, F.col("stars"))).cast("double").alias("median_stars")
    )


CATEGORY_PAIRS_SQL = f"""
SELECT DISTINCT business_id, unnest({category_items_sql('categories')}) AS category
FROM ({CHOSEN_BUSINESS_SQL})
"""

_VALID_REVIEWS_SQL = f"""
SELECT business_id, v FROM (SELECT business_id, {stars_value_sql('stars')} AS v FROM reviews)
WHERE business_id IS NOT NULL AND v IS NOT NULL
"""

AVERAGE_RATING_BY_CATEGORY_SQL = f"""
SELECT c.category, count(DISTINCT r.business_id) AS business_count, count(*) AS review_count,
       avg(CAST(r.v AS DOUBLE)) AS avg_rating
FROM ({CATEGORY_PAIRS_SQL}) c JOIN ({_VALID_REVIEWS_SQL}) r USING (business_id)
GROUP BY c.category
"""

TOP_RATED_PER_CATEGORY_SQL = f"""
SELECT category, rank, business_id, avg_rating FROM (
  SELECT c.category, c.business_id, a.avg_rating,
         CAST(row_number() OVER (PARTITION BY c.category
                                 ORDER BY a.avg_rating DESC, c.business_id) AS INTEGER) AS rank
  FROM ({CATEGORY_PAIRS_SQL}) c JOIN ({AVERAGE_RATING_BY_BUSINESS_SQL}) a USING (business_id))
WHERE rank <= 3
"""

MEDIAN_STARS_BY_CATEGORY_SQL = f"""
SELECT c.category, CAST(quantile_disc(r.v, 0.5) AS DOUBLE) AS median_stars
FROM ({CATEGORY_PAIRS_SQL}) c JOIN ({_VALID_REVIEWS_SQL}) r USING (business_id)
GROUP BY c.category
"""
