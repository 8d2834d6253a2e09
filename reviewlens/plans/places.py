"""Place queries: businesses whose address contains a place name.

A place match is an exact, case-sensitive substring test on the whole
address, not a city lookup: `East Palo Alto` matches `Palo Alto`, and so does
a street named after the place in another town. A business id matches when
any of its rows matches, so repeated or conflicting business rows never
multiply reviews: reviews are semi-joined against the distinct matching ids,
broadcast when the id set has been checked to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import strip_controls
from reviewlens.operators.aggregates import average_by_key, one_row_per_key
from reviewlens.operators.joins import DEFAULT_BROADCAST_BYTES, semi_join
from reviewlens.operators.projections import explode_categories, filter_address_contains, valid_ratings
from reviewlens.operators.ranking import order_by_key, rating_order, top_k, top_k_per_group
from reviewlens.plans.sql import CHOSEN_BUSINESS_SQL, category_items_sql, stars_value_sql, strip_sql

CATEGORY_PLACE = "Palo Alto"
REVIEW_PLACE = "Stanford"


def matching_businesses(businesses: DataFrame, needle: str) -> DataFrame:
    """Business rows (all columns, repeats kept) whose address contains `needle`."""
    return filter_address_contains(businesses, needle)


def reviews_of_matching_businesses(reviews: DataFrame, businesses: DataFrame,
                                   needle: str = REVIEW_PLACE,
                                   max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every review row (all four columns) of a business in the place."""
    return semi_join(reviews, matching_businesses(businesses, needle), "business_id",
                     max_broadcast_bytes=max_broadcast_bytes)


def reviewers_in_place(reviews: DataFrame, businesses: DataFrame, needle: str = REVIEW_PLACE,
                       max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """user_id and stars (verbatim) of every review of a business in the place.

    With the id set broadcast there is no shuffle at all; row order is open.
    """
    return reviews_of_matching_businesses(reviews, businesses, needle, max_broadcast_bytes).select(
        "user_id", "stars"
    )


def distinct_reviewers_in_place(reviews: DataFrame, businesses: DataFrame, needle: str = REVIEW_PLACE,
                                max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Each user who reviewed a business in the place, with that review count."""
    matched = reviews_of_matching_businesses(reviews, businesses, needle, max_broadcast_bytes)
    return (
        matched.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def unique_categories(businesses: DataFrame, needle: str = CATEGORY_PLACE) -> DataFrame:
    """Each distinct category of businesses in the place, sorted by bytes."""
    items = explode_categories(matching_businesses(businesses, needle))
    return order_by_key(items.select("category").distinct(), "category")


def category_business_counts_in_place(businesses: DataFrame, needle: str = CATEGORY_PLACE) -> DataFrame:
    """For each category in the place, the number of distinct businesses listing it."""
    items = explode_categories(matching_businesses(businesses, needle), distinct_per_row=True)
    pairs = items.distinct()
    return pairs.groupBy("category").agg(F.count(F.lit(1)).alias("business_count"))


def top_rated_in_place(reviews: DataFrame, businesses: DataFrame, needle: str = CATEGORY_PLACE,
                       k: int = 10, max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The k best-rated businesses in the place; only their reviews count.

    The place filter is applied to the reviews before the average, so only
    businesses of the place are aggregated.
    """
    matched = reviews_of_matching_businesses(reviews, businesses, needle, max_broadcast_bytes)
    averages = average_by_key(valid_ratings(matched, "business_id"), "business_id").drop("review_count")
    return top_k(averages, k=k)


_PLACE_IDS = "SELECT DISTINCT business_id FROM businesses WHERE contains(full_address, '{needle}')"

REVIEWS_OF_MATCHING_BUSINESSES_SQL = f"""
SELECT review_id, user_id, business_id, stars FROM reviews
WHERE business_id IN ({_PLACE_IDS.format(needle=REVIEW_PLACE)})
"""

REVIEWERS_IN_PLACE_SQL = f"""
SELECT user_id, stars FROM reviews
WHERE business_id IN ({_PLACE_IDS.format(needle=REVIEW_PLACE)})
"""

DISTINCT_REVIEWERS_IN_PLACE_SQL = f"""
SELECT user_id, count(*) AS review_count FROM reviews
WHERE business_id IN ({_PLACE_IDS.format(needle=REVIEW_PLACE)}) AND user_id IS NOT NULL
GROUP BY user_id
"""

_PLACE_ITEMS = f"""
SELECT business_id, unnest({category_items_sql('categories')}) AS category
FROM businesses WHERE contains(full_address, '{CATEGORY_PLACE}')
"""

UNIQUE_CATEGORIES_SQL = f"SELECT DISTINCT category FROM ({_PLACE_ITEMS}) ORDER BY category"

CATEGORY_BUSINESS_COUNTS_IN_PLACE_SQL = f"""
SELECT category, count(DISTINCT business_id) AS business_count FROM ({_PLACE_ITEMS}) GROUP BY category
"""

TOP_RATED_IN_PLACE_SQL = f"""
SELECT business_id, CAST(avg(v) AS FLOAT) AS avg_rating
FROM (SELECT business_id, {stars_value_sql('stars')} AS v FROM reviews
      WHERE business_id IN ({_PLACE_IDS.format(needle=CATEGORY_PLACE)}))
WHERE v IS NOT NULL
GROUP BY business_id ORDER BY avg_rating DESC, business_id LIMIT 10
"""


# --------------------------------------------------------------------------
# Cities


def city_of(address: Column) -> Column:
    """The city of an address written `number street [unit], city, state zip`.

    The second-to-last comma-separated part, stripped of characters up to
    U+0020 and kept as written (case and accents matter). NULL for an
    address with fewer than three parts.
    """
    parts = F.split(address, ",", -1)
    return F.when(F.size(parts) >= 3, strip_controls(F.get(parts, F.size(parts) - 2)))


def top_rated_per_city(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated businesses of every city, ranked from 1.

    Each business takes the city of its chosen row (the greatest
    (full_address, categories)); businesses whose address names no city are
    left out. Averages and order as in `top_rated`; the per-city top k is a
    row_number window that Spark limits per city before the shuffle.
    """
    chosen = one_row_per_key(businesses, "business_id")
    cities = chosen.select("business_id", city_of(F.col("full_address")).alias("city")).where(
        F.col("city").isNotNull() & (F.col("city") != "")
    )
    ratings = average_by_key(valid_ratings(reviews, "business_id"), "business_id").drop("review_count")
    ranked = top_k_per_group(cities.join(ratings, "business_id"), "city", k, rating_order())
    return ranked.select("city", "rank", "business_id", "avg_rating")


TOP_RATED_PER_CITY_SQL = f"""
SELECT city, rank, business_id, avg_rating FROM (
  SELECT c.city, a.business_id, a.avg_rating,
         CAST(row_number() OVER (PARTITION BY c.city ORDER BY a.avg_rating DESC, a.business_id) AS INTEGER)
           AS rank
  FROM (SELECT business_id,
               CASE WHEN len(p) >= 3 THEN {strip_sql('p[len(p) - 1]')} END AS city
        FROM (SELECT business_id, string_split(full_address, ',') AS p FROM ({CHOSEN_BUSINESS_SQL}))) c
  JOIN (SELECT business_id, CAST(avg(v) AS FLOAT) AS avg_rating
        FROM (SELECT business_id, {stars_value_sql('stars')} AS v FROM reviews)
        WHERE business_id IS NOT NULL AND v IS NOT NULL GROUP BY business_id) a USING (business_id)
  WHERE c.city IS NOT NULL AND c.city <> '')
WHERE rank <= 10
"""
