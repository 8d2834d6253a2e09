"""Every query as a function of a session and a folder of Parquet tables.

The folder holds one Parquet table per name: `businesses`, `reviews`,
`business_lines`, `review_lines` and `review_feed`. Each function reads the
tables it needs (Catalyst prunes columns and pushes filters into the scans),
runs one plan from `reviewlens.plans` and returns the result DataFrame.
Jobs that write files put them in a new folder below the session's shared
work folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import operators
from reviewlens.plans import (
    activity, categories, category_names, estimates, jobs, places, predictions, quality, ratings, recommendations, reputation, trends)
from reviewlens.plans.sql import CHOSEN_BUSINESS_SQL, category_items_sql, fields_sql, stars_value_sql
from reviewlens.session import fresh_dir
from reviewlens.sources import lines, sinks


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "reviews")


def _businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "businesses")


# Sources and sinks -------------------------------------------------------

def read_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw business lines split into three text columns, unvalidated."""
    return lines.parse_business_lines(load(spark, tables_dir, "business_lines"))


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw review lines split into four text columns, stars unparsed."""
    return lines.parse_review_lines(load(spark, tables_dir, "review_lines"))


def write_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews written as TAB-separated lines to a new folder, read back as `line`."""
    out = fresh_dir(spark, "write_delimited")
    sinks.write_delimited(_reviews(spark, tables_dir), out)
    return spark.read.text(out, lineSep="\n").withColumnRenamed("value", "line")


# Projections and filters -------------------------------------------------

def numeric_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """business_id and FLOAT stars of reviews with an id and a valid rating."""
    return operators.numeric_ratings(_reviews(spark, tables_dir))


def reviewer_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id and stars of every review, verbatim."""
    return operators.reviewer_ratings(_reviews(spark, tables_dir))


def filter_address_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business rows whose address contains 'Palo Alto'."""
    return operators.filter_address_contains(_businesses(spark, tables_dir))


def explode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per category item of each business row."""
    return operators.explode_categories(_businesses(spark, tables_dir))


def one_row_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole row per business id, the greatest (full_address, categories) winning."""
    return operators.one_row_per_key(_businesses(spark, tables_dir), "business_id")


# Ratings -------------------------------------------------------------------

def average_rating_by_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid review count and FLOAT mean stars per business."""
    return ratings.average_rating_by_business(_reviews(spark, tables_dir))


def ratings_by_business_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every business's mean stars, ordered by business_id."""
    return ratings.ratings_by_business_id(_reviews(spark, tables_dir))


def top_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten businesses with the highest mean stars."""
    return ratings.top_rated(_reviews(spark, tables_dir))


def top_k_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 best-rated businesses with their rank."""
    return ratings.top_k_rated(_reviews(spark, tables_dir), k=25)


def top_rated_min_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated businesses among those with at least five valid reviews."""
    return ratings.top_rated_min_reviews(_reviews(spark, tables_dir))


def top_rated_result_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size row of the top-rated output."""
    return ratings.top_rated_result_size(_reviews(spark, tables_dir))


def top_rated_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated businesses with address and categories, by business_id."""
    return ratings.top_rated_details(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


def attach_business_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated business with the address and categories of its chosen row."""
    return ratings.attach_business_details(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


def reviewer_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid review count and FLOAT mean stars given per user."""
    return ratings.reviewer_average_rating(_reviews(spark, tables_dir))


def distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-NULL user_id once."""
    return ratings.distinct_reviewers(_reviews(spark, tables_dir))


def most_active_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most review rows, ranked."""
    return ratings.most_active_reviewers(_reviews(spark, tables_dir))


# Places --------------------------------------------------------------------

def unique_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct categories of businesses in 'Palo Alto', sorted."""
    return places.unique_categories(_businesses(spark, tables_dir))


def reviewers_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id and stars of every review of a business in 'Stanford'."""
    return places.reviewers_in_place(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


def reviews_of_matching_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review row of a business in 'Stanford'."""
    return places.reviews_of_matching_businesses(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


def distinct_reviewers_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user who reviewed a business in 'Stanford', with that count."""
    return places.distinct_reviewers_in_place(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


def category_business_counts_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category in 'Palo Alto', its distinct businesses."""
    return places.category_business_counts_in_place(_businesses(spark, tables_dir))


def top_rated_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated businesses in 'Palo Alto', counting only their reviews."""
    return places.top_rated_in_place(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


def top_rated_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated businesses of every city."""
    return places.top_rated_per_city(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


def monthly_review_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and month, the merged feed's current reviews."""
    return trends.monthly_review_trend(load(spark, tables_dir, "review_feed"))


def late_events_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, feed events and those that arrived after the 48-hour cutoff."""
    return trends.late_events_by_day(load(spark, tables_dir, "review_feed"))


# Categories ----------------------------------------------------------------

def average_rating_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, businesses and reviews with valid stars and their mean."""
    return categories.average_rating_by_category(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


def top_rated_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-rated businesses of every category."""
    return categories.top_rated_per_category(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


def approx_median_stars_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The median valid stars of every category."""
    return categories.median_stars_by_category(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


# Quality -------------------------------------------------------------------

def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows naming a business the business table lacks."""
    return quality.orphan_reviews(_reviews(spark, tables_dir), _businesses(spark, tables_dir))


def businesses_without_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids that no review names."""
    return quality.businesses_without_reviews(_businesses(spark, tables_dir), _reviews(spark, tables_dir))


def conflicting_business_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids with two or more different records."""
    return quality.conflicting_business_records(_businesses(spark, tables_dir))


def deduplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct whole review row."""
    return quality.deduplicate_reviews(_reviews(spark, tables_dir))


def invalid_review_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each star text that is not a valid rating, with its row count."""
    return quality.invalid_review_stars(_reviews(spark, tables_dir))


# Estimates and the model ---------------------------------------------------

def approx_distinct_reviewers_by_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business."""
    return estimates.approx_distinct_reviewers_by_business(_reviews(spark, tables_dir))


def approx_most_reviewed_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses holding more than 1% of all reviews, with their counts."""
    return estimates.approx_most_reviewed_businesses(_reviews(spark, tables_dir))


def star_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted stars of the pairs first seen from October 2026 on, learned from earlier reviews.

    The model and its held-out errors stay in a folder of their own below the work folder.
    """
    reviews, folder = load(spark, tables_dir, "dated_reviews"), fresh_dir(spark, "star_rating_model")
    earlier = reviews.where(F.col("reviewed_at") < F.lit(predictions.HELD_OUT_FROM))
    learned = predictions.learn_tendencies(earlier).stored(f"{folder}/model")
    predictions.held_out_errors(learned, reviews).write.parquet(f"{folder}/errors")
    return learned.predict(predictions.new_pairs(reviews))


# Jobs over the raw files ---------------------------------------------------

def unique_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The categories job over the raw business lines, written and read back."""
    base = fresh_dir(spark, "unique_categories_job")
    return jobs.unique_categories_job(load(spark, tables_dir, "business_lines"),
                                      f"{base}/output", f"{base}/quarantine")


def reviewers_in_place_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviewers job over the raw files, written and read back."""
    base = fresh_dir(spark, "reviewers_in_place_job")
    return jobs.reviewers_in_place_job(load(spark, tables_dir, "review_lines"),
                                       load(spark, tables_dir, "business_lines"),
                                       f"{base}/output", f"{base}/quarantine")


def top_rated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-rated job over the raw review lines, written and read back."""
    base = fresh_dir(spark, "top_rated_job")
    return jobs.top_rated_job(load(spark, tables_dir, "review_lines"), f"{base}/output", f"{base}/quarantine")


def top_rated_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-stage details job over the raw files, written and read back."""
    base = fresh_dir(spark, "top_rated_details_job")
    return jobs.top_rated_details_job(load(spark, tables_dir, "review_lines"),
                                      load(spark, tables_dir, "business_lines"),
                                      f"{base}/output", f"{base}/quarantine", f"{base}/ratings")


def ingest_business_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed business table from the raw lines, unusable lines quarantined."""
    base = fresh_dir(spark, "ingest_business_lines")
    return jobs.ingest_business_lines(load(spark, tables_dir, "business_lines"),
                                      f"{base}/businesses", f"{base}/quarantine")


def ingest_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed review table from the raw lines, unusable lines quarantined."""
    base = fresh_dir(spark, "ingest_review_lines")
    return jobs.ingest_review_lines(load(spark, tables_dir, "review_lines"),
                                    f"{base}/reviews", f"{base}/quarantine")


def directory_release_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published directory of all businesses, from the raw files."""
    return jobs.directory_release_job(load(spark, tables_dir, "business_lines"), load(spark, tables_dir, "review_lines"),
                                      fresh_dir(spark, "directory_release_job"))


# Feed effects and dated reviews ---------------------------------------------

def category_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews and their mean stars per category and month."""
    return trends.category_monthly_trend(load(spark, tables_dir, "review_feed"), _businesses(spark, tables_dir))


def rating_drift_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses whose mean stars move by more than 0.25 through new, edited and deleted reviews."""
    feed = load(spark, tables_dir, "review_feed").unionByName(load(spark, tables_dir, "review_edits"))
    return trends.rating_drift(_reviews(spark, tables_dir), feed)


def review_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a business got far more reviews than usual."""
    return activity.review_spikes(load(spark, tables_dir, "dated_reviews"))


def businesses_reviewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five businesses whose reviewers overlap most with those of each business."""
    return activity.businesses_reviewed_together(load(spark, tables_dir, "dated_reviews"))


# Expected-result SQL for the table-level projections (DuckDB, views named after
# the tables). The plan modules hold the SQL of the other queries.

ONE_ROW_PER_BUSINESS_SQL = CHOSEN_BUSINESS_SQL

_B = fields_sql("line", 3)
_R = fields_sql("line", 4)

READ_BUSINESS_SQL = f"""
SELECT {_B[0]} AS business_id, {_B[1]} AS full_address, {_B[2]} AS categories FROM business_lines
"""

READ_REVIEWS_SQL = f"""
SELECT {_R[0]} AS review_id, {_R[1]} AS user_id, {_R[2]} AS business_id, {_R[3]} AS stars
FROM review_lines
"""

NUMERIC_RATINGS_SQL = f"""
SELECT business_id, v AS stars FROM (SELECT business_id, {stars_value_sql('stars')} AS v FROM reviews)
WHERE business_id IS NOT NULL AND v IS NOT NULL
"""

REVIEWER_RATINGS_SQL = "SELECT user_id, stars FROM reviews"

FILTER_ADDRESS_CONTAINS_SQL = """
SELECT business_id, full_address, categories FROM businesses WHERE contains(full_address, 'Palo Alto')
"""

EXPLODE_CATEGORIES_SQL = f"""
SELECT business_id, unnest({category_items_sql('categories')}) AS category FROM businesses
"""

WRITE_DELIMITED_SQL = """
SELECT concat_ws(chr(9), coalesce(review_id, ''), coalesce(user_id, ''), coalesce(business_id, ''),
                 coalesce(stars, '')) AS line
FROM reviews
"""


def rating_at_review_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What rating each business had just before every review."""
    return reputation.rating_at_review_time(load(spark, tables_dir, "dated_reviews"))


def rating_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses whose stars moved to another level, and when."""
    return reputation.rating_level_shifts(load(spark, tables_dir, "dated_reviews"))


def reviewer_credibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How credible every reviewer is; the fair ratings of businesses go to a new folder."""
    return reputation.reviewer_credibility(load(spark, tables_dir, "dated_reviews"), fresh_dir(spark, "fair_ratings"))


def recommend_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten businesses for every reviewer, learned from the reviews before October 2026."""
    reviews = load(spark, tables_dir, "dated_reviews")
    return recommendations.recommend_businesses(reviews.where(F.col("reviewed_at") < F.lit(predictions.HELD_OUT_FROM)))


def category_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that imply others."""
    return category_names.category_rules(_businesses(spark, tables_dir))


def tidy_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a category with its merged name; the tidied businesses go to a new folder."""
    return category_names.tidy_categories_job(_businesses(spark, tables_dir), fresh_dir(spark, "tidy_categories_job"))
