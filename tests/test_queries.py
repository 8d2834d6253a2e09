"""Every query whose result SQL can state, compared with DuckDB on the tables.

Results are compared as multisets; queries whose order is part of the
result are also checked for order.
"""

from __future__ import annotations

import pytest

from support import bag, duck, tables_dir
from reviewlens.plans import activity, categories, estimates, jobs, places, quality, ratings, reputation, tables, trends
from reviewlens.streaming import queries as streaming

CASES = [
    ("read_business", tables.read_business, tables.READ_BUSINESS_SQL),
    ("read_reviews", tables.read_reviews, tables.READ_REVIEWS_SQL),
    ("write_delimited", tables.write_delimited, tables.WRITE_DELIMITED_SQL),
    ("numeric_ratings", tables.numeric_ratings, tables.NUMERIC_RATINGS_SQL),
    ("reviewer_ratings", tables.reviewer_ratings, tables.REVIEWER_RATINGS_SQL),
    ("filter_address_contains", tables.filter_address_contains, tables.FILTER_ADDRESS_CONTAINS_SQL),
    ("explode_categories", tables.explode_categories, tables.EXPLODE_CATEGORIES_SQL),
    ("one_row_per_business", tables.one_row_per_business, tables.ONE_ROW_PER_BUSINESS_SQL),
    ("distinct_reviewers", tables.distinct_reviewers, ratings.DISTINCT_REVIEWERS_SQL),
    ("average_rating_by_business", tables.average_rating_by_business, ratings.AVERAGE_RATING_BY_BUSINESS_SQL),
    ("ratings_by_business_id", tables.ratings_by_business_id, ratings.RATINGS_BY_BUSINESS_ID_SQL),
    ("top_rated_result_size", tables.top_rated_result_size, ratings.TOP_RATED_RESULT_SIZE_SQL),
    ("top_k_rated", tables.top_k_rated, ratings.TOP_K_RATED_SQL),
    ("top_rated", tables.top_rated, ratings.TOP_RATED_SQL),
    ("top_rated_details", tables.top_rated_details, ratings.TOP_RATED_DETAILS_SQL),
    ("top_rated_min_reviews", tables.top_rated_min_reviews, ratings.TOP_RATED_MIN_REVIEWS_SQL),
    ("attach_business_details", tables.attach_business_details, ratings.ATTACH_BUSINESS_DETAILS_SQL),
    ("reviewer_average_rating", tables.reviewer_average_rating, ratings.REVIEWER_AVERAGE_RATING_SQL),
    ("most_active_reviewers", tables.most_active_reviewers, ratings.MOST_ACTIVE_REVIEWERS_SQL),
    ("unique_categories", tables.unique_categories, places.UNIQUE_CATEGORIES_SQL),
    ("reviewers_in_place", tables.reviewers_in_place, places.REVIEWERS_IN_PLACE_SQL),
    ("reviews_of_matching_businesses", tables.reviews_of_matching_businesses,
     places.REVIEWS_OF_MATCHING_BUSINESSES_SQL),
    ("distinct_reviewers_in_place", tables.distinct_reviewers_in_place, places.DISTINCT_REVIEWERS_IN_PLACE_SQL),
    ("category_business_counts_in_place", tables.category_business_counts_in_place,
     places.CATEGORY_BUSINESS_COUNTS_IN_PLACE_SQL),
    ("top_rated_in_place", tables.top_rated_in_place, places.TOP_RATED_IN_PLACE_SQL),
    ("top_rated_per_city", tables.top_rated_per_city, places.TOP_RATED_PER_CITY_SQL),
    ("monthly_review_trend", tables.monthly_review_trend, trends.MONTHLY_REVIEW_TREND_SQL),
    ("late_events_by_day", tables.late_events_by_day, trends.LATE_EVENTS_BY_DAY_SQL),
    ("average_rating_by_category", tables.average_rating_by_category, categories.AVERAGE_RATING_BY_CATEGORY_SQL),
    ("top_rated_per_category", tables.top_rated_per_category, categories.TOP_RATED_PER_CATEGORY_SQL),
    ("approx_median_stars_by_category", tables.approx_median_stars_by_category,
     categories.MEDIAN_STARS_BY_CATEGORY_SQL),
    ("orphan_reviews", tables.orphan_reviews, quality.ORPHAN_REVIEWS_SQL),
    ("businesses_without_reviews", tables.businesses_without_reviews, quality.BUSINESSES_WITHOUT_REVIEWS_SQL),
    ("conflicting_business_records", tables.conflicting_business_records,
     quality.CONFLICTING_BUSINESS_RECORDS_SQL),
    ("deduplicate_reviews", tables.deduplicate_reviews, quality.DEDUPLICATE_REVIEWS_SQL),
    ("invalid_review_stars", tables.invalid_review_stars, quality.INVALID_REVIEW_STARS_SQL),
    ("approx_most_reviewed_businesses", tables.approx_most_reviewed_businesses,
     estimates.APPROX_MOST_REVIEWED_BUSINESSES_SQL),
    ("unique_categories_job", tables.unique_categories_job, jobs.UNIQUE_CATEGORIES_JOB_SQL),
    ("reviewers_in_place_job", tables.reviewers_in_place_job, jobs.REVIEWERS_IN_PLACE_JOB_SQL),
    ("top_rated_job", tables.top_rated_job, jobs.TOP_RATED_JOB_SQL),
    ("top_rated_details_job", tables.top_rated_details_job, jobs.TOP_RATED_DETAILS_JOB_SQL),
    ("ingest_business_lines", tables.ingest_business_lines, jobs.INGEST_BUSINESS_LINES_SQL),
    ("ingest_review_lines", tables.ingest_review_lines, jobs.INGEST_REVIEW_LINES_SQL),
    ("directory_release_job", tables.directory_release_job, jobs.DIRECTORY_RELEASE_JOB_SQL),
    ("category_monthly_trend", tables.category_monthly_trend, trends.CATEGORY_MONTHLY_TREND_SQL),
    ("rating_drift_from_feed", tables.rating_drift_from_feed, trends.RATING_DRIFT_SQL),
    ("review_spikes", tables.review_spikes, activity.REVIEW_SPIKES_SQL),
    ("businesses_reviewed_together", tables.businesses_reviewed_together, activity.BUSINESSES_REVIEWED_TOGETHER_SQL),
    ("rating_at_review_time", tables.rating_at_review_time, reputation.RATING_AT_REVIEW_TIME_SQL),
    ("rating_level_shifts", tables.rating_level_shifts, reputation.RATING_LEVEL_SHIFTS_SQL),
    ("review_feed_merge", streaming.review_feed_merge, streaming.REVIEW_FEED_MERGE_SQL),
    ("streaming_rating_upsert", streaming.streaming_rating_upsert, streaming.STREAMING_RATING_UPSERT_SQL),
    ("streaming_top_rated", streaming.streaming_top_rated, streaming.STREAMING_TOP_RATED_SQL),
    ("streaming_reviewers_in_place", streaming.streaming_reviewers_in_place,
     streaming.STREAMING_REVIEWERS_IN_PLACE_SQL),
    ("daily_review_stats_late_cutoff", streaming.daily_review_stats_late_cutoff,
     streaming.DAILY_REVIEW_STATS_LATE_CUTOFF_SQL),
    ("review_history", streaming.review_history, streaming.REVIEW_HISTORY_SQL),
    ("streaming_unique_categories", streaming.streaming_unique_categories,
     streaming.STREAMING_UNIQUE_CATEGORIES_SQL),
]

# Queries whose row order is part of the result.
ORDERED = {"ratings_by_business_id", "top_rated", "top_k_rated", "top_rated_details", "unique_categories",
           "top_rated_job", "top_rated_details_job", "unique_categories_job", "streaming_unique_categories",
           "streaming_top_rated"}

SCALES = ["sf0.01", "odd"]
_CONNECTIONS: dict = {}


def connection(scale):
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duck(scale)
    return _CONNECTIONS[scale]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name, query, sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, scale, name, query, sql):
    result = query(spark, tables_dir(scale))
    got = result.collect()
    want = connection(scale).sql(sql).fetchall()
    assert bag(got) == bag(want)
    if name in ORDERED:
        assert [r[0] for r in got] == [r[0] for r in want]


def test_schemas_follow_the_column_lists(spark):
    d = tables_dir("sf0.001")
    assert tables.average_rating_by_business(spark, d).dtypes == [
        ("business_id", "string"), ("review_count", "bigint"), ("avg_rating", "float")]
    assert tables.top_k_rated(spark, d).dtypes == [
        ("business_id", "string"), ("avg_rating", "float"), ("rank", "int")]
    assert tables.top_rated_per_category(spark, d).dtypes == [
        ("category", "string"), ("rank", "int"), ("business_id", "string"), ("avg_rating", "float")]
    assert tables.average_rating_by_category(spark, d).dtypes == [
        ("category", "string"), ("business_count", "bigint"), ("review_count", "bigint"),
        ("avg_rating", "double")]
    assert tables.top_rated_result_size(spark, d).dtypes == [("label", "string"), ("size", "float")]
    assert tables.ingest_review_lines(spark, d).dtypes[-1] == ("stars_value", "float")
