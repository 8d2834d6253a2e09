"""Physical plans: what must and must not appear for the queries to scale."""

from __future__ import annotations

import pytest

from support import tables_dir
from reviewlens.plans import places, tables


def executed_plan(df) -> str:
    """The final (adaptive) physical plan after running the query."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def d():
    return tables_dir("sf0.01")


ALL_QUERIES = [
    "read_business", "read_reviews", "numeric_ratings", "reviewer_ratings", "filter_address_contains",
    "explode_categories", "one_row_per_business", "distinct_reviewers", "average_rating_by_business",
    "ratings_by_business_id", "top_rated_result_size", "top_k_rated", "top_rated", "top_rated_details",
    "top_rated_min_reviews", "attach_business_details", "reviewer_average_rating", "most_active_reviewers",
    "unique_categories", "reviewers_in_place", "reviews_of_matching_businesses", "distinct_reviewers_in_place",
    "category_business_counts_in_place", "top_rated_in_place", "average_rating_by_category",
    "top_rated_per_category", "approx_median_stars_by_category", "orphan_reviews", "businesses_without_reviews",
    "conflicting_business_records", "deduplicate_reviews", "invalid_review_stars",
    "approx_distinct_reviewers_by_business", "approx_most_reviewed_businesses", "top_rated_per_city",
    "monthly_review_trend", "late_events_by_day",
]


@pytest.mark.parametrize("name", ALL_QUERIES)
def test_no_python_in_the_plan(spark, d, name):
    plan = executed_plan(getattr(tables, name)(spark, d))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                        "MapInPandas"):
        assert python_node not in plan


def test_reviewers_in_place_does_not_shuffle_reviews(spark, d):
    plan = executed_plan(tables.reviewers_in_place(spark, d))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan
    # The only exchange is the distinct of the small matching-id set.
    assert plan.count("Exchange hashpartitioning") <= 1


def test_top_rated_is_a_bounded_top_k(spark, d):
    df = tables.top_rated(spark, d)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_top_rated_details_has_no_sort_merge_join(spark, d):
    df = tables.top_rated_details(spark, d)
    assert "SortMergeJoin" not in executed_plan(df)
    # Both joins are planned as broadcasts of at most k rows (adaptive
    # execution may drop one whose build side turns out empty).
    assert df._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin") == 2


def test_per_category_top_k_limits_groups_before_the_shuffle(spark, d):
    df = tables.top_rated_per_category(spark, d)
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, d):
    reviews, businesses = tables.load(spark, d, "reviews"), tables.load(spark, d, "businesses")
    # The matching ids are computed before the join by default; this form leaves both scans in one plan.
    df = places.reviewers_in_place(reviews, businesses, max_broadcast_bytes=None)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "StringContains(full_address,Stanford)" in plan or "Contains(full_address" in plan
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:string>" in plan


def test_averages_use_partial_aggregation(spark, d):
    plan = executed_plan(tables.average_rating_by_business(spark, d))
    assert "partial_avg" in plan and "partial_count" in plan


def test_attach_details_reuses_the_aggregate_partitioning(spark, d):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(tables.attach_business_details(spark, d))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    # One exchange per aggregate and none added for the join.
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning(business_id") == 2


def test_shuffled_semi_join_splits_a_hot_key(spark):
    from pyspark.sql import functions as F
    from reviewlens.operators import semi_join
    # Made-up reviews: a third of 300,000 rows name one business.
    reviews = spark.range(300_000).select(
        F.col("id").cast("string").alias("review_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 5000).cast("string"))
        .alias("business_id"),
    )
    keys = spark.range(5000).select(F.col("id").cast("string").alias("business_id")).union(
        spark.createDataFrame([("hot",)], "business_id string"))
    # With 8 shuffle partitions a third of the rows is exactly five times the
    # median partition, the skew factor; a wider shuffle, as on a cluster, exceeds it.
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df = semi_join(reviews, keys, "business_id", max_broadcast_bytes=0)
        plan = executed_plan(df)
        assert df.count() == 300_000
    finally:
        for key in settings:
            spark.conf.unset(key)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert "SortMergeJoin" in plan and "skew=true" in plan
