"""Estimates against brute force, the rating model on held-out reviews, and
invariance of results under repartitioning and reordering of the input."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from support import bag, tables_dir
from reviewlens.plans import categories, estimates, ratings
from reviewlens.plans.places import reviewers_in_place, unique_categories
from reviewlens.plans.quality import deduplicate_reviews, invalid_review_stars


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.read.parquet(f"{tables_dir('sf0.01')}/reviews.parquet")


@pytest.fixture(scope="module")
def businesses(spark):
    return spark.read.parquet(f"{tables_dir('sf0.01')}/businesses.parquet")


def test_distinct_reviewers_estimate_within_tolerance(spark, reviews):
    got = {r.business_id: r.approx_reviewers
           for r in estimates.approx_distinct_reviewers_by_business(reviews).collect()}
    exact = {r.business_id: r.n for r in reviews.where("business_id IS NOT NULL AND user_id IS NOT NULL")
             .groupBy("business_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[b] - n) <= 0.05 * n + 1 for b, n in exact.items())


def test_distinct_reviewers_estimate_on_a_large_group(spark):
    # Made-up reviews: one business with 200,000 distinct reviewers.
    df = spark.range(200_000).select(F.lit("hot").alias("business_id"),
                                     F.concat(F.lit("u"), F.col("id").cast("string")).alias("user_id"))
    (row,) = estimates.approx_distinct_reviewers_by_business(df).collect()
    assert abs(row.approx_reviewers - 200_000) <= 0.05 * 200_000 + 1


def test_median_rank_bound(spark, reviews, businesses):
    got = {r.category: r.median_stars for r in categories.median_stars_by_category(reviews, businesses).collect()}
    pairs = categories.business_categories(businesses)
    from reviewlens.operators.projections import valid_ratings
    stars = pairs.join(valid_ratings(reviews, "business_id"), "business_id").groupBy("category").agg(
        F.sort_array(F.collect_list("stars")).alias("s"))
    for row in stars.collect():
        values, n = row.s, len(row.s)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[row.category]]
        assert any(abs(r - target) <= 0.01 * n for r in ranks)
    assert set(got) == {r.category for r in stars.collect()}


def test_heavy_hitters_threshold(spark, reviews):
    got = {r.business_id: r.approx_count for r in estimates.approx_most_reviewed_businesses(reviews).collect()}
    counts = reviews.where("business_id IS NOT NULL").groupBy("business_id").count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] > 0.01 * total:
            assert abs(got[r.business_id] - r["count"]) <= 0.001 * total
        if r["count"] < 0.005 * total:
            assert r.business_id not in got


@pytest.mark.parametrize("plan", [
    lambda r, b: ratings.average_rating_by_business(r),
    lambda r, b: ratings.top_rated(r),
    lambda r, b: ratings.top_rated_details(r, b),
    lambda r, b: reviewers_in_place(r, b),
    lambda r, b: unique_categories(b),
    lambda r, b: categories.average_rating_by_category(r, b),
    lambda r, b: categories.top_rated_per_category(r, b),
    lambda r, b: deduplicate_reviews(r),
    lambda r, b: invalid_review_stars(r),
])
def test_results_do_not_depend_on_partitioning(spark, reviews, businesses, plan):
    first = plan(reviews, businesses).collect()
    shuffled_reviews = reviews.repartition(13, F.rand(3)).orderBy(F.rand(5))
    shuffled_businesses = businesses.repartition(5, F.rand(11))
    second = plan(shuffled_reviews, shuffled_businesses).collect()
    assert bag(first) == bag(second)
