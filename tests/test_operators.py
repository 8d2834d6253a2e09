"""Operators on small made-up rows, including the cases that look right but are wrong."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reviewlens import operators as op
from reviewlens.plans import ratings

REVIEW_SCHEMA = "review_id string, user_id string, business_id string, stars string"
BUSINESS_SCHEMA = "business_id string, full_address string, categories string"


def reviews_of(spark, rows):
    return spark.createDataFrame([(f"r{i}", u, b, s) for i, (u, b, s) in enumerate(rows)], REVIEW_SCHEMA)


def test_ties_go_to_the_smaller_id_by_bytes(spark):
    reviews = reviews_of(spark, [("u", "b9", "5"), ("u", "b10", "5"), ("u", "B2", "5"), ("u", "a1", "4")])
    got = [r.business_id for r in ratings.top_rated(reviews, k=2).collect()]
    assert got == ["B2", "b10"]  # uppercase before lowercase, 'b10' before 'b9'; no tie kept beyond k


def test_ranking_uses_single_precision_averages(spark):
    # 'a' averages 13/3 and 'b' has one review of the float nearest to it:
    # the doubles differ, the floats are equal, so the id decides.
    nearest = str(np.float32(13 / 3))
    reviews = reviews_of(spark, [("u", "a", "5"), ("u", "a", "4"), ("u", "a", "4"), ("u", "b", nearest)])
    rows = ratings.top_rated(reviews, k=2).collect()
    assert [r.business_id for r in rows] == ["a", "b"]
    assert rows[0].avg_rating == rows[1].avg_rating == float(np.float32(13 / 3))


def test_fewer_businesses_than_k_are_all_returned(spark):
    reviews = reviews_of(spark, [("u", "x", "3"), ("u", "y", "bad")])
    assert [r.business_id for r in ratings.top_rated(reviews).collect()] == ["x"]


def test_semi_join_never_multiplies_rows(spark):
    reviews = reviews_of(spark, [("u1", "b1", "5"), ("u1", "b1", "5"), ("u2", "b2", "4"), ("u3", None, "1")])
    keys = spark.createDataFrame([("b1",), ("b1",), ("b1",), (None,)], "business_id string")
    got = op.semi_join(reviews, keys, "business_id")
    assert got.columns == reviews.columns
    assert got.count() == 2
    anti = op.semi_join(reviews, keys, "business_id", how="left_anti")
    assert sorted(r.user_id for r in anti.collect()) == ["u2", "u3"]
    shuffled = op.semi_join(reviews, keys, "business_id", max_broadcast_bytes=0)
    assert shuffled.count() == 2


def test_attach_details_keeps_unknown_ids(spark):
    rated = spark.createDataFrame([("b1", 4.0), ("b2", 5.0)], "business_id string, avg_rating float")
    details = spark.createDataFrame([("b1", None, "List(A)")], BUSINESS_SCHEMA)
    got = {r.business_id: (r.full_address, r.categories, r.avg_rating)
           for r in op.attach_details(rated, details).collect()}
    assert got == {"b1": ("", "List(A)", 4.0), "b2": ("", "", 5.0)}


def test_one_row_per_key_prefers_text_over_null(spark):
    rows = [("b1", None, "List(Z)"), ("b1", "1 Main St", None), ("b1", "1 Main St", "List(A)"),
            ("b2", "x", None), ("b2", "x", None), ("b3", None, None)]
    got = {r.business_id: (r.full_address, r.categories)
           for r in op.one_row_per_key(spark.createDataFrame(rows, BUSINESS_SCHEMA)).collect()}
    assert got == {"b1": ("1 Main St", "List(A)"), "b2": ("x", None), "b3": (None, None)}


def test_result_size_of_empty_input(spark):
    empty = spark.createDataFrame([], "business_id string, avg_rating float")
    assert [tuple(r) for r in op.result_size(empty).collect()] == [("Tree Map Size = ", 0.0)]


def test_distinct_values_are_exact_bytes(spark):
    df = spark.createDataFrame([("Thai",), ("thai",), ("Thai",), ("",), (None,), ("Thai ",)], "c string")
    assert sorted(r.c for r in op.distinct_values(df, "c").collect()) == ["", "Thai", "Thai ", "thai"]


def test_filter_contains_is_case_and_space_sensitive(spark):
    rows = [("1", "5 Bay Rd East Palo Alto, CA", None), ("2", "7 Main St palo alto, ca", None),
            ("3", "1 Palo  Alto Ave, Austin", None), ("4", None, None), ("5", "9 Palo Alto St, Reno", None)]
    got = op.filter_address_contains(spark.createDataFrame(rows, BUSINESS_SCHEMA), "Palo Alto")
    assert sorted(r.business_id for r in got.collect()) == ["1", "5"]


def test_numeric_ratings_keeps_empty_ids_and_repeats(spark):
    reviews = reviews_of(spark, [("u", "", "4"), ("u", "", "4"), ("u", None, "4"), ("u", "b", "NaN")])
    got = [tuple(r) for r in op.numeric_ratings(reviews).collect()]
    assert got == [("", 4.0), ("", 4.0)]


def test_top_k_per_group_ranks_from_one(spark):
    df = spark.createDataFrame([("c", "b1", 5.0), ("c", "b2", 5.0), ("c", "b3", 4.0), ("d", "b4", 1.0)],
                               "category string, business_id string, avg_rating float")
    got = [(r.category, r.rank, r.business_id)
           for r in op.top_k_per_group(df, "category", 2, op.rating_order()).orderBy("category", "rank").collect()]
    assert got == [("c", 1, "b1"), ("c", 2, "b2"), ("d", 1, "b4")]


def test_average_is_independent_of_order_for_half_stars(spark):
    stars = ["4.5", "3.5", "5", "1", "2.5"] * 40
    reviews = reviews_of(spark, [("u", "b", s) for s in stars])
    first = ratings.average_rating_by_business(reviews).first()
    second = ratings.average_rating_by_business(reviews.orderBy(F.rand(1)).repartition(7)).first()
    assert first == second and first.review_count == 200
    assert first.avg_rating == float(np.float32(sum(map(float, stars)) / len(stars)))


def test_numbers_follow_the_order_of_the_values(spark):
    names = [f"b{k}" for k in range(300)] + ["B", "é", "", "_"]
    rows = spark.createDataFrame([(n,) for n in names * 2 + [None]], "name string").repartition(7)
    got = {r.name: r.number for r in op.numbered(rows, "name", "number").select("name", "number").collect()}
    assert got == {name: k for k, name in enumerate(sorted(names, key=str.encode))}
    assert op.numbered(rows.limit(0), "name", "number").count() == 0
