"""Suggestions against held-out reviews, and the erasure of users from made-up review tables."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewlens.plans import erasure, recommendations, tables
from reviewlens.plans.predictions import HELD_OUT_FROM
from support import bag, duck, grouped_types, tables_dir

DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DATED = "user_id string, business_id string, reviewed_at timestamp"

# Reviews of new pairs from October 2026 on, and how many of them the ten most reviewed businesses would have hit.
POPULAR_HITS_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, business_id, reviewed_at < '{HELD_OUT_FROM}' AS early FROM dated_reviews WHERE user_id <> '' AND business_id IS NOT NULL),
     known AS (SELECT user_id, business_id FROM r WHERE early),
     test AS (SELECT user_id, business_id FROM r WHERE NOT early AND user_id IN (SELECT user_id FROM known) EXCEPT FROM known),
     popular AS (SELECT business_id, count(*) AS n FROM known GROUP BY ALL),
     best AS (SELECT user_id, business_id FROM (SELECT DISTINCT user_id FROM known) CROSS JOIN popular ANTI JOIN known USING (user_id, business_id)
              QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, business_id) <= 10)
SELECT user_id, business_id, (user_id, business_id) IN (SELECT (user_id, business_id) FROM best) FROM test
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_suggestions_beat_the_most_reviewed_businesses(spark, scale):
    test = duck(scale).sql(POPULAR_HITS_SQL).fetchall()
    found = {(r.user_id, r.business_id) for r in tables.recommend_businesses(spark, tables_dir(scale)).collect()}
    assert len(test) >= 500
    assert sum((u, b) in found for u, b, _ in test) >= 1.3 * sum(popular for *_, popular in test)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_everyone_gets_ten_new_businesses(spark, scale):
    reviews = tables.load(spark, tables_dir(scale), "dated_reviews").where("user_id != '' and business_id is not null and reviewed_at < '2026-10-01'")
    known = {(r.user_id, r.business_id) for r in reviews.collect()}
    got = tables.recommend_businesses(spark, tables_dir(scale)).collect()
    businesses = {b for _, b in known}
    want = {u: min(10, len(businesses) - sum((u, b) in known for b in businesses)) for u, _ in known}
    assert sorted((r.user_id, r["rank"]) for r in got) == sorted((u, k) for u, n in want.items() for k in range(1, n + 1))
    assert len({(r.user_id, r.business_id) for r in got} - known) == len(got)
    assert {r.business_id for r in got} <= businesses


def test_like_minded_users_come_before_popular_businesses(spark):
    rows = [(f"a{u}", b, DAY) for u in range(3) for b in ("a", "b", "c")] + [(f"z{u}", "z", DAY) for u in range(9)]
    rows += [("new", "a", DAY), ("new", "a", DAY), ("all", None, DAY), ("", "q", DAY), (None, "q", DAY)] + [("all", b, DAY) for b in "abcz"]
    got = recommendations.recommend_businesses(spark.createDataFrame(rows, DATED), k=3).where("user_id in ('new', 'all')").collect()
    assert [r.business_id for r in sorted(got, key=lambda r: r["rank"])] == ["b", "c", "z"]
    assert recommendations.recommend_businesses(spark.createDataFrame([], DATED)).count() == 0


def test_many_reviews_of_one_user_are_scored_in_stretches(spark, monkeypatch):
    rows = [(f"u{k % 9}", f"b{k * k % 23}", DAY + dt.timedelta(days=k)) for k in range(150)]
    reviews = spark.createDataFrame(rows, DATED)
    whole = recommendations.recommend_businesses(reviews, k=5)
    assert "string" not in grouped_types(whole)
    monkeypatch.setattr(recommendations, "STRETCH", 3)
    assert bag(recommendations.recommend_businesses(reviews, k=5).collect()) == bag(whole.collect())


def test_users_vanish_from_every_table(spark, scratch):
    reviews = [("r1", "u1"), ("r1", "u1"), ("r2", "u2"), ("r3", None), ("r4", "U1"), ("r5", ""), ("r6", None)]
    events = [("r3", "u1", "upsert"), ("r3", None, "delete"), ("r2", None, "delete"), ("r5", "u2", "upsert"), ("r5", "u1", "upsert"), ("r5", "", "delete")]
    given = {"reviews": spark.createDataFrame(reviews, "review_id string, user_id string"),
             "events": spark.createDataFrame(events, "review_id string, user_id string, op string")}
    requests = spark.createDataFrame([("u1",), ("u1",), ("nobody",), ("",), (None,)], "user_id string")
    got = erasure.erase_reviewers_job(given, requests, f"{scratch}/1")
    assert bag(got.select("user_id", "reviews", "events").collect()) == bag([("u1", 4, 4), ("nobody", 0, 0)])
    left = {name: spark.read.parquet(f"{scratch}/1/{name}") for name in given}
    assert bag(left["reviews"].collect()) == bag([("r2", "u2"), ("r4", "U1"), ("r6", None)])
    assert bag(left["events"].collect()) == bag([("r2", None, "delete"), ("r5", "u2", "upsert")])
    again = erasure.erase_reviewers_job(left, requests, f"{scratch}/2")
    assert bag(again.select("user_id", "reviews", "events").collect()) == bag([("u1", 0, 0), ("nobody", 0, 0)])


def test_authors_are_looked_up_only_for_reviews_with_a_nameless_row(spark):
    rows = [("r1", "u1"), ("r2", "u2"), ("r2", "u2"), ("r3", "")]
    given = {"reviews": spark.createDataFrame(rows, "review_id string, user_id string"),
             "events": spark.createDataFrame([("r2", None), ("r3", "u3")], "review_id string, user_id string")}
    assert bag(erasure.authors(given).collect()) == bag([("r2", "u2"), ("r3", "u3")])
