"""Credibility, rings, level shifts and record matching on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from reviewlens.plans import reputation

SCHEMA = "review_id string, user_id string, business_id string, stars string, reviewed_at timestamp"
START = dt.datetime(2026, 1, 1, 12)


def table(spark, rows):
    """Reviews from (user, business, stars, day)."""
    return spark.createDataFrame([(f"r{k}", u, b, s, START + dt.timedelta(days=d)) for k, (u, b, s, d) in enumerate(rows)], SCHEMA)


def test_credibility_equals_a_small_dense_computation(spark, scratch):
    draw = random.Random(1)
    rows = [(f"u{draw.randrange(12)}", f"b{draw.randrange(6)}", str(draw.randrange(1, 6)), 0) for _ in range(90)]
    odd = [("", "b1", "5", 0), (None, "b1", "5", 0), ("u1", None, "5", 0), ("u1", "b1", "bad", 0)]
    reviews = table(spark, rows + odd)
    got = {r.user_id: r for r in reputation.reviewer_credibility(reviews.unionByName(reviews.limit(20)), scratch + "/fair").collect()}

    users, businesses = (sorted({r[k] for r in rows}) for k in (0, 1))
    u, b, x = (np.array(v) for v in zip(*((users.index(r[0]), businesses.index(r[1]), float(r[2])) for r in rows)))
    weight = np.ones(len(users))
    for _ in range(500):
        fair = np.bincount(b, weight[u] * x) / np.bincount(b, weight[u])
        weight = 1 / np.sqrt(1 + np.bincount(u, (x - fair[b]) ** 2) / np.bincount(u))
    assert set(got) == set(users)
    for name, expected, count in zip(users, weight, np.bincount(u)):
        assert got[name].credibility == pytest.approx(expected, rel=1e-4) and got[name].review_count == count
    written = {r.business_id: r for r in spark.read.parquet(scratch + "/fair").collect()}
    for name, expected, mean in zip(businesses, fair, np.bincount(b, x) / np.bincount(b)):
        assert written[name].fair_rating == pytest.approx(expected, rel=1e-4) and written[name].avg_stars == pytest.approx(mean)


def test_credibility_stays_the_same_without_broadcasts(spark, scratch, monkeypatch):
    draw = random.Random(2)
    reviews = table(spark, [(f"u{draw.randrange(12)}", f"b{draw.randrange(6)}", str(draw.randrange(1, 6)), 0) for _ in range(90)])
    small = {r.user_id: r.credibility for r in reputation.reviewer_credibility(reviews, scratch + "/small").collect()}
    marked = []
    monkeypatch.setattr(reputation, "REPEATED_BROADCAST_ROWS", 5)
    monkeypatch.setattr(reputation.F, "broadcast", lambda df: marked.append(df.columns) or df)
    large = {r.user_id: r.credibility for r in reputation.reviewer_credibility(reviews, scratch + "/large").collect()}
    assert large == pytest.approx(small)
    assert not [columns for columns in marked if {"credibility", "fair_rating"} & set(columns)]


def test_nobody_is_credible_in_an_empty_table(spark, scratch):
    assert reputation.reviewer_credibility(table(spark, []), scratch + "/fair").count() == 0


def test_rings_are_found_and_popular_businesses_left_alone(spark):
    ring = [(f"z{k}", f"b{n}", "5.0" if k % 2 else "5", n) for k in range(4) for n in range(3)]
    # y1 to y4 meet the ring's z0 at a business of both and have two more of their own.
    linked = [(f"y{k}", b, "4", d) for k in range(1, 5) for b, d in (("c1", 9), ("c2", 9), ("c3", 9))] + [("z0", "c1", "4", 9)]
    crowd = [(f"fan{k}", b, "5", 1) for k in range(101) for b in ("p1", "p2", "p3")]  # more users than an occasion may have
    trio = [(f"t{k}", f"d{n}", "1", n) for k in range(3) for n in range(5)]
    chain = [("w1", "b0", "5", 0), ("w1", "b1", "5", 1), ("w2", "b0", "4", 0)]  # too few businesses, other stars
    found = {r.user_id: (r.ring_id, r.business_count) for r in reputation.reviewer_rings(table(spark, ring * 2 + linked + crowd + trio + chain)).collect()}
    assert found == {**{f"z{k}": ("y1", 4 if k == 0 else 3) for k in range(4)}, **{f"y{k}": ("y1", 3) for k in range(1, 5)}}
    assert reputation.reviewer_rings(table(spark, [])).count() == 0


def test_a_planted_shift_is_dated_and_steady_businesses_have_none(spark):
    draw = random.Random(2)
    shifted = [(f"u{d}", "moved", str(draw.choice([4, 5]) if d < 40 else draw.choice([1, 2])), d) for d in range(80)]
    steady = [(f"u{d}", "steady", "4.1", d) for d in range(80)] + [(f"u{d}", "young", "5" if d < 15 else "1", d) for d in range(30)]
    (row,) = reputation.rating_level_shifts(table(spark, shifted + steady)).collect()
    assert (row.business_id, row.shift_day, row.count_before, row.count_after) == ("moved", dt.date(2026, 2, 10), 40, 40)
    assert row.gain > 0.7


def test_later_and_simultaneous_reviews_do_not_count(spark):
    rows = [("a", "b", "5", 0), ("c", "b", "1", 0), ("d", "b", "bad", 1), ("e", "b", "3", 1), ("f", "b", "4", 400), ("g", "x", "2", 3)]
    found = {r.user_id: (r.earlier_count, r.earlier_avg) for r in reputation.rating_at_review_time(table(spark, rows)).collect()}
    assert found == {"a": (0, None), "c": (0, None), "d": (2, 3.0), "e": (2, 3.0), "f": (3, 3.0), "g": (0, None)}
