"""Shared reviewers on a small made-up table, and what a failed directory release leaves behind."""

from __future__ import annotations

import pytest

from reviewlens.plans import jobs
from reviewlens.plans.activity import businesses_reviewed_together
from support import grouped_types


def test_pairs_that_share_only_busy_reviewers_are_found(spark):
    # Three users review a, b and c; two more review a only; d shares just two of them.
    rows = [(b, u) for b in "abc" for u in ("u1", "u2", "u3")] + [("a", "u4"), ("a", "u5"), ("d", "u1"), ("d", "u2"), ("a", ""), ("a", None), ("a", "u1")]
    got = businesses_reviewed_together(spark.createDataFrame(rows, "business_id string, user_id string"), k=1).collect()
    assert sorted(map(tuple, got)) == [("a", 1, "b", 3, 0.6), ("b", 1, "c", 3, 1.0), ("c", 1, "b", 3, 1.0)]


def test_pairs_of_businesses_are_grouped_by_numbers(spark):
    rows = [(f"b{k % 7}", f"u{k % 5}") for k in range(60)]
    found = businesses_reviewed_together(spark.createDataFrame(rows, "business_id string, user_id string"), min_shared=1)
    assert found.count() == 7 * 5 and "string" not in grouped_types(found)


def test_a_failed_release_leaves_the_earlier_one(spark, scratch, monkeypatch):
    lines = lambda *texts: spark.createDataFrame([(t,) for t in texts], "line string")
    reviews = lines("r1::u::b1::4.0", "r2::u::b1::5f", "r3::u::elsewhere::3.0", "r4::u::b1::bad")
    first = jobs.directory_release_job(lines("b1::1 Road::List(Bars, Food,Bars)", "b2"), reviews, scratch).collect()
    assert [tuple(r) for r in first] == [("b1", "1 Road", ["Bars", "Food"], 2, 4.5, [(4.0, 1), (5.0, 1)])]
    monkeypatch.setattr(jobs, "write_quarantine", lambda rejected, path: rejected.limit(0).write.parquet(path))
    with pytest.raises(jobs.UnaccountedLinesError):
        jobs.directory_release_job(lines("b9::9 Road::List(Bars)", "b2"), reviews, scratch)
    assert jobs.read_directory(spark, scratch).collect() == first
