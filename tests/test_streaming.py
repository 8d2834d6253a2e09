"""Streaming jobs: several batches, out-of-order files, restarts and replays.

The feed is split into files that a stream reads one per micro-batch. Every
final table must equal the same computation over the whole feed at once.
"""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from support import bag, tables_dir
from reviewlens.plans.places import unique_categories
from reviewlens.streaming import jobs
from reviewlens.streaming.feed import FEED_SCHEMA, current_reviews, read_feed_stream
from reviewlens.streaming import upsert
from reviewlens.streaming.batches import compact, read_batches, write_batch
from reviewlens.plans.ratings import average_rating_by_business


def split_table(source: str, folder: str, parts: int, shuffle: bool, prefix: str) -> list[str]:
    """Write the rows of a Parquet table into `parts` files; return their paths in order."""
    table = pq.read_table(source)
    order = np.arange(table.num_rows)
    if shuffle:
        np.random.default_rng(7).shuffle(order)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(np.array_split(order, parts)):
        path = os.path.join(folder, f"{prefix}-{i:02d}.parquet")
        pq.write_table(table.take(chunk), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def feed_path():
    return f"{tables_dir('sf0.01')}/review_feed.parquet"


@pytest.fixture
def feed_static(spark, feed_path):
    return spark.read.parquet(feed_path)


def stage_files(paths: list[str], folder: str, count: int) -> None:
    """Make the first `count` files visible to the stream (hard links, no copy)."""
    os.makedirs(folder, exist_ok=True)
    for path in paths[:count]:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def test_feed_merge_over_shuffled_batches_with_restart(spark, scratch, feed_path, feed_static):
    paths = split_table(feed_path, f"{scratch}/all", 4, shuffle=True, prefix="feed")
    inbox = f"{scratch}/inbox"
    stage_files(paths, inbox, 2)
    stream = lambda: read_feed_stream(spark, inbox, max_files_per_trigger=1)
    jobs.run_feed_upserts(stream(), f"{scratch}/work", keep_ratings=True, k=10)
    stage_files(paths, inbox, 4)  # the job stops, more files arrive, it restarts
    tables = jobs.run_feed_upserts(stream(), f"{scratch}/work", keep_ratings=True, k=10)

    assert bag(jobs.merged_review_table(spark, tables).collect()) == bag(current_reviews(feed_static).collect())
    expected = average_rating_by_business(current_reviews(feed_static))
    assert bag(jobs.ratings_table(spark, tables).collect()) == bag(expected.collect())
    top = [r.business_id for r in jobs.latest_top(spark, tables).collect()]
    want = [r.business_id for r in expected.orderBy(expected.avg_rating.desc(), "business_id").limit(10).collect()]
    assert top == want
    assert spark.read.parquet(tables.top).select("batch_id").distinct().count() == 4


def test_replayed_batches_change_nothing(spark, scratch, feed_path, feed_static, monkeypatch):
    paths = split_table(feed_path, f"{scratch}/all", 3, shuffle=True, prefix="feed")
    batches = [spark.read.parquet(p) for p in paths]
    handler = jobs.feed_batch_handler(jobs.FeedTables(f"{scratch}/work"), keep_ratings=True)
    handler(batches[0], 0)
    handler(batches[1], 1)
    handler(batches[1], 1)  # replay after a failure past both writes
    # A failure after the ratings were written but not the reviews, then the replay.
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "write_batch", lambda rows, folder, number: write_batch(rows, folder, number) if folder.endswith("ratings") else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            handler(batches[2], 2)
    handler(batches[2], 2)
    handler(batches[2], 2)
    tables = jobs.FeedTables(f"{scratch}/work")
    expected = average_rating_by_business(current_reviews(feed_static))
    assert bag(jobs.ratings_table(spark, tables).collect()) == bag(expected.collect())
    assert bag(jobs.merged_review_table(spark, tables).collect()) == bag(current_reviews(feed_static).collect())


def test_deletes_and_stale_events(spark, scratch):
    # Made-up feed events: an edit, a delete, a stale upsert after the delete
    # and an exact redelivery.
    rows = [
        ("r1", "u1", "b1", "4.0", "upsert", "2025-01-01 10:00:00", "2025-01-01 10:01:00"),
        ("r1", "u1", "b1", "2.0", "upsert", "2025-01-02 10:00:00", "2025-01-02 10:01:00"),
        ("r2", "u2", "b1", "5.0", "upsert", "2025-01-01 11:00:00", "2025-01-01 11:01:00"),
        ("r2", None, None, None, "delete", "2025-01-03 11:00:00", "2025-01-03 11:01:00"),
        ("r2", "u2", "b1", "3.0", "upsert", "2025-01-02 11:00:00", "2025-01-04 11:01:00"),
        ("r3", "u3", "b2", "bad", "upsert", "2025-01-01 12:00:00", "2025-01-01 12:01:00"),
        ("r3", "u3", "b2", "bad", "upsert", "2025-01-01 12:00:00", "2025-01-01 12:01:00"),
    ]
    schema = "review_id string, user_id string, business_id string, stars string, op string, " \
             "updated_at string, received_at string"
    df = spark.createDataFrame(rows, schema).selectExpr(
        "review_id", "user_id", "business_id", "stars", "op",
        "cast(updated_at as timestamp) updated_at", "cast(received_at as timestamp) received_at")
    handler = jobs.feed_batch_handler(jobs.FeedTables(scratch), keep_ratings=True)
    for i, row in enumerate(df.collect()):
        handler(spark.createDataFrame([row], df.schema), i)
    tables = jobs.FeedTables(scratch)
    reviews = {r.review_id: r.stars for r in jobs.merged_review_table(spark, tables).collect()}
    assert reviews == {"r1": "2.0", "r3": "bad"}
    ratings = [tuple(r) for r in jobs.ratings_table(spark, tables).collect()]
    assert ratings == [("b1", 1, 2.0)]


def test_a_deleted_giant_leaves_the_other_stars(spark, scratch):
    at = lambda day: datetime(2026, 1, day)
    events = [("r1", "u", "b", "1e30", "upsert", at(1), at(1)), ("r2", "u", "b", "4.0", "upsert", at(1), at(1)), ("r1", None, None, None, "delete", at(2), at(2))]
    for name, batches in {"one": [events], "three": [[e] for e in events]}.items():
        tables = jobs.FeedTables(f"{scratch}/{name}")
        for number, batch in enumerate(batches):
            jobs.feed_batch_handler(tables, keep_ratings=True)(spark.createDataFrame(batch, FEED_SCHEMA), number)
        assert [tuple(r) for r in jobs.ratings_table(spark, tables).collect()] == [("b", 1, 4.0)]


def test_a_compacted_table_goes_on(spark, scratch, feed_path, feed_static):
    first, second = (spark.read.parquet(p) for p in split_table(feed_path, f"{scratch}/all", 2, shuffle=True, prefix="feed"))
    old, new = jobs.FeedTables(f"{scratch}/old"), jobs.FeedTables(f"{scratch}/new")
    jobs.feed_batch_handler(old, keep_ratings=True)(first, 5)
    compact(upsert.latest_versions(read_batches(spark, old.state, upsert.REVIEW_STATE)), new.state, 5)
    compact(upsert.summed_ratings(read_batches(spark, old.ratings, upsert.RATING_CHANGES)), new.ratings, 5)
    jobs.feed_batch_handler(new, keep_ratings=True)(second, 6)
    assert bag(jobs.merged_review_table(spark, new).collect()) == bag(current_reviews(feed_static).collect())
    assert bag(jobs.ratings_table(spark, new).collect()) == bag(average_rating_by_business(current_reviews(feed_static)).collect())


def test_review_history_ignores_order_batches_and_replays(spark, scratch, feed_path, feed_static):
    paths = split_table(feed_path, f"{scratch}/all", 3, shuffle=True, prefix="feed")
    for number, path in enumerate(paths):
        for _ in range(2):
            write_batch(upsert.history_rows(spark.read.parquet(path)), f"{scratch}/split", number)
    write_batch(upsert.history_rows(feed_static), f"{scratch}/whole", 0)
    split = jobs.review_history(spark, f"{scratch}/split")
    assert bag(split.collect()) == bag(jobs.review_history(spark, f"{scratch}/whole").collect())
    current = split.where("valid_to is null").select("review_id", "user_id", "business_id", "stars", "valid_from")
    assert bag(current.collect()) == bag(current_reviews(feed_static).collect())


def test_daily_stats_close_days_once(spark, scratch, feed_path, feed_static):
    paths = split_table(feed_path, f"{scratch}/all", 4, shuffle=False, prefix="feed")
    inbox = f"{scratch}/inbox"
    for visible in (2, 4, 4):  # the last restart finds no new files
        stage_files(paths, inbox, visible)
        stats = jobs.daily_review_stats_stream(read_feed_stream(spark, inbox, max_files_per_trigger=1), f"{scratch}/work")
    closed = stats.closed_days(spark)
    assert closed.count() == closed.select("business_id", "day").distinct().count() > 0, "each day written once"
    result = closed.unionByName(stats.open_days(spark))
    assert bag(result.collect()) == bag(jobs.daily_review_stats(feed_static).collect())


def test_an_event_dated_in_the_future_closes_no_day(spark, scratch):
    at = lambda day, month=1: datetime(2026, month, day, 12)
    stats = jobs.DailyStats(scratch)
    for number, (updated, received) in enumerate([(at(1), at(1)), (at(1, 9), at(1)), (at(1), at(2)), (at(8), at(8))]):
        event = (f"r{number}", "u", "b", "4.0", "upsert", updated, received)  # made-up events
        stats.handle(spark.createDataFrame([event], FEED_SCHEMA), number)
    assert [(str(r.day), r.event_count) for r in stats.closed_days(spark).collect()] == [("2026-01-01", 2)]
    assert sorted(str(r.day) for r in stats.open_days(spark).collect()) == ["2026-01-08", "2026-09-01"]


def test_an_event_read_after_its_day_closed_still_counts(spark, scratch):
    at = lambda day: datetime(2026, 1, day, 12)
    stats = jobs.DailyStats(scratch)
    for number, (review, day) in enumerate([("r1", 1), ("r2", 9), ("r3", 1)]):  # r3 arrived in time but is read last
        stats.handle(spark.createDataFrame([(review, "u", "b", "4.0", "upsert", at(day), at(day))], FEED_SCHEMA), number)
    assert [(str(r.day), r.event_count) for r in stats.closed_days(spark).collect()] == [("2026-01-01", 2)]


def test_reviewers_in_place_stream_restart_does_not_duplicate(spark, scratch, feed_path, feed_static):
    businesses = spark.read.parquet(f"{tables_dir('sf0.01')}/businesses.parquet")
    paths = split_table(feed_path, f"{scratch}/all", 3, shuffle=False, prefix="feed")
    inbox = f"{scratch}/inbox"
    out, checkpoint = f"{scratch}/out", f"{scratch}/ck"
    for visible in (1, 3):
        stage_files(paths, inbox, visible)
        jobs.reviewers_in_place_stream(read_feed_stream(spark, inbox, max_files_per_trigger=1), businesses,
                                       out, checkpoint)
    ids = businesses.where(businesses.full_address.contains("Stanford")).select("business_id")
    expected = (feed_static.where("op = 'upsert'").join(ids, "business_id", "left_semi").distinct()
                .select("review_id", "user_id", "stars", "updated_at"))
    assert bag(jobs.emitted_reviews(spark, out).select("review_id", "user_id", "stars", "updated_at").collect()) == bag(expected.collect())


def test_unique_categories_stream_emits_each_category_once(spark, scratch):
    source = f"{tables_dir('sf0.01')}/businesses.parquet"
    paths = split_table(source, f"{scratch}/all", 3, shuffle=True, prefix="biz")
    inbox = f"{scratch}/inbox"
    out, checkpoint = f"{scratch}/out", f"{scratch}/ck"
    schema = spark.read.parquet(source).schema
    for visible in (2, 3):
        stage_files(paths, inbox, visible)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(inbox)
        jobs.unique_categories_stream(stream, out, checkpoint)
    written = [r.category for r in jobs.emitted_categories(spark, out).collect()]
    assert len(written) == len(set(written))
    expected = [r.category for r in unique_categories(spark.read.parquet(source)).collect()]
    assert sorted(written) == expected


def test_first_seen_categories_survive_replays(spark, scratch):
    source = f"{tables_dir('sf0.01')}/businesses.parquet"
    paths = split_table(source, f"{scratch}/all", 3, shuffle=True, prefix="biz")
    batches = [spark.read.parquet(p) for p in paths]
    out = f"{scratch}/out"
    handle = jobs.first_seen_categories_handler(out)
    handle(batches[0], 0)
    handle(batches[1], 1)
    handle(batches[1], 1)  # replayed after a failure
    handle(batches[2], 2)
    written = [r.category for r in jobs.emitted_categories(spark, out).collect()]
    assert len(written) == len(set(written))
    expected = [r.category for r in unique_categories(spark.read.parquet(source)).collect()]
    assert sorted(written) == expected
