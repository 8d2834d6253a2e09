"""Structured Streaming jobs over the review feed and the business table.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off: file sinks commit each micro-batch exactly once,
and the foreachBatch upserts (see `reviewlens.streaming.upsert`) give the
same tables when a batch is replayed. `trigger` defaults to `availableNow`,
which processes everything present and stops, as a scheduled run does;
pass e.g. `{"processingTime": "1 minute"}` for a continuously running job.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.stars import stars_value
from reviewlens.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small, key_set, semi_join
from reviewlens.operators.projections import explode_categories, filter_address_contains
from reviewlens.operators.ranking import rating_order, top_k
from reviewlens.session import ensure_checkpoint_dir
from reviewlens.sources import fs
from reviewlens.streaming import upsert
from reviewlens.streaming.feed import FEED_COLUMNS, FEED_SCHEMA, UPSERT, current_versions
from reviewlens.streaming.batches import read_batches, write_batch

AVAILABLE_NOW = {"availableNow": True}


def _run(writer, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or AVAILABLE_NOW)).start()
    if (trigger or AVAILABLE_NOW).get("availableNow") or (trigger or {}).get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# --------------------------------------------------------------------------
# Feed merge, ratings upsert and top k


class FeedTables:
    """The folders one feed-upsert job keeps below its work folder."""

    def __init__(self, work_dir: str):
        self.work_dir = work_dir.rstrip("/")
        self.state = f"{self.work_dir}/review_state"
        self.ratings = f"{self.work_dir}/ratings"
        self.top = f"{self.work_dir}/top"
        self.checkpoint = f"{self.work_dir}/_checkpoint"


def feed_batch_handler(tables: FeedTables, keep_ratings: bool = False, k: int | None = None):
    """The foreachBatch function: store a batch's newest versions, what they change in the ratings, and the top k.

    A batch that runs again compares with the reviews from before it, so
    both tables end up the same wherever the first attempt stopped.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        versions = current_versions(batch).checkpoint()
        if keep_ratings or k is not None:
            earlier = semi_join(read_batches(spark, tables.state, upsert.REVIEW_STATE, batch_id), versions, "review_id")
            changes = upsert.changed_versions(upsert.latest_versions(earlier), versions)
            write_batch(upsert.rating_changes(changes), tables.ratings, batch_id)
        write_batch(versions, tables.state, batch_id)
        if k is not None:
            write_batch(top_k(ratings_table(spark, tables).drop("review_count"), k=k), tables.top, batch_id)

    return handle


def run_feed_upserts(feed_stream: DataFrame, work_dir: str, keep_ratings: bool = False,
                     k: int | None = None, trigger: dict | None = None) -> FeedTables:
    """Apply the feed to the review state (and ratings, and the top k) under `work_dir`."""
    tables = FeedTables(work_dir)
    _run(feed_stream.writeStream.foreachBatch(feed_batch_handler(tables, keep_ratings, k)), tables.checkpoint, trigger)
    return tables


def merged_review_table(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """review_id, user_id, business_id, stars, updated_at of every live review."""
    return upsert.live_reviews(upsert.latest_versions(read_batches(spark, tables.state, upsert.REVIEW_STATE)))


def ratings_table(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """business_id, review_count, avg_rating of businesses with a valid current review."""
    return upsert.mean_ratings(read_batches(spark, tables.ratings, upsert.RATING_CHANGES))


def run_review_history(feed_stream: DataFrame, work_dir: str, trigger: dict | None = None) -> str:
    """Keep what every review said over time in a table below `work_dir`; returns its folder.

    A late event takes its place between the versions already stored.
    """
    table_dir = f"{work_dir.rstrip('/')}/history"
    handle = lambda batch, batch_id: write_batch(upsert.history_rows(batch), table_dir, batch_id)
    _run(feed_stream.writeStream.foreachBatch(handle), f"{work_dir.rstrip('/')}/_checkpoint", trigger)
    return table_dir


def review_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """review_id, user_id, business_id, stars, valid_from and valid_to (null: current) of every version."""
    return upsert.history_of_reviews(read_batches(spark, table_dir, upsert.HISTORY))


def latest_top(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The top k emitted after the most recent batch, best first."""
    history = spark.read.parquet(tables.top)
    last = history.agg(F.max("batch_id")).scalar()
    return history.where(F.col("batch_id") == last).drop("batch_id").orderBy(*rating_order())


# --------------------------------------------------------------------------
# Reviews of a place as they arrive


def reviewers_in_place_stream(feed_stream: DataFrame, businesses: DataFrame, output_dir: str,
                              checkpoint_dir: str, needle: str = "Stanford",
                              trigger: dict | None = None,
                              max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> StreamingQuery:
    """Append each distinct upsert event of a business in the place to `output_dir`, however late it arrives.

    Each micro-batch drops the events that earlier batches emitted; a
    redelivery repeats the original's received_at, so only earlier events in
    the batch's range of arrival times are read back. A batch writes its own
    folder, `batch_id=<n>`, and a replayed batch rewrites it. Deletes and later
    edits never retract a written row. Read the result with `emitted_reviews`.
    """
    ids = broadcast_if_small(key_set(filter_address_contains(businesses, needle), "business_id"),
                             max_broadcast_bytes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where(F.col("op") == F.lit(UPSERT)).join(ids, "business_id", "left_semi").select(*FEED_COLUMNS).distinct()
        if fs.exists(spark, output_dir):
            first, last = new.agg(F.min("received_at"), F.max("received_at")).first()
            earlier = emitted_reviews(spark, output_dir).where(F.col("batch_id") < F.lit(batch_id))
            new = new.subtract(earlier.where(F.col("received_at").between(F.lit(first), F.lit(last))).select(*FEED_COLUMNS))
        new.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    return _run(feed_stream.writeStream.foreachBatch(handle), checkpoint_dir, trigger)


def emitted_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    """The whole feed events that `reviewers_in_place_stream` has emitted, with the batch_id of each."""
    return spark.read.schema(T.StructType([*FEED_SCHEMA.fields, T.StructField("batch_id", T.LongType())])).parquet(output_dir)


# --------------------------------------------------------------------------
# Distinct categories of a place as business records arrive


def unique_categories_stream(business_stream: DataFrame, output_dir: str, checkpoint_dir: str,
                             needle: str = "Palo Alto", trigger: dict | None = None) -> StreamingQuery:
    """Append every category of the place to `output_dir` the first time it is seen.

    Each micro-batch takes its distinct categories (partial aggregation per
    task, so a category listed by a third of all records costs one row per
    task), drops those that earlier batches emitted (the vocabulary, broadcast
    after a size check) and writes the rest to `output_dir/batch_id=<n>`.
    A replayed batch rewrites its own folder and compares only with earlier
    batches, so a restart never emits a category twice. Read the result with
    `emitted_categories`.
    """
    return _run(business_stream.writeStream.foreachBatch(first_seen_categories_handler(output_dir, needle)),
                checkpoint_dir, trigger)


def first_seen_categories_handler(output_dir: str, needle: str = "Palo Alto"):
    """The foreachBatch function of `unique_categories_stream`; safe to rerun for a batch id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = explode_categories(filter_address_contains(batch, needle)).select("category").distinct()
        if fs.exists(spark, output_dir):
            earlier = emitted_categories(spark, output_dir).where(F.col("batch_id") < F.lit(batch_id))
            new = semi_join(new, earlier, "category", how="left_anti")
        new.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    return handle


def emitted_categories(spark: SparkSession, output_dir: str) -> DataFrame:
    """category and the batch_id that first emitted it, from `unique_categories_stream`."""
    return spark.read.schema("category string, batch_id long").parquet(output_dir)


# --------------------------------------------------------------------------
# Daily statistics with a lateness cutoff


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def day_deadline(day: Column, lateness_hours: int) -> Column:
    """End of `day` (UTC) plus the allowed lateness."""
    end = (F.unix_date(day).cast("long") + F.lit(1)) * F.lit(86400)
    return F.timestamp_seconds(end + F.lit(lateness_hours * 3600))


def counted_events(feed: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Upserts with a business id that arrived by the end of their day plus the lateness."""
    day = utc_day(F.col("updated_at"))
    return feed.where(
        (F.col("op") == F.lit(UPSERT)) & F.col("business_id").isNotNull()
        & (F.col("received_at") <= day_deadline(day, lateness_hours))
    )


def _daily_aggregates(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg(stars_value(F.col("stars")).cast("double")).alias("avg_stars"),
    )


def daily_review_stats(feed: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """The daily statistics over a static set of events (exact repeats once)."""
    events = counted_events(feed.select(*FEED_COLUMNS).distinct(), lateness_hours)
    stats = _daily_aggregates(events.groupBy("business_id", utc_day(F.col("updated_at")).alias("day")))
    return stats.select("business_id", "day", "event_count", "avg_stars")


class DailyStats:
    """The folders of one daily-statistics job and what they hold so far."""

    def __init__(self, work_dir: str, lateness_hours: int = 48, disorder_hours: int = 24):
        self.work_dir, self.lateness_hours = work_dir.rstrip("/"), lateness_hours
        self.closing_hours = lateness_hours + disorder_hours

    def clock(self, spark: SparkSession, before: int | None = None) -> datetime:
        """The latest arrival time seen, or seen before a batch."""
        number = fs.newest(spark, f"{self.work_dir}/clock", before)
        text = fs.read_text(spark, f"{self.work_dir}/clock/{number}") if number is not None else "1970-01-01T00:00:00+00:00"
        return datetime.fromisoformat(text)

    def _is_closed(self, clock: datetime) -> Column:
        return day_deadline(F.col("day"), self.closing_hours) < F.lit(clock)

    def _events(self, spark: SparkSession) -> DataFrame:
        fields = [*FEED_SCHEMA.fields, T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())]
        return spark.read.schema(T.StructType(fields)).parquet(f"{self.work_dir}/events")

    def _stats(self, events: DataFrame) -> DataFrame:
        distinct = events.select(*FEED_COLUMNS, "day").distinct()
        return _daily_aggregates(distinct.groupBy("business_id", "day"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's counted events and write the days that it closes; safe to rerun."""
        spark = batch.sparkSession
        before = self.clock(spark, batch_id)
        latest = batch.agg(F.unix_micros(F.max("received_at"))).first()[0]
        if latest is None:
            return
        clock = max(before, datetime.fromtimestamp(latest / 1e6, timezone.utc))
        events = counted_events(batch.select(*FEED_COLUMNS), self.lateness_hours).withColumn("day", utc_day(F.col("updated_at")))
        # A task writes each day's events apart, so that later batches read only the days they need.
        events.distinct().write.mode("overwrite").partitionBy("day").parquet(f"{self.work_dir}/events/batch_id={batch_id}")
        known = self._events(spark).where(F.col("batch_id") <= batch_id)
        # Days that had closed before an event of theirs was read are written again; there are few, as files are read nearly in order.
        late = [r.day for r in known.where((F.col("batch_id") == batch_id) & self._is_closed(before)).select("day").distinct().collect()]
        closing = known.where((self._is_closed(clock) & ~self._is_closed(before)) | F.col("day").isin(late))
        self._stats(closing).write.mode("overwrite").parquet(f"{self.work_dir}/closed/batch_id={batch_id}")
        fs.publish_text(spark, f"{self.work_dir}/clock/{batch_id}", clock.isoformat())

    def closed_days(self, spark: SparkSession) -> DataFrame:
        """business_id, day, event_count and avg_stars of the closed days, as the last batch that wrote them has them."""
        written = spark.read.schema("business_id string, day date, event_count bigint, avg_stars double, batch_id long").parquet(f"{self.work_dir}/closed")
        last = written.groupBy("business_id", "day").agg(F.max(F.struct("batch_id", "event_count", "avg_stars")).alias("s"))
        return last.select("business_id", "day", "s.event_count", "s.avg_stars")

    def open_days(self, spark: SparkSession) -> DataFrame:
        """The same for the days that may still get events, as they stand."""
        return self._stats(self._events(spark).where(~self._is_closed(self.clock(spark))))


def daily_review_stats_stream(feed_stream: DataFrame, work_dir: str, lateness_hours: int = 48, disorder_hours: int = 24,
                              trigger: dict | None = None) -> DailyStats:
    """Write each (business, day) row when its day has closed, and again if an event of it is read later still.

    A day closes when an event has arrived later than the day's end plus the
    lateness, plus `disorder_hours` for files that are read out of order. Only
    arrival times count, so an event dated in the future closes nothing.
    """
    stats = DailyStats(work_dir, lateness_hours, disorder_hours)
    _run(feed_stream.writeStream.foreachBatch(stats.handle), f"{stats.work_dir}/_checkpoint", trigger)
    return stats
