"""Trends over the review feed: the current reviews month by month, and arrival lateness per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.stars import stars_value
from reviewlens.plans.categories import CATEGORY_PAIRS_SQL, business_categories
from reviewlens.plans.sql import CURRENT_FEED_VERSION_SQL, stars_value_sql
from reviewlens.streaming.feed import DELETE, FEED_COLUMNS, UPSERT, current_reviews
from reviewlens.streaming.jobs import day_deadline, utc_day


def monthly_review_trend(feed: DataFrame) -> DataFrame:
    """Per business and UTC calendar month of updated_at, the current reviews' count and mean.

    The feed is first merged (latest version per review_id; deletes remove
    the review), so edits move a review to the month of its latest version
    and deleted reviews count nowhere. review_count counts current reviews of
    the month, rated_count those with valid stars, and avg_stars is their
    mean as a double (NULL when none is valid). Reviews without a business id
    are left out.
    """
    current = current_reviews(feed).where(F.col("business_id").isNotNull())
    value = stars_value(F.col("stars")).cast("double")
    month = F.trunc(utc_day(F.col("updated_at")), "month")
    return current.groupBy("business_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count(value).alias("rated_count"),
        F.avg(value).alias("avg_stars"),
    )


MONTHLY_REVIEW_TREND_SQL = f"""
SELECT business_id, CAST(date_trunc('month', CAST(to_timestamp(floor(epoch(updated_at) / 86400) * 86400)
                                                  AS DATE)) AS DATE) AS month,
       count(*) AS review_count, count(v) AS rated_count, avg(v) AS avg_stars
FROM (SELECT business_id, updated_at, CAST({stars_value_sql('stars')} AS DOUBLE) AS v
      FROM ({CURRENT_FEED_VERSION_SQL}))
WHERE business_id IS NOT NULL
GROUP BY ALL
"""


def late_events_by_day(feed: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Per UTC day of updated_at: how many upsert events arrived, and how many too late.

    Exact redeliveries count once. An event is late when its received_at is
    after the end of its day plus `lateness_hours`, the rule by which the
    daily statistics drop it. max_delay_hours is the longest arrival delay
    (received_at minus updated_at) of the day's events, in hours.
    """
    events = feed.select(*FEED_COLUMNS).distinct().where(
        (F.col("op") == F.lit(UPSERT)) & F.col("business_id").isNotNull()
    )
    day = utc_day(F.col("updated_at"))
    late = F.col("received_at") > day_deadline(day, lateness_hours)
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("updated_at"))) / F.lit(3.6e9)
    return events.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count(F.when(late, F.lit(1))).alias("late_count"),
        F.max(delay).alias("max_delay_hours"),
    )


LATE_EVENTS_BY_DAY_SQL = """
SELECT CAST(to_timestamp(d * 86400) AS DATE) AS day, count(*) AS event_count,
       count(*) FILTER (WHERE epoch_us(received_at) > ((d + 1) * 86400 + 48 * 3600) * 1000000) AS late_count,
       max((epoch_us(received_at) - epoch_us(updated_at)) / 3.6e9) AS max_delay_hours
FROM (SELECT DISTINCT *, floor(epoch(updated_at) / 86400) AS d FROM review_feed)
WHERE op = 'upsert' AND business_id IS NOT NULL
GROUP BY d
"""


def _current_by_stars_and_business(feed: DataFrame) -> DataFrame:
    """review_id and its current event `v`, a delete included; of equal moments the greatest stars, then business, count."""
    event = F.struct("updated_at", "received_at", (F.col("op") == F.lit(DELETE)).alias("is_delete"), "stars", "business_id")
    return feed.groupBy("review_id").agg(F.max(event).alias("v"))


def category_monthly_trend(feed: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per category and UTC month of the last change: current reviews, and the mean of their valid stars.

    Reviews are counted per business first, so none is copied per category.
    """
    current = _current_by_stars_and_business(feed).where("not v.is_delete").select("v.*")
    value = stars_value(F.col("stars")).cast("double")
    months = current.groupBy("business_id", F.trunc(utc_day(F.col("updated_at")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count(value).alias("rated"), F.sum(value).alias("total"))
    return business_categories(businesses).join(months, "business_id").groupBy("category", "month").agg(
        F.sum("reviews").alias("review_count"), F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_stars"))


_CURRENT_SQL = """
SELECT * FROM {feed}
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, received_at DESC, op,
                           stars DESC NULLS LAST, business_id DESC NULLS LAST) = 1
"""

CATEGORY_MONTHLY_TREND_SQL = f"""
SELECT category, CAST(date_trunc('month', timezone('UTC', updated_at)) AS DATE) AS month, count(*) AS review_count,
       avg(CAST({stars_value_sql('stars')} AS DOUBLE)) AS avg_stars
FROM ({_CURRENT_SQL.format(feed='review_feed')}) JOIN ({CATEGORY_PAIRS_SQL}) USING (business_id)
WHERE op = 'upsert'
GROUP BY ALL
"""


def rating_drift(reviews: DataFrame, feed: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Businesses whose mean stars move by more than `threshold` once the feed is applied to `reviews`.

    Every review that the feed names gives way to its current event there, or
    to nothing if that is a delete.
    """
    current = _current_by_stars_and_business(feed)
    stored = reviews.select("review_id", "business_id", "stars").join(current.select("review_id", F.lit(True).alias("named")), "review_id", "left")
    row = lambda before, after: ["business_id", stars_value(F.col("stars")).cast("double").alias("value"), before.alias("before"), after.alias("after")]
    rows = stored.select(*row(F.lit(True), F.col("named").isNull())).union(
        current.where("not v.is_delete").select("v.*").select(*row(F.lit(False), F.lit(True))))
    side = lambda name: [F.count(F.when(F.col(name), 1)).alias(f"count_{name}"), F.avg(F.when(F.col(name), F.col("value"))).alias(f"avg_{name}")]
    means = rows.where("business_id is not null and value is not null").groupBy("business_id").agg(*side("before"), *side("after"))
    return means.withColumn("drift", F.col("avg_after") - F.col("avg_before")).where(F.abs("drift") > threshold)


RATING_DRIFT_SQL = f"""
WITH feed AS (SELECT * FROM review_feed UNION ALL SELECT * FROM review_edits),
     kept AS (SELECT business_id, stars FROM reviews WHERE review_id NOT IN (SELECT review_id FROM feed)
              UNION ALL SELECT business_id, stars FROM ({_CURRENT_SQL.format(feed='feed')}) WHERE op = 'upsert'),
     b AS (SELECT business_id, count(v) AS n, avg(v) AS mean
           FROM (SELECT business_id, CAST({stars_value_sql('stars')} AS DOUBLE) AS v FROM reviews) GROUP BY ALL),
     a AS (SELECT business_id, count(v) AS n, avg(v) AS mean
           FROM (SELECT business_id, CAST({stars_value_sql('stars')} AS DOUBLE) AS v FROM kept) GROUP BY ALL)
SELECT business_id, b.n AS count_before, b.mean AS avg_before, a.n AS count_after, a.mean AS avg_after, a.mean - b.mean AS drift
FROM b JOIN a USING (business_id) WHERE abs(a.mean - b.mean) > 0.25
"""
