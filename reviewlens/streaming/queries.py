"""Streaming queries as functions of a session and a folder of tables.

Each call streams the folder's `review_feed` (or `businesses`) table through
its job with a fresh checkpoint below the session's work folder, processes
everything available, and returns the table the job keeps current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans.places import UNIQUE_CATEGORIES_SQL
from reviewlens.plans.sql import CURRENT_FEED_VERSION_SQL as _CURRENT_SQL, stars_value_sql
from reviewlens.session import fresh_dir
from reviewlens.streaming import jobs
from reviewlens.streaming.feed import read_table_stream

def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, f"{tables_dir.rstrip('/')}/review_feed.parquet")


def _static(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def review_feed_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current review table after merging every feed event."""
    tables = jobs.run_feed_upserts(_feed(spark, tables_dir), fresh_dir(spark, "review_feed_merge"))
    return jobs.merged_review_table(spark, tables)


def streaming_rating_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-business ratings table kept current by the feed."""
    tables = jobs.run_feed_upserts(_feed(spark, tables_dir), fresh_dir(spark, "streaming_rating_upsert"),
                                   keep_ratings=True)
    return jobs.ratings_table(spark, tables)


def streaming_top_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated businesses after the last feed batch."""
    tables = jobs.run_feed_upserts(_feed(spark, tables_dir), fresh_dir(spark, "streaming_top_rated"), k=10)
    return jobs.latest_top(spark, tables)


def streaming_reviewers_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct upsert event of a business whose address contains 'Stanford'."""
    base = fresh_dir(spark, "streaming_reviewers_in_place")
    jobs.reviewers_in_place_stream(_feed(spark, tables_dir), _static(spark, tables_dir, "businesses"),
                                   f"{base}/output", f"{base}/_checkpoint")
    return jobs.emitted_reviews(spark, f"{base}/output").select("review_id", "user_id", "stars", "updated_at")


def daily_review_stats_late_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days that the stream has closed, and those still open when the feed ends."""
    stats = jobs.daily_review_stats_stream(_feed(spark, tables_dir), fresh_dir(spark, "daily_review_stats_late_cutoff"))
    return stats.closed_days(spark).unionByName(stats.open_days(spark))


def review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every review with the time it was valid, kept current by the feed."""
    return jobs.review_history(spark, jobs.run_review_history(_feed(spark, tables_dir), fresh_dir(spark, "review_history")))


def streaming_unique_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct categories of businesses in 'Palo Alto', each emitted once, sorted."""
    base = fresh_dir(spark, "streaming_unique_categories")
    businesses = _static(spark, tables_dir, "businesses")
    source = read_table_stream(spark, f"{tables_dir.rstrip('/')}/businesses.parquet", businesses.schema)
    jobs.unique_categories_stream(source, f"{base}/output", f"{base}/_checkpoint")
    return jobs.emitted_categories(spark, f"{base}/output").select("category").orderBy("category")


# Expected-result SQL (DuckDB, views named after the tables) for the final tables.

REVIEW_FEED_MERGE_SQL = f"SELECT review_id, user_id, business_id, stars, updated_at FROM ({_CURRENT_SQL})"

STREAMING_RATING_UPSERT_SQL = f"""
SELECT business_id, count(*) AS review_count, CAST(avg(v) AS FLOAT) AS avg_rating
FROM (SELECT business_id, {stars_value_sql('stars')} AS v FROM ({_CURRENT_SQL}))
WHERE business_id IS NOT NULL AND v IS NOT NULL
GROUP BY business_id
"""

STREAMING_TOP_RATED_SQL = f"""
SELECT business_id, avg_rating FROM ({STREAMING_RATING_UPSERT_SQL})
ORDER BY avg_rating DESC, business_id LIMIT 10
"""

STREAMING_REVIEWERS_IN_PLACE_SQL = """
SELECT review_id, user_id, stars, updated_at FROM (
  SELECT DISTINCT * FROM review_feed
  WHERE op = 'upsert' AND business_id IN (
    SELECT business_id FROM businesses WHERE contains(full_address, 'Stanford')))
"""

DAILY_REVIEW_STATS_LATE_CUTOFF_SQL = f"""
SELECT business_id, CAST(to_timestamp(d * 86400) AS DATE) AS day, count(*) AS event_count,
       avg(CAST({stars_value_sql('stars')} AS DOUBLE)) AS avg_stars
FROM (SELECT DISTINCT *, floor(epoch(updated_at) / 86400) AS d FROM review_feed)
WHERE op = 'upsert' AND business_id IS NOT NULL
  AND epoch(received_at) <= (d + 1) * 86400 + 48 * 3600
GROUP BY business_id, d
"""

REVIEW_HISTORY_SQL = """
SELECT review_id, user_id, business_id, stars, updated_at AS valid_from, following AS valid_to FROM (
  SELECT *, lead(updated_at) OVER (PARTITION BY review_id ORDER BY updated_at) AS following FROM (
    SELECT * FROM review_feed
    QUALIFY row_number() OVER (
      PARTITION BY review_id, updated_at
      ORDER BY received_at DESC, op, stars DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) = 1))
WHERE op = 'upsert'
"""

STREAMING_UNIQUE_CATEGORIES_SQL = UNIQUE_CATEGORIES_SQL
