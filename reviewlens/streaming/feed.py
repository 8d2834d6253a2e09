"""The review feed: change events (upserts and deletes) keyed by review_id.

A review_id's current version is its event with the latest updated_at, then
the latest received_at, then a delete before an upsert, then the greatest
stars by bytes. Expressed as one struct compared field by field, "current"
is a plain `max`, which is associative, commutative and idempotent: arrival
order, batch boundaries, exact redeliveries and replays of a batch cannot
change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources import fs

FEED_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)

UPSERT = "upsert"
DELETE = "delete"

# Fields of the version struct, in comparison order, then the payload.
VERSION_FIELDS = ("updated_at", "received_at", "is_delete", "stars", "user_id", "business_id")


def version(prefix: str = "") -> Column:
    """The comparable version struct of a feed row (optionally of prefixed columns)."""
    c = (lambda name: F.col(prefix + name))
    return F.struct(
        c("updated_at").alias("updated_at"),
        c("received_at").alias("received_at"),
        (c("op") == F.lit(DELETE)).cast("int").alias("is_delete"),
        c("stars").alias("stars"),
        c("user_id").alias("user_id"),
        c("business_id").alias("business_id"),
    )


def read_feed_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream of new files (Parquet, fixed schema).

    `file_glob` selects files by name within the folder, for a folder that
    also holds other tables.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """A stored Parquet table as a stream, whether it is one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if fs.is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def current_versions(events: DataFrame) -> DataFrame:
    """review_id and its current version struct `v`, over a static set of events."""
    return events.groupBy("review_id").agg(F.max(version()).alias("v"))


def current_reviews(events: DataFrame) -> DataFrame:
    """The review table after applying all events: one row per live review_id."""
    live = current_versions(events).where(F.col("v.is_delete") == 0)
    return live.select(
        "review_id",
        F.col("v.user_id").alias("user_id"),
        F.col("v.business_id").alias("business_id"),
        F.col("v.stars").alias("stars"),
        F.col("v.updated_at").alias("updated_at"),
    )
