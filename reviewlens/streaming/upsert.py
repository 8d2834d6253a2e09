"""The tables that the review feed keeps current: reviews, ratings and the history of every review.

Each is stored as its batches (`reviewlens.streaming.batches`). Reviews are
combined by a maximum, ratings by a sum of whole numbers and the history by a window,
which neither order nor batch boundaries can change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.stars import stars_value
from reviewlens.streaming.feed import DELETE

VERSION = ("struct<updated_at:timestamp,received_at:timestamp,is_delete:int,"
           "stars:string,user_id:string,business_id:string>")


# The newest version of every review of a batch; deletes stay, so that a stale upsert after them loses.
REVIEW_STATE = f"review_id string, v {VERSION}"


def latest_versions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("review_id").agg(F.max("v").alias("v"))


def live_reviews(state: DataFrame) -> DataFrame:
    """The reviews of a review state that are not deleted."""
    return state.where(F.col("v.is_delete") == 0).select("review_id", "v.user_id", "v.business_id", "v.stars", "v.updated_at")


def changed_versions(state: DataFrame, versions: DataFrame) -> DataFrame:
    """review_id, before and after, for each of `versions` that replaces what `state` holds."""
    joined = versions.join(state.select("review_id", F.col("v").alias("before")), "review_id", "left")
    return joined.where(F.col("before").isNull() | (F.col("v") > F.col("before"))).select("review_id", "before", F.col("v").alias("after"))


# How many valid current reviews of a business with these stars a batch adds or, below zero, takes away.
RATING_CHANGES = "business_id string, stars double, review_count long"


def rating_changes(changes: DataFrame) -> DataFrame:
    """Per business and star value, how many reviews changed versions add and take away."""
    sides = changes.select(F.inline(F.array(F.struct(F.lit(-1).cast("long").alias("sign"), F.col("before").alias("v")),
                                            F.struct(F.lit(1).cast("long").alias("sign"), F.col("after").alias("v")))))
    rated = sides.where(F.col("v.is_delete") == 0).select("v.business_id", stars_value(F.col("v.stars")).cast("double").alias("stars"), F.col("sign").alias("review_count"))
    return summed_ratings(rated.where("business_id is not null and stars is not null"))


def summed_ratings(changes: DataFrame) -> DataFrame:
    """How many reviews each business has with each star value; values that no review has any more are left out."""
    return changes.groupBy("business_id", "stars").agg(F.sum("review_count").alias("review_count")).where("review_count != 0")


def mean_ratings(changes: DataFrame) -> DataFrame:
    """business_id, review_count, avg_rating (FLOAT) of businesses with a valid current review."""
    counts = summed_ratings(changes)
    return counts.groupBy("business_id").agg(F.sum("review_count").alias("review_count"), (
        F.sum(F.col("stars") * F.col("review_count")) / F.sum("review_count")).cast("float").alias("avg_rating"))


HISTORY_EVENT = "struct<received_at:timestamp,is_delete:int,stars:string,user_id:string,business_id:string>"


# Every version of every review; deletes are versions too.
HISTORY = f"review_id string, valid_from timestamp, event {HISTORY_EVENT}"


def history_rows(events: DataFrame) -> DataFrame:
    """Feed events in the form of the history table."""
    event = F.struct("received_at", (F.col("op") == DELETE).cast("int").alias("is_delete"), "stars", "user_id", "business_id")
    return events.select("review_id", F.col("updated_at").alias("valid_from"), event.alias("event")).distinct()


def ordered_versions(rows: DataFrame) -> DataFrame:
    """One row per review and moment, each ending where the review's next one begins."""
    versions = rows.groupBy("review_id", "valid_from").agg(F.max("event").alias("event"))
    following = F.lead("valid_from").over(Window.partitionBy("review_id").orderBy("valid_from"))
    return versions.select("review_id", "valid_from", following.alias("valid_to"), "event")


def history_of_reviews(history: DataFrame) -> DataFrame:
    """What each review said and when: the versions of a history table that are not deletes."""
    return ordered_versions(history).where(F.col("event.is_delete") == 0).select(
        "review_id", "event.user_id", "event.business_id", "event.stars", "valid_from", "valid_to")
