"""Star predictions from what users and businesses usually give and get.

A rating is guessed as the overall mean, plus how far the user's ratings lie
from it, plus how far the business's ratings lie from what their users usually
give. Both offsets shrink towards zero when few reviews support them. Learning
takes three grouped passes; the stored model needs none for later pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.stars import stars_value

SHRINKAGE = 5.0
HELD_OUT_FROM = datetime(2026, 10, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Tendencies:
    """mean: one row (mean). users and businesses: an id, its offset and how many reviews it rests on."""

    mean: DataFrame
    users: DataFrame
    businesses: DataFrame

    def stored(self, folder: str) -> Tendencies:
        """The same model, written below `folder` and read back."""
        spark = self.mean.sparkSession
        for name in ("mean", "users", "businesses"):
            getattr(self, name).write.mode("overwrite").parquet(f"{folder}/{name}")
        return load_tendencies(spark, folder)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """`pairs` (user_id, business_id, ...) with predicted_stars; unknown users and businesses have no offset."""
        users = self.users.select("user_id", F.col("offset").alias("_user"))
        businesses = self.businesses.select("business_id", F.col("offset").alias("_business"))
        guess = F.col("mean") + F.coalesce("_user", F.lit(0.0)) + F.coalesce("_business", F.lit(0.0))
        joined = pairs.join(users, "user_id", "left").join(businesses, "business_id", "left").crossJoin(F.broadcast(self.mean))
        return joined.select(*pairs.columns, guess.alias("predicted_stars"))


def load_tendencies(spark: SparkSession, folder: str) -> Tendencies:
    return Tendencies(*(spark.read.parquet(f"{folder}/{name}") for name in ("mean", "users", "businesses")))


def rated(reviews: DataFrame) -> DataFrame:
    """user_id, business_id and value of the reviews with both ids and valid stars."""
    rows = reviews.select("user_id", "business_id", stars_value(F.col("stars")).cast("double").alias("value"))
    return rows.where("user_id is not null and business_id is not null and value is not null")


def learn_tendencies(reviews: DataFrame) -> Tendencies:
    """Learned from reviews (user_id, business_id, stars); without a valid one the mean is 3."""
    rows = rated(reviews)
    mean = rows.agg(F.coalesce(F.avg("value"), F.lit(3.0)).alias("mean"))
    excess = rows.crossJoin(F.broadcast(mean)).select("user_id", "business_id", (F.col("value") - F.col("mean")).alias("excess"))
    offset = [(F.sum("excess") / (F.count("*") + F.lit(SHRINKAGE))).alias("offset"), F.count("*").alias("review_count")]
    users = excess.groupBy("user_id").agg(*offset)
    rest = excess.join(users.select("user_id", "offset"), "user_id").withColumn("excess", F.col("excess") - F.col("offset"))
    return Tendencies(mean, users, rest.groupBy("business_id").agg(*offset))


def new_pairs(reviews: DataFrame, since: datetime = HELD_OUT_FROM) -> DataFrame:
    """The user and business pairs whose reviews were all written from `since` on."""
    pairs = reviews.where("user_id is not null and business_id is not null").groupBy("user_id", "business_id")
    return pairs.agg(F.min("reviewed_at").alias("first")).where(F.col("first") >= F.lit(since)).drop("first")


def held_out_errors(model: Tendencies, reviews: DataFrame, since: datetime = HELD_OUT_FROM) -> DataFrame:
    """One row: root mean squared error of the model and of the mean alone on the ratings of new pairs."""
    scored = model.predict(rated(reviews).join(new_pairs(reviews, since), ["user_id", "business_id"])).crossJoin(F.broadcast(model.mean))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("value") - F.col(guess), 2)))
    return scored.agg(F.count("*").alias("ratings"), error("predicted_stars").alias("model_error"), error("mean").alias("mean_error"))
