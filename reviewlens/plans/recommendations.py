"""Businesses that reviewers are likely to visit next, from what like-minded users reviewed.

Two businesses are close if users reviewed both at about the same time in
their reviewing life. Each business keeps its closest ones; a user is offered
those that are close to many of the businesses they reviewed. Looking only at
neighbouring reviews keeps the work in proportion to the reviews, however many
one user wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.joins import broadcast_if_small
from reviewlens.operators.ranking import numbered, top_k_per_group
from reviewlens.session import ensure_checkpoint_dir

NEIGHBOURING_REVIEWS = 20  # on either side; few users have more
CLOSEST = 50  # businesses kept for each business
STRETCH = 1000  # reviews of one user that a task takes together
POPULARITY_DAMPING = 0.7  # 0 lets much-reviewed businesses speak loudest, 1 gives each business one voice


def close_businesses(reviewed: DataFrame) -> DataFrame:
    """For each business its closest `others`, the number of times each was `shared`, and its own `weight`.

    Takes distinct pairs of user and business with their `place` in the user's
    reviews. Closeness is shared / weight.
    """
    following = Window.partitionBy("user").orderBy("place").rowsBetween(1, NEIGHBOURING_REVIEWS)
    next_ones = reviewed.select("business", F.collect_list("business").over(following).alias("others"))
    pairs = next_ones.select("business", F.explode("others").alias("other")).groupBy(
        F.least("business", "other").alias("a"), F.greatest("business", "other").alias("b")).agg(F.count("*").cast("int").alias("shared"))
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("business"), F.col("b").alias("other"), "shared"),
                                         F.struct(F.col("b").alias("business"), F.col("a").alias("other"), "shared"))))
    closest = top_k_per_group(both, "business", CLOSEST, [F.desc("shared"), F.asc("other")]).groupBy("business").agg(
        F.collect_list("other").alias("others"), F.collect_list("shared").alias("shared"))
    sizes = reviewed.groupBy("business").agg(F.count("*").alias("reviewers"))
    return closest.join(sizes, "business").select("business", "others", "shared", F.pow("reviewers", F.lit(POPULARITY_DAMPING)).alias("weight"))


def popular_businesses(reviewed: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """For each of `users` (user, reviews) the most reviewed businesses, `k` more than they have reviews."""
    most = (users.agg(F.max("reviews")).first()[0] or 0) + k
    popular = reviewed.groupBy("business").agg(F.count("*").alias("reviewers")).orderBy(F.desc("reviewers"), "business").limit(most)
    ranked = popular.select("business", F.row_number().over(Window.orderBy(F.desc("reviewers"), "business")).alias("place"))
    places = users.select("user", F.explode(F.sequence(F.lit(1), F.col("reviews").cast("int") + k)).alias("place"))
    return places.join(broadcast_if_small(ranked), "place").select("user", "business", (-F.col("place")).cast("double").alias("score"))


def scored_businesses(reviewed: DataFrame) -> DataFrame:
    """user, business and score of the businesses close to those that a user reviewed, without these themselves.

    A list of close businesses travels to its reviewers as one row and is
    unfolded where a user's rows meet. Users with very many reviews meet in
    stretches, which are summed up afterwards.
    """
    close = close_businesses(reviewed).checkpoint()

    def scores(part: DataFrame, *together: str) -> DataFrame:
        lists = part.join(close, "business").select(
            *together, "weight", F.array_append("others", F.col("business")).alias("business"),
            F.array_append("shared", F.lit(0)).alias("shared"))  # 0 marks what the user has reviewed
        items = lists.repartition(*together).select("user", "weight", F.inline(F.arrays_zip("business", "shared")))
        # Rounded, so that equal scores stay equal in whatever order they are summed up.
        score = F.rint(F.sum(F.col("shared") / F.col("weight")) * 1e12)
        summed = items.groupBy("user", "business").agg(score.alias("score"), F.min("shared").alias("least"))
        return summed.where("least > 0").drop("least")

    stretches = reviewed.withColumn("stretch", F.floor(F.col("place") / STRETCH))
    return scores(reviewed.where(F.col("reviews") <= STRETCH), "user").union(scores(stretches.where(F.col("reviews") > STRETCH), "user", "stretch"))


def recommend_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    """For every user of `reviews`, `k` businesses that they have not reviewed, likeliest first.

    Returns user_id, rank and business_id. Users for whom too few close
    businesses are known get the most reviewed ones after them, so only a user
    who has reviewed nearly everything gets fewer than `k`. Reviews without a
    user or business are left out; repeated ones count once.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    named = reviews.where("business_id is not null and user_id != ''").groupBy("user_id", "business_id").agg(
        F.min("reviewed_at").alias("first")).checkpoint()
    users, businesses = numbered(named, "user_id", "user"), numbered(named, "business_id", "business")
    life = Window.partitionBy("user")
    reviewed = named.join(users, "user_id").join(businesses, "business_id").select(
        "user", "business", F.row_number().over(life.orderBy("first", "business")).alias("place"), F.count("*").over(life).alias("reviews")).checkpoint()
    pairs = reviewed.select("user", "business")
    best = top_k_per_group(scored_businesses(reviewed), "user", k, [F.desc("score"), F.asc("business")]).select("user", "business", "score").checkpoint()
    served = best.groupBy("user").agg(F.count("*").alias("found")).where(F.col("found") >= k)
    waiting = pairs.groupBy("user").agg(F.count("*").alias("reviews")).join(served, "user", "left_anti")
    popular = popular_businesses(reviewed, waiting, k).join(pairs, ["user", "business"], "left_anti")
    # Scores of close businesses are positive, those of popular ones negative.
    merged = best.union(popular.select(best.columns)).groupBy("user", "business").agg(F.max("score").alias("score"))
    ranked = top_k_per_group(merged, "user", k, [F.desc("score"), F.asc("business")]).select("user", "rank", "business")
    return ranked.join(businesses, "business").join(users, "user").select("user_id", "rank", "business_id")
