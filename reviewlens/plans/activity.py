"""What dated reviews show about businesses: unusual days, and shared reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.stars import stars_value
from reviewlens.operators.ranking import numbered, top_k_per_group
from reviewlens.plans.sql import stars_value_sql
from reviewlens.streaming.jobs import utc_day

PAST_DAYS = 28


def review_spikes(reviews: DataFrame, min_count: int = 10, factor: int = 5) -> DataFrame:
    """Days on which a business got at least `min_count` reviews and more than `factor` times its usual number.

    The usual number is the mean over the 28 days before, days without reviews
    included. Exact repeats count once. Reviews are reduced to one row per
    business and day before the window looks back, so a business with very
    many reviews costs one row a day.
    """
    rows = reviews.select("review_id", "user_id", "business_id", "stars", "reviewed_at").where("business_id is not null").distinct()
    value = stars_value(F.col("stars")).cast("double")
    days = rows.groupBy("business_id", utc_day(F.col("reviewed_at")).alias("day"), "user_id").agg(
        F.count("*").alias("reviews"), F.count(value).alias("rated"), F.sum(value).alias("total"))
    days = days.groupBy("business_id", "day").agg(
        F.sum("reviews").alias("review_count"), F.count("user_id").alias("reviewer_count"), F.sum("rated").alias("rated"), F.sum("total").alias("total"))
    past = Window.partitionBy("business_id").orderBy(F.unix_date("day")).rangeBetween(-PAST_DAYS, -1)
    before = lambda column: F.coalesce(F.sum(column).over(past), F.lit(0))
    compared = days.withColumns({"past_count": before("review_count"), "past_rated": before("rated"), "past_total": before("total")})
    spikes = compared.where((F.col("review_count") >= min_count) & (F.col("review_count") * PAST_DAYS > F.col("past_count") * factor))
    return spikes.select(
        "business_id", "day", "review_count", (F.col("past_count") / PAST_DAYS).alias("usual_count"), "reviewer_count",
        F.try_divide("total", "rated").alias("avg_stars"), F.try_divide("past_total", "past_rated").alias("usual_stars"))


REVIEW_SPIKES_SQL = f"""
WITH r AS (SELECT DISTINCT *, CAST(floor(epoch(reviewed_at) / 86400) AS BIGINT) AS d, CAST({stars_value_sql('stars')} AS DOUBLE) AS v
           FROM dated_reviews WHERE business_id IS NOT NULL),
     days AS (SELECT business_id, d, count(*) AS n, count(DISTINCT user_id) AS users, avg(v) AS mean FROM r GROUP BY ALL)
SELECT business_id, CAST(to_timestamp(d * 86400) AS DATE) AS day, n AS review_count, past / 28.0::DOUBLE AS usual_count,
       users AS reviewer_count, mean AS avg_stars, usual AS usual_stars
FROM (SELECT days.*, (SELECT count(*) FROM r WHERE r.business_id = days.business_id AND r.d BETWEEN days.d - 28 AND days.d - 1) AS past,
             (SELECT avg(v) FROM r WHERE r.business_id = days.business_id AND r.d BETWEEN days.d - 28 AND days.d - 1) AS usual FROM days)
WHERE n >= 10 AND n * 28 > 5 * past
"""


def businesses_reviewed_together(reviews: DataFrame, k: int = 5, min_shared: int = 3) -> DataFrame:
    """For every business, the `k` others whose reviewers overlap most with its own (Jaccard similarity).

    Two businesses that share `min_shared` reviewers share one who is not among
    the `min_shared` - 1 busiest reviewers of either. So these never form
    pairs, which spares the users with the most reviews; whether a candidate
    pair has them in common is looked up afterwards.
    """
    named = reviews.where("business_id is not null and user_id != ''").select("business_id", "user_id").distinct()
    users, businesses = numbered(named, "user_id", "user"), numbered(named, "business_id", "business")
    reviewed = named.join(users, "user_id").join(businesses, "business_id").select("business", "user").checkpoint()
    activity = reviewed.groupBy("user").agg(F.count("*").alias("activity"))
    sizes = reviewed.groupBy("business").agg(F.count("*").alias("reviewers")).where(F.col("reviewers") >= min_shared)
    known = reviewed.join(sizes.select("business"), "business")
    busiest = top_k_per_group(known.join(activity, "user"), "business", min_shared - 1, [F.desc("activity"), F.asc("user")]).select("business", "user")
    telling = known.join(busiest, ["business", "user"], "left_anti")
    pairs = telling.withColumnRenamed("business", "a").join(telling.withColumnRenamed("business", "b"), "user").where("a < b")
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
    # The busiest reviewers of one business are looked up among those of the other, once if they are the busiest of both.
    busy = busiest.groupBy("business").agg(F.collect_list("user").alias("busy"))
    asked = pairs.select("a", "b").join(busy.toDF("a", "busy_a"), "a").join(busy.toDF("b", "busy_b"), "b").select("a", "b", F.inline(F.concat(
        F.transform("busy_a", lambda user: F.struct(F.col("b").alias("business"), user.alias("user"))),
        F.transform(F.array_except("busy_b", "busy_a"), lambda user: F.struct(F.col("a").alias("business"), user.alias("user"))))))
    common = asked.join(known, ["business", "user"], "left_semi").select("a", "b", F.lit(1).cast("long").alias("shared"))
    shared = pairs.union(common).groupBy("a", "b").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= min_shared)
    both = shared.select(F.inline(F.array(F.struct(F.col("a").alias("business"), F.col("b").alias("other"), "shared"),
                                          F.struct(F.col("b").alias("business"), F.col("a").alias("other"), "shared"))))
    scored = both.join(sizes, "business").join(sizes.toDF("other", "other_reviewers"), "other").withColumn(
        "similarity", F.col("shared") / (F.col("reviewers") + F.col("other_reviewers") - F.col("shared")))
    best = top_k_per_group(scored, "business", k, [F.desc("similarity"), F.asc("other")])
    return best.join(businesses, "business").join(businesses.toDF("other_business_id", "other"), "other").select(
        "business_id", "rank", "other_business_id", F.col("shared").alias("shared_reviewers"), "similarity")


BUSINESSES_REVIEWED_TOGETHER_SQL = """
WITH r AS (SELECT DISTINCT business_id, user_id FROM dated_reviews WHERE business_id IS NOT NULL AND user_id <> ''),
     n AS (SELECT business_id, count(*) AS n FROM r GROUP BY ALL),
     s AS (SELECT a.business_id, b.business_id AS other, count(*) AS shared FROM r a JOIN r b USING (user_id)
           WHERE a.business_id <> b.business_id GROUP BY ALL HAVING count(*) >= 3)
SELECT s.business_id, CAST(row_number() OVER (PARTITION BY s.business_id ORDER BY shared / (x.n + y.n - shared) DESC, other) AS INTEGER) AS rank,
       other AS other_business_id, shared AS shared_reviewers, shared / (x.n + y.n - shared) AS similarity
FROM s JOIN n x ON x.business_id = s.business_id JOIN n y ON y.business_id = other
QUALIFY rank <= 5
"""
