"""How ratings move and whom to trust: earlier ratings, lasting shifts, credible reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.stars import stars_value
from reviewlens.operators.ranking import numbered
from reviewlens.plans.sql import stars_value_sql
from reviewlens.session import ensure_checkpoint_dir
from reviewlens.streaming.jobs import utc_day

REVIEW = ["review_id", "user_id", "business_id", "stars", "reviewed_at"]
REPEATED_BROADCAST_ROWS = 100_000  # about 3 MB


def dated_stars(reviews: DataFrame) -> DataFrame:
    """The distinct reviews that name a business, with the UTC day and the value of their stars (null if invalid)."""
    rows = reviews.select(REVIEW).where("business_id is not null").distinct()
    return rows.withColumns({"day": utc_day(F.col("reviewed_at")), "value": stars_value(F.col("stars")).cast("double")})


def rating_at_review_time(reviews: DataFrame) -> DataFrame:
    """Every review with the number and mean of the valid stars that its business had strictly before it.

    Days are summed up first and meet their business as one row each. So a window over
    reviews holds one business's day, however many reviews the business has.
    """
    rows = dated_stars(reviews)
    days = rows.groupBy("business_id", "day").agg(F.count("value").alias("rated"), F.sum("value").alias("total"))
    before = Window.partitionBy("business_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("business_id").alias("of"), F.col("day").alias("on"), F.sum("rated").over(before).alias("rated"), F.sum("total").over(before).alias("total"))
    earlier = Window.partitionBy("business_id", "day").orderBy(F.unix_micros("reviewed_at")).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"today": F.count("value").over(earlier), "today_total": F.sum("value").over(earlier)})
    joined = rows.join(days, (F.col("business_id") == F.col("of")) & F.col("day").eqNullSafe(F.col("on")))
    count = F.col("today") + F.coalesce("rated", F.lit(0))
    total = F.coalesce("today_total", F.lit(0.0)) + F.coalesce("total", F.lit(0.0))
    return joined.select(*REVIEW, count.alias("earlier_count"), F.when(count > 0, total / count).alias("earlier_avg"))


RATING_AT_REVIEW_TIME_SQL = f"""
WITH r AS (SELECT DISTINCT *, CAST({stars_value_sql('stars')} AS DOUBLE) AS v FROM dated_reviews WHERE business_id IS NOT NULL)
SELECT review_id, user_id, business_id, stars, reviewed_at, count(v) OVER earlier AS earlier_count, avg(v) OVER earlier AS earlier_avg
FROM r WINDOW earlier AS (PARTITION BY business_id ORDER BY epoch_us(reviewed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def rating_level_shifts(reviews: DataFrame, min_reviews: int = 20, min_gain: float = 0.1) -> DataFrame:
    """The day on which each business's stars moved most clearly to another level, if they did.

    A split before a day explains a share of the squared differences from the
    business's mean: the gain. Only splits with `min_reviews` valid stars on both
    sides count; of equal gains the earliest day does. Windows hold one row per
    business and day.
    """
    days = dated_stars(reviews).where("value is not null").groupBy("business_id", "day").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"), (F.var_pop("value") * F.count("*")).alias("spread"),
        F.min("value").alias("least"), F.max("value").alias("most"))
    whole = Window.partitionBy("business_id")
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumns({"all": F.sum("n").over(whole), "mean": F.sum("total").over(whole) / F.sum("n").over(whole),
                             "varied": F.min("least").over(whole) < F.max("most").over(whole),
                             "count_before": F.sum("n").over(before), "total_before": F.sum("total").over(before)})
    apart = F.col("spread") + F.col("n") * F.pow(F.col("total") / F.col("n") - F.col("mean"), 2)
    days = days.withColumns({"squares": F.sum(apart).over(whole), "count_after": F.col("all") - F.col("count_before"),
                             "avg_before": F.col("total_before") / F.col("count_before")})
    days = days.where((F.col("count_before") >= min_reviews) & (F.col("count_after") >= min_reviews) & F.col("varied"))
    days = days.withColumn("avg_after", (F.col("mean") * F.col("all") - F.col("total_before")) / F.col("count_after"))
    between = F.col("count_before") * F.col("count_after") / F.col("all") * F.pow(F.col("avg_before") - F.col("avg_after"), 2)
    splits = days.withColumn("gain", between / F.col("squares"))
    splits = splits.withColumn("greatest", F.max("gain").over(whole)).where((F.col("greatest") >= min_gain) & (F.col("gain") >= F.col("greatest") - 1e-9))
    chosen = splits.groupBy("business_id").agg(F.min(F.struct("day", "count_before", "avg_before", "count_after", "avg_after", "gain")).alias("s"))
    return chosen.select("business_id", F.col("s.day").alias("shift_day"), "s.count_before", "s.avg_before", "s.count_after", "s.avg_after", "s.gain")


RATING_LEVEL_SHIFTS_SQL = f"""
WITH r AS (SELECT DISTINCT *, CAST(floor(epoch(reviewed_at) / 86400) AS BIGINT) AS d, CAST({stars_value_sql('stars')} AS DOUBLE) AS v
           FROM dated_reviews WHERE business_id IS NOT NULL),
     s AS (SELECT a.business_id, c.d, count(*) FILTER (a.d < c.d) AS n1, avg(v) FILTER (a.d < c.d) AS m1, count(*) FILTER (a.d >= c.d) AS n2,
                  avg(v) FILTER (a.d >= c.d) AS m2, 1 - (coalesce(var_pop(v) FILTER (a.d < c.d) * n1, 0) + var_pop(v) FILTER (a.d >= c.d) * n2) / (var_pop(v) * count(*)) AS gain
           FROM r a JOIN (SELECT DISTINCT business_id, d FROM r WHERE v IS NOT NULL) c USING (business_id)
           WHERE v IS NOT NULL GROUP BY ALL HAVING n1 >= 20 AND n2 >= 20 AND min(v) < max(v))
SELECT business_id, CAST(to_timestamp(d * 86400) AS DATE) AS shift_day, n1 AS count_before, m1 AS avg_before, n2 AS count_after, m2 AS avg_after, gain
FROM (SELECT *, max(gain) OVER (PARTITION BY business_id) AS best FROM s) WHERE best >= 0.1 AND gain >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY d) = 1
"""


def reviewer_credibility(reviews: DataFrame, fair_ratings_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """How credible each reviewer is, and what that makes of every business's rating.

    A business's fair rating is the mean of its stars weighted by their
    reviewers' credibility; a reviewer's credibility is 1 / sqrt(1 + m) for the
    mean squared distance m of their stars from the fair ratings. Both are
    computed in turn until no credibility changes by more than `tolerance` of
    itself. Writes business_id, review_count, avg_stars and fair_rating to
    `fair_ratings_dir`, a new folder, and returns user_id, review_count and
    credibility.

    Reviews that agree in user, business and stars are one row with a count.
    Each step aggregates partially before it shuffles. Only small tables are
    broadcast, since every step would send them through the driver again.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    rows = dated_stars(reviews).where("user_id != '' and value is not null")
    named = rows.groupBy("user_id", "business_id", "value").agg(F.count("*").alias("n")).checkpoint()
    user_names, business_names = numbered(named, "user_id", "user"), numbered(named, "business_id", "business")
    given = named.join(user_names, "user_id").join(business_names, "business_id").select("user", "business", "value", "n").checkpoint()
    users = given.groupBy("user").agg(F.sum("n").alias("review_count"), F.lit(1.0).alias("credibility")).checkpoint()
    change = 1.0
    while change > tolerance:
        known = _broadcast_or_merge(users.select("user", "credibility"))
        weight = F.col("n") * F.col("credibility")
        fair = given.join(known, "user").groupBy("business").agg(
            F.sum("n").alias("review_count"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("avg_stars"),
            (F.sum(weight * F.col("value")) / F.sum(weight)).alias("fair_rating")).checkpoint()
        missed = F.sum(F.col("n") * F.pow(F.col("value") - F.col("fair_rating"), 2)) / F.sum("n")
        after = given.join(_broadcast_or_merge(fair.select("business", "fair_rating")), "business").groupBy("user").agg(
            F.sum("n").alias("review_count"), (1 / F.sqrt(1 + missed)).alias("credibility"))
        users = after.join(known.withColumnRenamed("credibility", "before"), "user").checkpoint()
        change = users.agg(F.max(F.abs(F.col("credibility") / F.col("before") - 1))).first()[0] or 0.0
    fair.join(business_names, "business").select("business_id", "review_count", "avg_stars", "fair_rating").write.parquet(fair_ratings_dir)
    return users.join(user_names, "user").select("user_id", "review_count", "credibility")


def _broadcast_or_merge(stored: DataFrame) -> DataFrame:
    """A stored table of numbers, marked for broadcast up to REPEATED_BROADCAST_ROWS rows and for a merge join beyond."""
    return F.broadcast(stored) if stored.count() <= REPEATED_BROADCAST_ROWS else stored.hint("merge")


def reviewer_rings(reviews: DataFrame, min_businesses: int = 3, min_users: int = 4, max_users: int = 100) -> DataFrame:
    """Groups of users who keep giving the same stars to the same businesses on the same days.

    An occasion is a business, day and star value with at most `max_users` users. Users with
    occasions at fewer than `min_businesses` businesses and occasions with fewer
    than `min_users` users are taken away in turn until all that is left supports
    itself. Users linked by what is left form a ring, named after its smallest user_id.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    occasion = ["business_id", "day", "value"]
    rows = dated_stars(reviews).where("user_id != '' and value is not null").select("user_id", *occasion).distinct()
    # Counted before any window, so that a popular occasion is one row and never a group in one task.
    sizes = lambda pairs: pairs.groupBy(occasion).agg(F.count("*").alias("users")).where(F.col("users").between(min_users, max_users))
    left = rows.join(sizes(rows).drop("users"), occasion).checkpoint()
    size, before = left.count(), None
    while size != before:
        active = left.groupBy("user_id").agg(F.count_distinct("business_id").alias("places")).where(F.col("places") >= min_businesses)
        left = left.join(active.select("user_id"), "user_id", "left_semi")
        left = left.join(sizes(left).drop("users"), occasion, "left_semi").checkpoint()
        size, before = left.count(), size

    rings = left.select("user_id", F.col("user_id").alias("ring_id")).distinct().checkpoint()
    moved = True
    while moved:
        met = left.join(rings, "user_id").groupBy(occasion).agg(F.min("ring_id").alias("met"))
        least = left.join(met, occasion).groupBy("user_id").agg(F.min("met").alias("least"))
        # The ring of the smallest user met so far can already be known by a smaller name.
        ahead = rings.select(F.col("user_id").alias("least"), F.col("ring_id").alias("further"))
        after = least.join(ahead, "least").join(rings, "user_id").select("user_id", F.least("least", "further").alias("ring_id"), F.col("ring_id").alias("was")).checkpoint()
        moved = bool(after.where("ring_id != was").take(1))
        rings = after.drop("was")
    return left.groupBy("user_id").agg(F.count_distinct("business_id").alias("business_count")).join(rings, "user_id").select("user_id", "ring_id", "business_count")
