"""Estimates for questions whose exact answer would cost a large shuffle.

Distinct reviewers per business are counted with HyperLogLog sketches: each
task builds one small sketch per business, and only sketches cross the
network. Heavy hitters use exact per-business counts, which partial
aggregation already keeps at one row per business and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers: relative standard error about 0.8%, so the
# 5% tolerance is six standard errors. Sketches of businesses with few
# reviewers stay in the compact list mode and are exact.
HLL_LG_CONFIG_K = 14


def approx_distinct_reviewers_by_business(reviews: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Per business, the estimated number of distinct non-NULL reviewers."""
    pairs = reviews.where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
    return pairs.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_reviewers")
    )


def approx_most_reviewed_businesses(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Businesses holding more than `share` of all review rows with a business id.

    The total is a scalar subquery over the same per-business counts, so the
    threshold needs no join and no row passes through one task.
    """
    if not 0 < share < 1:
        raise ValueError("share must lie strictly between 0 and 1")
    counts = (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("approx_count"))
    )
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") > F.lit(share) * total)


APPROX_MOST_REVIEWED_BUSINESSES_SQL = """
SELECT business_id, count(*) AS approx_count FROM reviews WHERE business_id IS NOT NULL
GROUP BY business_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM reviews WHERE business_id IS NOT NULL)
"""
