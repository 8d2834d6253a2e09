"""Joins with a size-checked broadcast.

A broadcast ships a whole table to every executor, so it is only used for a
side whose size has been checked: either it is bounded by construction (the
k rows of a top-k) or it has been stored once and measured (`measured`).
Beyond the limit the join falls back to a shuffle join, where adaptive
execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import ensure_checkpoint_dir

# Largest table broadcast after a size check, which stays well below executor memory.
DEFAULT_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 32


def measured(df: DataFrame) -> tuple[DataFrame, int]:
    """`df` computed once into the shared checkpoint folder, and its size in bytes.

    The size comes from a plain aggregate, one row per task, over the stored
    rows, so nothing is computed twice and no rows meet in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint()
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(ROW_OVERHEAD_BYTES))
    return stored, stored.agg(F.sum(width)).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """`df`, stored, and marked for broadcast if it has at most `max_bytes` bytes."""
    stored, size = measured(df)
    return F.broadcast(stored) if size <= max_bytes else stored


def key_set(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of `key`, the build side of a semi or anti join."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def semi_join(df: DataFrame, keys: DataFrame, on: str, how: str = "left_semi",
              max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
              distinct_keys: bool = False) -> DataFrame:
    """Rows of `df` whose `on` value is (left_semi) or is not (left_anti) in `keys`.

    Duplicate keys never multiply rows. The distinct key set is broadcast
    when it has been stored and measures at most `max_broadcast_bytes`; pass
    None to leave the choice to the planner. Otherwise both sides shuffle on
    the key. The key column then goes in as it is, so that adaptive execution
    can split a key holding a large share of `df` over several tasks (it
    cannot split a join whose other side is an aggregate). Pass
    `distinct_keys=True` when `keys` itself is the skewed side, such as the
    business ids of all reviews: partial aggregation then collapses a hot key
    before the shuffle.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError("how must be left_semi or left_anti")
    column = keys.select(on).where(F.col(on).isNotNull())
    if max_broadcast_bytes is not None:
        distinct, size = measured(column.distinct())
        if size <= max_broadcast_bytes:
            return df.join(F.broadcast(distinct), on, how).select(*df.columns)
    build = column.distinct() if distinct_keys else column
    return df.join(build, on, how).select(*df.columns)


def attach_details(ratings: DataFrame, details: DataFrame, key: str = "business_id",
                   columns: tuple[str, ...] = ("full_address", "categories"),
                   broadcast_details: bool = False) -> DataFrame:
    """Left outer join of `details` (at most one row per key) onto `ratings`.

    Every ratings row is kept; detail columns that are absent or NULL
    become ''. `broadcast_details` is for a details side bounded by
    construction, such as the details of a top-k.
    """
    right = details.select(key, *columns)
    if broadcast_details:
        right = F.broadcast(right)
    joined = ratings.join(right, key, "left")
    others = [c for c in ratings.columns if c != key]
    return joined.select(key, *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns], *others)
