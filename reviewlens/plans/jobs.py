"""End-to-end jobs over the raw `::` files: parse, quarantine, compute, write.

Each job takes the raw lines as a DataFrame with a `line` column (use
`reviewlens.sources.read_lines` for text files), splits them with the fixed
positional layout, sends lines it cannot use to a quarantine table with the
line and a reason, and replaces its output folder with unquoted text lines.
Quarantined lines count nowhere else. Output folders that hold an input file
are refused before anything is written or deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.categories import distinct_category_items
from reviewlens.functions.stars import stars_value
from reviewlens.functions.text import FIELD_SEPARATOR, contains_literal
from reviewlens.session import ensure_checkpoint_dir
from reviewlens.operators.aggregates import average_by_key, one_row_per_key
from reviewlens.operators.joins import DEFAULT_BROADCAST_BYTES, attach_details, semi_join
from reviewlens.operators.projections import explode_categories
from reviewlens.operators.ranking import rating_order, top_k
from reviewlens.plans.sql import category_items_sql, fields_sql, stars_value_sql
from reviewlens.sources import fs
from reviewlens.sources.lines import (
    BUSINESS_FIELDS,
    REVIEW_FIELDS,
    parse_fields,
    read_ratings,
)
from reviewlens.sources.sinks import TAB, refuse_folder_overlap, refuse_input_overlap, write_delimited, write_quarantine

SIZE_LABEL = "Tree Map Size = "


def _reason(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, NULL when all pass."""
    expr = None
    for failed, message in checks:
        expr = F.when(failed, F.lit(message)) if expr is None else expr.when(failed, F.lit(message))
    return expr


def _refuse_all(inputs: list[DataFrame], folders: list[str]) -> None:
    for df in inputs:
        refuse_input_overlap(df, *folders)
    refuse_folder_overlap(inputs[0].sparkSession, *folders)


# --------------------------------------------------------------------------
# Parsing with quarantine


def parse_business_with_reasons(lines: DataFrame, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """line, the three business fields, and `reason` naming the first missing field."""
    parsed = parse_fields(lines, BUSINESS_FIELDS, sep, keep_line=True)
    reason = _reason(*[(F.col(n).isNull(), f"missing {n}") for n in BUSINESS_FIELDS])
    return parsed.withColumn("reason", reason)


def parse_reviews_with_reasons(lines: DataFrame, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """line, the four review fields, stars_value and `reason` for lines the rating jobs cannot use."""
    parsed = parse_fields(lines, REVIEW_FIELDS, sep, keep_line=True).withColumn(
        "stars_value", stars_value(F.col("stars"))
    )
    reason = _reason(
        (F.col("business_id").isNull(), "missing business_id"),
        (F.col("stars").isNull(), "missing stars"),
        (F.col("stars_value").isNull(), "invalid stars"),
    )
    return parsed.withColumn("reason", reason)


# --------------------------------------------------------------------------
# Ingest


def ingest_business_lines(lines: DataFrame, table_dir: str, quarantine_dir: str,
                          sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Write the typed business table and quarantine lines lacking a field.

    Fields stay verbatim (a trailing carriage return or a leading ':' is
    kept). Rows plus quarantined lines equal the input lines; rerunning on
    the same input writes the same rows. Returns the written table.
    """
    _refuse_all([lines], [table_dir, quarantine_dir])
    rejected = F.col("reason").isNotNull()
    parsed = parse_business_with_reasons(lines, sep)
    write_quarantine(parsed.where(rejected), quarantine_dir)
    parsed.where(~rejected).select(*BUSINESS_FIELDS).write.mode("overwrite").parquet(table_dir)
    return lines.sparkSession.read.parquet(table_dir)


def ingest_review_lines(lines: DataFrame, table_dir: str, quarantine_dir: str,
                        sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Write the typed review table (with FLOAT stars_value) and quarantine the rest.

    Kept lines have a business_id and a valid rating; a missing review_id or
    user_id stays NULL. Returns the written table.
    """
    _refuse_all([lines], [table_dir, quarantine_dir])
    rejected = F.col("reason").isNotNull()
    parsed = parse_reviews_with_reasons(lines, sep)
    write_quarantine(parsed.where(rejected), quarantine_dir)
    parsed.where(~rejected).select(*REVIEW_FIELDS, "stars_value").write.mode("overwrite").parquet(table_dir)
    return lines.sparkSession.read.parquet(table_dir)


# --------------------------------------------------------------------------
# Categories of a place


def unique_categories_job(lines: DataFrame, output_dir: str, quarantine_dir: str,
                          needle: str = "Palo Alto", sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Write each distinct category of businesses in the place, one per line, sorted.

    Quarantined: lines without an address, and matching lines without
    categories. Returns the written categories, ordered.
    """
    _refuse_all([lines], [output_dir, quarantine_dir])
    parsed = parse_fields(lines, BUSINESS_FIELDS, sep, keep_line=True)
    in_place = contains_literal(F.col("full_address"), needle)
    reason = _reason(
        (F.col("full_address").isNull(), "missing full_address"),
        (in_place & F.col("categories").isNull(), "missing categories"),
    )
    rejected = F.col("reason").isNotNull()
    kept = parsed.withColumn("reason", reason).withColumn("in_place", in_place)
    write_quarantine(kept.where(rejected), quarantine_dir)
    usable = kept.where(~rejected & F.col("in_place"))
    categories = explode_categories(usable).select("category").distinct().orderBy("category")
    write_delimited(categories, output_dir)
    written = _read_lines(lines.sparkSession, output_dir).withColumnRenamed("value", "category")
    return written.orderBy("category")


# --------------------------------------------------------------------------
# Reviewers of a place


def reviewers_in_place_job(review_lines: DataFrame, business_lines: DataFrame, output_dir: str,
                           quarantine_dir: str, needle: str = "Stanford", sep: str = FIELD_SEPARATOR,
                           max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Write `user_id<TAB>stars` of every review line of a business in the place.

    The set of matching business ids is built once and broadcast after a
    size check. Quarantined (under `quarantine_dir/business_lines` and
    `/review_lines`): business lines without an address, review lines
    without a business id, matching review lines without stars. Returns the
    written rows; row order is open.
    """
    _refuse_all([review_lines, business_lines], [output_dir, quarantine_dir])
    business = parse_fields(business_lines, BUSINESS_FIELDS, sep, keep_line=True)
    business = business.withColumn(
        "reason", _reason((F.col("full_address").isNull(), "missing full_address"))
    )
    matching = business.where(
        F.col("reason").isNull() & contains_literal(F.col("full_address"), needle)
    )
    parsed = parse_fields(review_lines, REVIEW_FIELDS, sep, keep_line=True)
    reviews = parsed.select("line", "user_id", "business_id", "stars")
    with_id = reviews.where(F.col("business_id").isNotNull())
    matched = semi_join(with_id, matching, "business_id", max_broadcast_bytes=max_broadcast_bytes)
    rejected_reviews = reviews.where(F.col("business_id").isNull()).select(
        "line", F.lit("missing business_id").alias("reason")
    ).unionByName(matched.where(F.col("stars").isNull()).select(
        "line", F.lit("missing stars").alias("reason")
    ))
    write_quarantine(business.where(F.col("reason").isNotNull()), f"{quarantine_dir}/business_lines")
    write_quarantine(rejected_reviews, f"{quarantine_dir}/review_lines")
    rows = matched.where(F.col("stars").isNotNull()).select("user_id", "stars")
    write_delimited(rows, output_dir, TAB)
    return rows


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Written lines as they were; a carriage return is part of a line."""
    return spark.read.option("lineSep", "\n").text(path)


def _read_delimited(spark: SparkSession, path: str, names: tuple[str, ...], sep: str = TAB) -> DataFrame:
    """Read back unquoted delimited lines written by `write_delimited`."""
    parts = F.split(F.col("value"), sep, len(names))
    return _read_lines(spark, path).select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


# --------------------------------------------------------------------------
# Top rated


@dataclass(frozen=True)
class TopRatedFolders:
    """Where the details job writes: output, quarantine and the stored ratings."""

    output_dir: str
    quarantine_dir: str
    stage_dir: str


def _top_rated_from_lines(review_lines: DataFrame, quarantine_dir: str, k: int,
                          sep: str) -> DataFrame:
    """Quarantine unusable review lines and return the top k (business_id, avg_rating).

    The k result rows are checkpointed to the shared folder,
    so the caller may use them as often as it likes.
    """
    spark = review_lines.sparkSession
    ensure_checkpoint_dir(spark)
    parsed = parse_reviews_with_reasons(review_lines, sep).select("line", "business_id", "stars_value", "reason")
    rejected = F.col("reason").isNotNull()
    slim = parsed
    write_quarantine(slim.where(rejected), quarantine_dir)
    valid = slim.where(~rejected).select("business_id", F.col("stars_value").alias("stars"))
    averages = average_by_key(valid, "business_id").drop("review_count")
    return top_k(averages, k=k).checkpoint(eager=True)


def top_rated_job(review_lines: DataFrame, output_dir: str, quarantine_dir: str, k: int = 10,
                  sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Write the size row and the top k as `business_id<TAB>avg_rating` in rank order.

    The first line is `Tree Map Size = <TAB>` and the row count as a float
    (`10.0`); floats print as shortest round-trip text. Lines without a
    business id or a valid rating are quarantined. Returns the written
    ranking (business_id, avg_rating).
    """
    _refuse_all([review_lines], [output_dir, quarantine_dir])
    # The k rows are materialized; they feed both the size row and the ranking.
    best = _top_rated_from_lines(review_lines, quarantine_dir, k, sep)
    ranked = best.withColumn("_order", F.row_number().over(Window.orderBy(*rating_order())))
    size = best.agg(F.count(F.lit(1)).cast("float").alias("size"))
    size_row = size.select(F.lit(SIZE_LABEL).alias("key"), F.col("size").cast("string").alias("value"),
                           F.lit(0).alias("_order"))
    body = ranked.select(F.col("business_id").alias("key"), F.col("avg_rating").cast("string").alias("value"),
                         "_order")
    # At most k + 1 lines: one ordered output file.
    lines = size_row.unionByName(body).coalesce(1).sortWithinPartitions("_order").select("key", "value")
    write_delimited(lines, output_dir, TAB)
    return best.coalesce(1).sortWithinPartitions(*rating_order())


def top_rated_details_job(review_lines: DataFrame, business_lines: DataFrame, output_dir: str,
                          quarantine_dir: str, stage_dir: str | None = None, k: int = 10,
                          sep: str = FIELD_SEPARATOR, resume: bool = False) -> DataFrame:
    """Top k businesses with address and categories, through a stored ratings table.

    Stage one picks the top k as `top_rated_job` does and stores it as
    `business_id::avg_rating` lines in `stage_dir`. Stage two reads the
    stored ratings back, collapses the business lines of those ids (lines
    lacking a field are quarantined) and replaces `output_dir` with
    `business_id<TAB>full_address<TAB>categories<TAB>avg_rating` lines sorted
    by business_id, '' standing for absent details. A stored table this run
    wrote is deleted after success.

    With `resume=True` a complete stored table from a stopped run is used
    instead of stage one, and after a finished run (no stored table, output
    complete) the output is left as it is. A stored table from an earlier run
    is left in place, since this run did not create it, but marked as used, so
    that no later run takes it for the work of a stopped one.
    """
    spark = review_lines.sparkSession
    stage_dir = stage_dir or output_dir.rstrip("/") + "_ratings"
    folders = TopRatedFolders(output_dir, quarantine_dir, stage_dir)
    _refuse_all([review_lines, business_lines], [output_dir, quarantine_dir, stage_dir])

    used = stage_dir.rstrip("/") + "/_USED"
    present = fs.exists(spark, stage_dir)
    stored_before = fs.is_complete(spark, stage_dir) and not fs.exists(spark, used)
    if resume and not stored_before and fs.is_complete(spark, output_dir):
        return read_top_rated_details_output(spark, output_dir)

    created_stage = False
    if not (resume and stored_before):
        best = _top_rated_from_lines(review_lines, f"{quarantine_dir}/review_lines", k, sep)
        write_delimited(best, stage_dir, FIELD_SEPARATOR)
        created_stage = not present

    result = _details_stage(spark, business_lines, folders, sep)
    if created_stage:
        fs.delete_own_folder(spark, stage_dir)
    else:
        fs.mark(spark, used)
    return result


def _details_stage(spark: SparkSession, business_lines: DataFrame, folders: TopRatedFolders,
                   sep: str) -> DataFrame:
    stored = read_ratings(spark, folders.stage_dir)
    business = parse_business_with_reasons(business_lines, sep)
    write_quarantine(business.where(F.col("reason").isNotNull()), f"{folders.quarantine_dir}/business_lines")
    complete = business.where(F.col("reason").isNull()).select(*BUSINESS_FIELDS)
    # The stored table holds at most k rows: both broadcasts are bounded by k.
    candidates = complete.join(F.broadcast(stored.select("business_id")), "business_id", "left_semi")
    details = one_row_per_key(candidates, "business_id")
    joined = attach_details(stored, details, "business_id", broadcast_details=True)
    # At most k rows: one task orders them.
    ordered = joined.select("business_id", "full_address", "categories", "avg_rating").coalesce(
        1
    ).sortWithinPartitions("business_id")
    # Materialize the k rows in the shared checkpoint folder: the result then
    # outlives the stored ratings, and text fields holding a TAB need no
    # parsing back from the written lines.
    ensure_checkpoint_dir(spark)
    result = ordered.checkpoint(eager=True)
    write_delimited(result, folders.output_dir, TAB)
    return result


def read_top_rated_details_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rows written by `top_rated_details_job`, ordered by business_id.

    Ids and ratings hold no TAB, so the first field is the id, the last the
    rating and the second the address; the categories are the fields in
    between (a category list may itself hold a TAB).
    """
    parts = F.split(F.col("value"), TAB, -1)
    size = F.size(parts)
    rows = _read_lines(spark, output_dir).select(
        F.get(parts, 0).alias("business_id"),
        F.get(parts, 1).alias("full_address"),
        F.array_join(F.slice(parts, 3, size - 3), TAB).alias("categories"),
        F.get(parts, size - 1).cast("float").alias("avg_rating"),
    )
    return rows.coalesce(1).sortWithinPartitions("business_id")


def stage_top_ratings(review_lines: DataFrame, stage_dir: str, quarantine_dir: str, k: int = 10,
                      sep: str = FIELD_SEPARATOR) -> None:
    """Run stage one of the details job alone: store the top k ratings lines."""
    _refuse_all([review_lines], [stage_dir, quarantine_dir])
    best = _top_rated_from_lines(review_lines, f"{quarantine_dir}/review_lines", k, sep)
    write_delimited(best, stage_dir, FIELD_SEPARATOR)


# --------------------------------------------------------------------------
# The published directory


class UnaccountedLinesError(RuntimeError):
    """Raised when input lines are neither used, set aside nor quarantined."""


def directory_release_job(business_lines: DataFrame, review_lines: DataFrame, release_dir: str,
                          sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Publish every business with its address, categories, mean stars and star distribution.

    Each run writes a folder of its own below `release_dir`: the directory, the
    quarantined lines with their reasons, and `set_aside`, the usable reviews of
    businesses that the directory lacks. Only when every input line is in one
    of them does the file `current` name the new folder, so readers see the
    earlier release until then. Returns the published directory.
    """
    spark = business_lines.sparkSession
    _refuse_all([business_lines, review_lines], [release_dir])
    run = uuid.uuid4().hex
    folder = f"{release_dir.rstrip('/')}/{run}"
    businesses, reviews = parse_business_with_reasons(business_lines, sep), parse_reviews_with_reasons(review_lines, sep)
    write_quarantine(businesses.where("reason is not null"), f"{folder}/quarantine/business_lines")
    write_quarantine(reviews.where("reason is not null"), f"{folder}/quarantine/review_lines")
    usable = reviews.where("reason is null")
    chosen = businesses.where("reason is null").groupBy("business_id").agg(
        F.max(F.struct("full_address", "categories")).alias("row"), F.count("*").alias("line_count"))
    stars = usable.groupBy("business_id", F.col("stars_value").alias("stars")).agg(F.count("*").alias("count"))
    rated = stars.groupBy("business_id").agg(
        F.sum("count").alias("review_count"), F.array_sort(F.collect_list(F.struct("stars", "count"))).alias("star_counts"),
        (F.sum(F.col("stars").cast("double") * F.col("count")) / F.sum("count")).cast("float").alias("avg_rating"))
    chosen.join(rated, "business_id", "left").select(
        "business_id", "row.full_address", distinct_category_items(F.col("row.categories")).alias("categories"),
        F.coalesce("review_count", F.lit(0)).alias("review_count"), "avg_rating",
        F.coalesce("star_counts", F.array().cast("array<struct<stars:float,count:bigint>>")).alias("star_counts"), "line_count",
    ).write.parquet(f"{folder}/directory")
    directory = spark.read.parquet(f"{folder}/directory")
    semi_join(usable.select("line", "business_id"), directory, "business_id", how="left_anti").write.parquet(f"{folder}/set_aside")

    rows = lambda name: spark.read.parquet(f"{folder}/{name}").count()
    used = directory.agg(F.coalesce(F.sum("line_count"), F.lit(0)), F.coalesce(F.sum("review_count"), F.lit(0))).first()
    if business_lines.count() != used[0] + rows("quarantine/business_lines") or \
            review_lines.count() != used[1] + rows("quarantine/review_lines") + rows("set_aside"):
        raise UnaccountedLinesError(f"some input lines are missing from {folder}; the earlier release stays")
    fs.publish_text(spark, f"{release_dir.rstrip('/')}/current", run)
    return read_directory(spark, release_dir)


def read_directory(spark: SparkSession, release_dir: str) -> DataFrame:
    """The release that was published last."""
    run = fs.read_text(spark, f"{release_dir.rstrip('/')}/current")
    return spark.read.parquet(f"{release_dir.rstrip('/')}/{run}/directory").drop("line_count")


# Expected-result SQL over the raw line tables (DuckDB, views named after the tables).

_BL = fields_sql("line", 3)
_RL = fields_sql("line", 4)

_BUSINESS_FIELDS_SQL = f"""
SELECT {_BL[0]} AS business_id, {_BL[1]} AS full_address, {_BL[2]} AS categories FROM business_lines
"""

_REVIEW_FIELDS_SQL = f"""
SELECT {_RL[0]} AS review_id, {_RL[1]} AS user_id, {_RL[2]} AS business_id, {_RL[3]} AS stars
FROM review_lines
"""

UNIQUE_CATEGORIES_JOB_SQL = f"""
SELECT DISTINCT category FROM (
  SELECT unnest({category_items_sql('categories')}) AS category FROM ({_BUSINESS_FIELDS_SQL})
  WHERE contains(full_address, 'Palo Alto') AND categories IS NOT NULL)
ORDER BY category
"""

REVIEWERS_IN_PLACE_JOB_SQL = f"""
SELECT user_id, stars FROM ({_REVIEW_FIELDS_SQL})
WHERE stars IS NOT NULL AND business_id IN (
  SELECT business_id FROM ({_BUSINESS_FIELDS_SQL}) WHERE contains(full_address, 'Stanford'))
"""

TOP_RATED_JOB_SQL = f"""
SELECT business_id, CAST(avg(v) AS FLOAT) AS avg_rating
FROM (SELECT business_id, {stars_value_sql('stars')} AS v FROM ({_REVIEW_FIELDS_SQL}))
WHERE business_id IS NOT NULL AND v IS NOT NULL
GROUP BY business_id ORDER BY avg_rating DESC, business_id LIMIT 10
"""

TOP_RATED_DETAILS_JOB_SQL = f"""
SELECT t.business_id, coalesce(c.full_address, '') AS full_address,
       coalesce(c.categories, '') AS categories, t.avg_rating
FROM ({TOP_RATED_JOB_SQL}) t LEFT JOIN (
  SELECT * FROM ({_BUSINESS_FIELDS_SQL}) WHERE categories IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY full_address DESC, categories DESC) = 1
) c USING (business_id)
ORDER BY t.business_id
"""

DIRECTORY_RELEASE_JOB_SQL = f"""
WITH b AS (SELECT * FROM ({_BUSINESS_FIELDS_SQL}) WHERE categories IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY full_address DESC, categories DESC) = 1),
     i AS (SELECT business_id, unnest({category_items_sql('categories')}) AS item, generate_subscripts({category_items_sql('categories')}, 1) AS place FROM b),
     c AS (SELECT business_id, list(item ORDER BY place) AS categories FROM (
             SELECT business_id, item, min(place) AS place FROM i GROUP BY ALL) GROUP BY ALL),
     r AS (SELECT business_id, {stars_value_sql('stars')} AS v FROM ({_REVIEW_FIELDS_SQL})),
     s AS (SELECT business_id, v, count(*) AS n FROM r WHERE v IS NOT NULL GROUP BY ALL),
     a AS (SELECT business_id, CAST(sum(n) AS BIGINT) AS n, CAST(sum(CAST(v AS DOUBLE) * n) / sum(n) AS FLOAT) AS mean,
                  list({{'stars': v, 'count': n}} ORDER BY v) AS counts FROM s GROUP BY ALL)
SELECT b.business_id, b.full_address, coalesce(c.categories, []) AS categories, coalesce(a.n, 0) AS review_count,
       a.mean AS avg_rating, coalesce(a.counts, []) AS star_counts
FROM b LEFT JOIN c USING (business_id) LEFT JOIN a USING (business_id)
"""

INGEST_BUSINESS_LINES_SQL = f"""
SELECT business_id, full_address, categories FROM ({_BUSINESS_FIELDS_SQL}) WHERE categories IS NOT NULL
"""

INGEST_REVIEW_LINES_SQL = f"""
SELECT review_id, user_id, business_id, stars, stars_value FROM (
  SELECT *, {stars_value_sql('stars')} AS stars_value FROM ({_REVIEW_FIELDS_SQL}))
WHERE business_id IS NOT NULL AND stars_value IS NOT NULL
"""


__all__ = [
    "directory_release_job",
    "ingest_business_lines",
    "ingest_review_lines",
    "read_directory",
    "read_top_rated_details_output",
    "reviewers_in_place_job",
    "stage_top_ratings",
    "top_rated_details_job",
    "top_rated_job",
    "unique_categories_job",
]
