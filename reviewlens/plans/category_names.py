"""One name for every category, and which categories imply others."""

from __future__ import annotations

import math
import re
import unicodedata
from fractions import Fraction

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reviewlens.functions.categories import distinct_category_items
from reviewlens.operators.aggregates import one_row_per_key
from reviewlens.session import ensure_checkpoint_dir

WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")  # Unicode's white space, without four separators that Python adds


def plain_name(name: str) -> str:
    """The name without letter case, accents on Latin letters and repeated white space."""
    kept, after_latin = [], False
    for character in unicodedata.normalize("NFD", name):
        if not unicodedata.combining(character):
            after_latin = "LATIN" in unicodedata.name(character, "")
        elif after_latin:
            continue
        kept.append(character)
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFD", "".join(kept).casefold()))


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def merged_categories(businesses: DataFrame) -> DataFrame:
    """spelling, category and business_count of every distinct item of the category lists.

    Spellings with one plain name are one category, named by the spelling that
    most businesses use, the least by bytes among equals. Only distinct
    spellings leave the JVM for Unicode's folding rules.
    """
    items = businesses.select("business_id", F.explode(distinct_category_items(F.col("categories"))).alias("spelling")).distinct()
    counted = items.groupBy("spelling").agg(F.count("*").alias("business_count")).withColumn("plain", plain_names("spelling"))
    names = counted.groupBy("plain").agg(F.min(F.struct(-F.col("business_count"), F.col("spelling").alias("category"))).alias("first"))
    return counted.join(names, "plain").select("spelling", "first.category", "business_count")


def with_merged_categories(businesses: DataFrame, names: DataFrame) -> DataFrame:
    """`businesses` with each category list written in merged names, each once, in the order of the list.

    The lists keep their text form, `List(a, b)`. A text without items stays as
    it is. Equal lists are rewritten once, whatever the number of businesses.
    """
    lists = businesses.select("categories").distinct()
    items = lists.select("categories", F.posexplode(distinct_category_items(F.col("categories"))).alias("place", "spelling"))
    places = items.join(names.select("spelling", "category"), "spelling").groupBy("categories").agg(
        F.array_sort(F.collect_list(F.struct("place", "category"))).alias("places"))
    # A blank item is read as ''; written without its blank it would be no item.
    written = F.transform(F.array_distinct("places.category"), lambda name: F.when(name == "", " ").otherwise(name))
    tidy = places.select("categories", F.concat(F.lit("List("), F.array_join(written, ", "), F.lit(")")).alias("tidy"))
    return businesses.join(tidy, "categories", "left").withColumn("categories", F.coalesce("tidy", "categories")).select(businesses.columns)


def tidy_categories_job(businesses: DataFrame, output_dir: str) -> DataFrame:
    """Write `output_dir/names`, see `merged_categories`, and `output_dir/businesses` with the merged names.

    Running the job on the written businesses changes no name. Returns the names.
    """
    merged_categories(businesses).write.parquet(f"{output_dir}/names")
    names = businesses.sparkSession.read.parquet(f"{output_dir}/names")
    with_merged_categories(businesses, names).write.parquet(f"{output_dir}/businesses")
    return names


def category_rules(businesses: DataFrame, min_count: int = 5, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Rules that businesses with all categories of a set also have another one.

    Returns given (the set, in order, joined by commas), category,
    business_count (businesses with all of them; at least `min_count` and the
    share `min_support` of those with any category), confidence (their share of
    the businesses with the set; at least `min_confidence`) and lift
    (confidence divided by the share of all businesses with the category).
    Every business counts with one record, the greatest.
    """
    ensure_checkpoint_dir(businesses.sparkSession)
    lists = one_row_per_key(businesses, "business_id").select(distinct_category_items(F.col("categories")).alias("items"))
    lists = lists.where(F.size("items") > 0).checkpoint()
    total = lists.count()
    least = max(min_count, math.ceil(Fraction(str(min_support)) * total))
    # Half a business less, so that no rounding of the share moves the bound.
    share = min(1.0, (least - 0.5) / max(total, 1))
    rules = FPGrowth(itemsCol="items", minSupport=share, minConfidence=min_confidence).fit(lists).associationRules
    return rules.select(
        F.array_join(F.array_sort("antecedent"), ",").alias("given"), F.get("consequent", F.lit(0)).alias("category"),
        F.round(F.col("support") * total).cast("long").alias("business_count"), "confidence", "lift").where(F.col("business_count") >= least)
