"""Writers for unquoted delimited text output and quarantine tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources import fs

TAB = "\t"


class OutputHoldsInputError(ValueError):
    """Raised when an output folder would replace files the query reads."""


class OverlappingFoldersError(ValueError):
    """Raised when a job is to write one of its folders inside another."""


def as_text(col: Column) -> Column:
    """A column as text with NULL written as '' so delimited columns never shift.

    Floats print as Java's shortest round-trip text (13/3 gives 4.3333335).
    """
    return F.coalesce(col.cast("string"), F.lit(""))


def delimited_line(columns: list[str | Column], sep: str = TAB) -> Column:
    """One text line of the columns joined by `sep`, unquoted and unescaped."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws(sep, *[as_text(c) for c in cols]).alias("value")


def refuse_folder_overlap(spark: SparkSession, *paths: str) -> None:
    """Raise if one of the folders a job writes lies inside another, which replacing it would delete."""
    for path in paths:
        for other in paths:
            if path is not other and fs.is_inside(fs.qualify(spark, path), fs.qualify(spark, other)):
                raise OverlappingFoldersError(f"output folder {path} lies inside {other}")


def refuse_input_overlap(df: DataFrame, *paths: str) -> None:
    """Raise before anything is deleted if one of `paths` holds a file `df` reads.

    The input files are listed once, whatever the number of paths.
    """
    spark = df.sparkSession
    targets = [(path, fs.qualify(spark, path)) for path in paths]
    for source in df.inputFiles():
        for path, target in targets:
            if fs.is_inside(fs.normalize_uri(source), target):
                raise OutputHoldsInputError(
                    f"output folder {path} holds input file {source}; refusing to replace it"
                )


def write_delimited(df: DataFrame, path: str, sep: str = TAB) -> None:
    """Replace the folder `path` with one text line per row of `df`.

    The column values are joined by `sep` (TAB by default, `::` on request)
    with NULL written as ''. There is no quoting, escaping, header or
    trimming. Row order within and across the part files follows `df`, so an
    ordered DataFrame gives ordered files. A folder that holds any input file
    of `df` is refused with an error and nothing is deleted.
    """
    refuse_input_overlap(df, path)
    df.select(delimited_line(df.columns, sep)).write.mode("overwrite").text(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Replace the quarantine folder with the rejected lines and their reasons."""
    rejected.select("line", "reason").write.mode("overwrite").parquet(path)
