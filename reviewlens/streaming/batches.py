"""Tables that a stream adds to: one folder of plain Parquet per batch, combined when they are read.

A replayed batch overwrites its own folder, so a stop at any point costs
nothing. What the rows of several batches make together is for the reader to
say: a maximum, a sum or a window, none of which depends on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources import fs


def write_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows (DDL `schema`) of all batches, or of those below `before`; none if there are no batches yet."""
    if not fs.exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(table_dir)
    return (rows if before is None else rows.where(rows.batch_id < before)).drop("batch_id")


def compact(combined: DataFrame, table_dir: str, last_batch: int) -> None:
    """Start a new table at `table_dir` from the combined rows of another one.

    Run it while the stream is stopped, with the number of its last finished
    batch, and let the stream go on in the new folder.
    """
    write_batch(combined, table_dir, last_batch)
