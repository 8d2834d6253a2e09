"""From raw documents to training sequences.

Each stage reads what the one before it kept, as stored in the shared
checkpoint folder, and returns the same columns; the last returns the pieces
of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm.benchmark_leaks import drop_benchmark_leaks
from reviewlens.llm.exact_copies import drop_exact_copies
from reviewlens.llm.language import drop_unknown_languages
from reviewlens.llm.near_copies import drop_near_copies
from reviewlens.llm.packing import pack_documents
from reviewlens.llm.tables import read_table
from reviewlens.session import fresh_dir

STAGES = [
    ("language", drop_unknown_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read_table(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
