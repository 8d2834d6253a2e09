"""Helpers shared by the tests: table folders, DuckDB views and result comparison.

The folder holding the sf0.001, sf0.01 and odd tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import json
import os

import duckdb

TABLES = ("businesses", "reviews", "business_lines", "review_lines", "review_feed", "review_edits", "dated_reviews")


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir(scale)}/{name}.parquet')")
    return con


def normalize(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return [normalize(v) for v in value]
    if isinstance(value, float):
        return round(value, 5)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> list:
    """Rows as a sorted list of tuples: a multiset comparison that ignores order."""
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


def grouped_types(df):
    """Types of the columns by which the plan of `df` groups rows since its last checkpoint."""
    nodes = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())
    return {part["dataType"] for node in nodes if node["class"].endswith(".Aggregate")
            for expression in node["groupingExpressions"] for part in expression if "dataType" in part}
