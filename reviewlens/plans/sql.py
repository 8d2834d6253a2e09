"""SQL fragments shared by the DuckDB statements that state what each query returns.

These statements are plain DuckDB SQL over views named after the tables
(businesses, reviews, business_lines, review_lines, review_feed). They state
each result declaratively so that tests can compare a Spark plan with an
independent engine.
"""

from __future__ import annotations


def strip_sql(expr: str) -> str:
    """Remove characters U+0000..U+0020 from both ends."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def stars_value_sql(expr: str = "stars") -> str:
    """FLOAT value of a star text, NULL when it is not a valid rating."""
    text = f"regexp_replace({strip_sql(expr)}, '[fFdD]$', '')"
    number = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({text} AS FLOAT)"
    return (
        f"(CASE WHEN regexp_full_match({text}, '{number}') AND isfinite({value}) "
        f"THEN {value} END)"
    )


def category_items_sql(expr: str = "categories") -> str:
    """List of category items (empty items skipped, the rest stripped)."""
    text = strip_sql(expr)
    inner = f"(CASE WHEN length({text}) >= 6 THEN substr({text}, 6, length({text}) - 6) END)"
    return (
        f"list_transform(list_filter(string_split({inner}, ','), lambda x: x <> ''), "
        f"lambda x: {strip_sql('x')})"
    )


def fields_sql(line: str, count: int, sep: str = "::") -> list[str]:
    """The first `count` fields of a `sep`-delimited line, NULL when missing."""
    parts = f"string_split({line}, '{sep}')"
    # Number of fields left after dropping trailing empty ones.
    present = (
        f"(len({parts}) - coalesce(list_position(list_reverse("
        f"list_transform({parts}, lambda p: p <> '')), true) - 1, len({parts})))"
    )
    return [f"(CASE WHEN {i} <= {present} THEN {parts}[{i}] END)" for i in range(1, count + 1)]


CHOSEN_BUSINESS_SQL = """
SELECT business_id, full_address, categories FROM businesses
QUALIFY row_number() OVER (PARTITION BY business_id
                           ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) = 1
"""


# The current version of every review_id of the feed, kept only when it is an upsert.
CURRENT_FEED_VERSION_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY updated_at DESC, received_at DESC, CAST(op = 'delete' AS INTEGER) DESC,
             stars DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
  FROM review_feed)
WHERE rn = 1 AND op = 'upsert'
"""
