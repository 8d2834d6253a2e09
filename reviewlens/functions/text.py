"""Column expressions for the raw `::`-delimited text layout.

Everything here returns a `Column`, so the parsing runs JVM-side inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "strip": every code point from U+0000 to U+0020,
# the set Java's String.trim removes (spaces, tabs, CR, LF, other controls).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

FIELD_SEPARATOR = "::"


def strip_controls(col: Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends of a string column."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def literal_pattern(sep: str) -> str:
    """Java regex that matches `sep` literally (F.split takes a regex)."""
    if "\\E" in sep:
        raise ValueError("separator may not contain the sequence \\E")
    return "\\Q" + sep + "\\E"


def _trailing_separators(sep: str) -> str | None:
    """Regex matching the separators that end a line in empty fields, if `sep` allows one.

    For a separator made of one repeated character c (such as `::`), the
    empty fields at the end of a left-to-right split are exactly a final run
    of whole separators that starts where a run of c starts: `a::b::`
    loses `::`, while `a:::` splits as `a`, `:` and loses nothing.
    """
    if not sep or len(set(sep)) != 1:
        return None
    c = re.escape(sep[0])
    return f"(?<!{c})({c}{{{len(sep)}}})+\\z"


def field_array(line: Column, sep: str = FIELD_SEPARATOR) -> Column:
    """The fields of a line split at each `sep` from the left, trailing empty fields dropped.

    A line without fields (empty, or only separators) gives `['']`; take
    fields with `field_at`, which reads that as no fields. Fields are neither
    unquoted nor trimmed.
    """
    trailing = _trailing_separators(sep)
    if trailing is not None:
        return F.split(F.regexp_replace(line, trailing, ""), literal_pattern(sep), -1)
    parts = F.split(line, literal_pattern(sep), -1)
    # Position, counted from the end, of the last non-empty field (0 if none).
    last_filled_from_end = F.array_position(
        F.reverse(F.transform(parts, lambda p: p != F.lit(""))), F.lit(True)
    )
    present = F.size(parts) - last_filled_from_end + 1
    return F.when(last_filled_from_end > 0, F.slice(parts, 1, present)).otherwise(F.array(F.lit("")))


def field_at(fields: Column, i: int) -> Column:
    """Field `i` (0-based) of a `field_array`, NULL when missing."""
    if i > 0:
        return F.get(fields, i)
    first = F.get(fields, 0)
    return F.when((F.size(fields) > 1) | (first != F.lit("")), first)


def split_fields(line: Column, count: int, sep: str = FIELD_SEPARATOR) -> list[Column]:
    """The first `count` fields of a line split at each `sep` from the left.

    Surplus fields are ignored. A field is missing (NULL) when it and every
    later field are empty, which is how a split that drops trailing empty
    strings behaves: `a::b::` has two fields, an empty line has none, while
    `a::::b` keeps an empty second field. To split each line only once, select
    `field_array` into a column first and take its fields with `field_at`
    (as `reviewlens.sources.lines.parse_fields` does).
    """
    fields = field_array(line, sep)
    return [field_at(fields, i) for i in range(count)]


def contains_literal(col: Column, needle: str) -> Column:
    """Exact, case-sensitive substring test; NULL text never matches."""
    return F.coalesce(col.contains(F.lit(needle)), F.lit(False))
