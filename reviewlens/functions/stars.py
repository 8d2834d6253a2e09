"""Reading star ratings written as free text.

A star text is a valid rating when, after stripping characters up to U+0020
at both ends and one final `f`, `F`, `d` or `D` type suffix, it is a finite
decimal number: `4`, ` 4.0 `, `4f` and `5.0F` read as 4.0, while `4,0`,
`bad`, `''`, NULL, `NaN` and `Infinity` are invalid. Valid ratings are 32-bit
floats, as the rating jobs average them in single precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The whole valid spelling in one pattern: characters up to U+0020 around an
# optional sign, digits with an optional point (or a leading point), an
# optional exponent and one optional type suffix.
VALID_STARS_PATTERN = (
    r"^[\x00-\x20]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?[\x00-\x20]*$"
)

_INF = float("inf")


def stars_value(col: Column) -> Column:
    """The rating as a FLOAT, or NULL when the text is not a valid rating.

    One regular-expression test decides the spelling; Spark's cast then reads
    every spelling the pattern admits (it trims characters up to U+0020 and
    accepts the type suffix), and a value that overflows to infinity, such as
    `1e50`, is rejected as not finite.
    """
    value = col.try_cast("float")
    return F.when(col.rlike(VALID_STARS_PATTERN) & (F.abs(value) < F.lit(_INF)), value)


def is_valid_stars(col: Column) -> Column:
    """True when the text is a valid rating, False otherwise (never NULL)."""
    return F.coalesce(col.rlike(VALID_STARS_PATTERN) & (F.abs(col.try_cast("float")) < F.lit(_INF)),
                      F.lit(False))
