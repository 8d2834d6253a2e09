"""Column functions: field splitting, star ratings and category lists."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import split_fields, stars_value, strip_controls


def one_column(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize(
    "line, expected",
    [
        ("a::b::c", ["a", "b", "c"]),
        ("a::b::", ["a", "b", None]),          # trailing empty field is missing
        ("a::b::::", ["a", "b", None]),
        ("", [None, None, None]),              # empty line: all missing
        ("b1", ["b1", None, None]),            # bare id
        ("b1:::x::List(A)", ["b1", ":x", "List(A)"]),  # leading ':' stays in the address
        ("b1::Palo Alto::List(A)::extra", ["b1", "Palo Alto", "List(A)"]),  # surplus dropped
        ("a::::c", ["a", "", "c"]),            # inner empty field is present
        ("a:::", ["a", ":", None]),            # split from the left
        ("::::", [None, None, None]),
        ("a::b::c\r", ["a", "b", "c\r"]),      # carriage return kept
        ("  ::b::c", ["  ", "b", "c"]),        # no trimming
    ],
)
def test_split_fields(spark, line, expected):
    row = one_column(spark, [line], "line").select(*split_fields(F.col("line"), 3)).first()
    assert list(row) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("4", 4.0), ("4.0", 4.0), (" 4.0 ", 4.0), ("4f", 4.0), ("5.0F", 5.0), ("4d", 4.0),
        ("0", 0.0), ("4.5", 4.5), ("\t3\n", 3.0), (".5", 0.5), ("4.", 4.0), ("+2", 2.0),
        ("1e0", 1.0), ("4,0", None), ("bad", None), ("", None), (None, None), ("n/a", None),
        ("four", None), ("NaN", None), ("Infinity", None), ("-Infinity", None), ("1e50", None),
        ("4ff", None), ("4 .0", None), ("0x10", None),
    ],
)
def test_stars_value(spark, text, expected):
    got = one_column(spark, [text]).select(stars_value(F.col("x")).alias("v")).first()["v"]
    if expected is None:
        assert got is None
    else:
        assert got is not None and math.isclose(got, expected)


def test_stars_are_single_precision(spark):
    got = one_column(spark, ["4.3"]).select(stars_value(F.col("x")).alias("v")).first()["v"]
    import numpy as np
    assert got == float(np.float32(4.3))


def test_strip_controls_removes_all_low_characters(spark):
    text = "\x00\x01\t\r\n a b \x1f\x20"
    got = one_column(spark, [text]).select(strip_controls(F.col("x")).alias("s")).first()["s"]
    assert got == "a b"


def test_strip_keeps_other_whitespace(spark):
    text = " a "  # no-break space is above U+0020
    got = one_column(spark, [text]).select(strip_controls(F.col("x")).alias("s")).first()["s"]
    assert got == text
