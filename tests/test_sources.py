"""Field splitting against a brute-force split, for several separators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.text import split_fields
from reviewlens.sources.lines import parse_fields


def brute_force_fields(line: str, sep: str, count: int) -> list[str | None]:
    """Split left to right, drop trailing empty fields, pad with None."""
    fields = line.split(sep)
    while fields and fields[-1] == "":
        fields.pop()
    return (fields + [None] * count)[:count]


def random_lines(alphabet: str, n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    lines = ["", alphabet[0], alphabet * 2]
    for _ in range(n):
        lines.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))))
    return lines


@pytest.mark.parametrize("sep, alphabet", [
    ("::", "ab: "),        # the file layout: one repeated character
    ("\t", "ab\t "),       # a single character
    ("|||", "a|b"),        # three repeated characters
    ("<>", "a<>b"),        # mixed characters take the general path
])
def test_split_matches_brute_force(spark, sep, alphabet):
    lines = random_lines(alphabet, 400, seed=len(sep))
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    parsed = parse_fields(df, ("f1", "f2", "f3", "f4"), sep, keep_line=True).collect()
    direct = df.select("line", *[c.alias(f"g{i}") for i, c in enumerate(split_fields(F.col("line"), 4, sep))]
                       ).collect()
    expected = {line: brute_force_fields(line, sep, 4) for line in lines}
    for row in parsed:
        assert [row.f1, row.f2, row.f3, row.f4] == expected[row.line], repr(row.line)
    for row in direct:
        assert [row.g0, row.g1, row.g2, row.g3] == expected[row.line], repr(row.line)
