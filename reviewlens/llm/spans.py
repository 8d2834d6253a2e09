"""Lists of text spans as columns: counts per kind, a digest and a readable form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:int,start:long,end:long>"


def written(spans: Column | str, kinds: list[str]) -> Column:
    """`kind:start:end` of every span, comma-joined in the order of the array."""
    name = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"]], s["start"], s["end"])), ",")


def counted(spans: Column | str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def overlaps(start: int, end: int, spans: list[tuple[int, int, int]]) -> bool:
    return any(a < end and start < b for _, a, b in spans)
