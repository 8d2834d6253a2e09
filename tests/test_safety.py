"""Inputs that must survive: folders with spaces, carriage returns, late events, tables of part files."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewlens.plans import jobs, tables
from reviewlens.session import fresh_dir
from reviewlens.sources.lines import parse_business_lines
from reviewlens.sources.sinks import OutputHoldsInputError, OverlappingFoldersError, write_delimited
from reviewlens.streaming import jobs as streams
from reviewlens.streaming import queries
from reviewlens.streaming.feed import FEED_SCHEMA, read_feed_stream
from support import bag, tables_dir


def test_output_folder_with_a_space_keeps_its_input(spark, scratch):
    folder = f"{scratch}/my data"
    spark.range(3).write.parquet(folder)
    with pytest.raises(OutputHoldsInputError):
        write_delimited(spark.read.parquet(folder), folder)
    assert spark.read.parquet(folder).count() == 3


def test_carriage_return_stays_a_field_of_its_own(spark):
    row = parse_business_lines(spark.createDataFrame([("id::addr::\r",)], "line string")).first()
    assert tuple(row) == ("id", "addr", "\r")


def test_quarantine_inside_the_output_is_refused(spark, scratch):
    lines = spark.createDataFrame([("r::u::b::4.0",)], "line string")
    with pytest.raises(OverlappingFoldersError):
        jobs.top_rated_job(lines, f"{scratch}/out", f"{scratch}/out/bad")


def test_late_events_are_emitted_once(spark, scratch):
    businesses = spark.createDataFrame([("b", "1 Street, Stanford, CA")], "business_id string, full_address string")
    day = lambda d: dt.datetime(2026, 1, d)
    events = [(f"r{d}", "u", "b", "4.0", "upsert", day(d), day(d)) for d in (9, 5, 2)]
    for visible in [events[:1], events[1:2], events[2:], events[1:2]]:  # each arrives a few days earlier; the last is a redelivery
        spark.createDataFrame(visible, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        streams.reviewers_in_place_stream(read_feed_stream(spark, f"{scratch}/in"), businesses, f"{scratch}/out", f"{scratch}/ck")
    assert sorted(r.review_id for r in streams.emitted_reviews(spark, f"{scratch}/out").collect()) == ["r2", "r5", "r9"]


@pytest.mark.parametrize("query", [queries.review_feed_merge, queries.streaming_reviewers_in_place, queries.streaming_unique_categories])
def test_streams_read_tables_of_part_files(spark, query):
    source, parts = tables_dir("sf0.001"), fresh_dir(spark, "parts")
    for name in ("review_feed", "businesses"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    assert bag(query(spark, parts).collect()) == bag(query(spark, source).collect()) != []


def test_a_tab_in_a_business_id_is_kept(spark, scratch):
    lines = spark.createDataFrame([("r1::u::b\t1::4.0",), ("r2::u::b2::3.0",)], "line string")
    got = jobs.top_rated_job(lines, f"{scratch}/out", f"{scratch}/quarantine").collect()
    assert [tuple(r) for r in got] == [("b\t1", 4.0), ("b2", 3.0)]


def test_a_carriage_return_ends_no_line(spark, scratch):
    rows = [("r1", "u\r1", "b", "4.0"), ("r2", "u2", "b", "5.0\r")]
    spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars string").write.parquet(f"{scratch}/reviews.parquet")
    assert sorted(r.line for r in tables.write_delimited(spark, scratch).collect()) == ["\t".join(r) for r in rows]
