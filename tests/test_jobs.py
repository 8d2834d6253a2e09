"""The text jobs end to end, on a small hand-made fixture with worked results.

The business and review lines below are invented for these tests. b02 is
listed twice, b10 has reviews but no business line, b13 has no reviews,
b05 lies in East Palo Alto and b06 is written in lower case.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import jobs
from reviewlens.sources import OutputHoldsInputError, read_lines

BUSINESS = """\
b01::1 University Ave Palo Alto, CA::List(Restaurants, American (New))
b02::450 Serra Mall Stanford, CA::List(Education)
b03::180 Stanford Shopping Center Palo Alto, CA::List(Food, Beer, Wine & Spirits)
b04::9 Emerson St Palo Alto, CA::List()
b05::5 Bay Rd East Palo Alto, CA::List(Restaurants, Thai)
b06::7 Main St palo alto, ca::List(Hidden)
b07::"The Oaks" Menlo Park, CA::List(Bars)
b02::450 Serra Mall Stanford, CA::List(Education)
b08::8 Elm St Austin, TX::List(Gyms)
b09::9 Elm St Austin, TX::List(Banks)
b11::11 Elm St Austin, TX::List(Hotels)
b12::12 Elm St Austin, TX::List(Parks)
b13::13 Campus Dr Stanford, CA::List(Libraries)
"""

REVIEWS = """\
r01::u1::b12::4.0
r02::u1::b01::5.0
r03::u2::b01::4.0
r04::u3::b01::4.0
r05::u1::b02::5.0
r06::u1::b02::5.0
r07::u2::b03::4.0
r08::u3::b03::3
r09::u4::b04::4.5
r10::u4::b05::3.0
r11::u5::b06::3.0
r12::u5::b07::4.0
r13::u6::b11::2.0
r14::u6::b09::2.0
r15::u6::b08::2.0
r16::u7::b10::5.0
"""


def write_file(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def output_lines(folder: str) -> list[str]:
    """Lines of a text output folder, part files in name order."""
    lines: list[str] = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    return lines


@pytest.fixture
def fixture_files(scratch):
    business = write_file(scratch, "business.txt", BUSINESS)
    review = write_file(scratch, "review.txt", REVIEWS)
    return scratch, business, review


def test_unique_categories_job(spark, fixture_files):
    folder, business, _ = fixture_files
    out = f"{folder}/q1"
    result = jobs.unique_categories_job(read_lines(spark, business), out, f"{folder}/q1_bad")
    expected = ["American (New)", "Beer", "Food", "Restaurants", "Thai", "Wine & Spirits"]
    assert output_lines(out) == expected
    assert [r.category for r in result.collect()] == expected


def test_reviewers_in_place_job(spark, fixture_files):
    folder, business, review = fixture_files
    out = f"{folder}/q2"
    jobs.reviewers_in_place_job(read_lines(spark, review), read_lines(spark, business), out, f"{folder}/q2_bad")
    assert sorted(output_lines(out)) == sorted(["u1\t5.0", "u1\t5.0", "u2\t4.0", "u3\t3"])


def test_top_rated_job(spark, fixture_files):
    folder, _, review = fixture_files
    out = f"{folder}/q3"
    result = jobs.top_rated_job(read_lines(spark, review), out, f"{folder}/q3_bad")
    assert output_lines(out) == [
        "Tree Map Size = \t10.0",
        "b02\t5.0", "b10\t5.0", "b04\t4.5", "b01\t4.3333335", "b07\t4.0",
        "b12\t4.0", "b03\t3.5", "b05\t3.0", "b06\t3.0", "b08\t2.0",
    ]
    assert [r.business_id for r in result.collect()][:3] == ["b02", "b10", "b04"]


def test_top_rated_details_job(spark, fixture_files):
    folder, business, review = fixture_files
    out, stage = f"{folder}/q4", f"{folder}/q4_ratings"
    jobs.top_rated_details_job(read_lines(spark, review), read_lines(spark, business), out,
                               f"{folder}/q4_bad", stage)
    assert output_lines(out) == [
        "b01\t1 University Ave Palo Alto, CA\tList(Restaurants, American (New))\t4.3333335",
        "b02\t450 Serra Mall Stanford, CA\tList(Education)\t5.0",
        "b03\t180 Stanford Shopping Center Palo Alto, CA\tList(Food, Beer, Wine & Spirits)\t3.5",
        "b04\t9 Emerson St Palo Alto, CA\tList()\t4.5",
        "b05\t5 Bay Rd East Palo Alto, CA\tList(Restaurants, Thai)\t3.0",
        "b06\t7 Main St palo alto, ca\tList(Hidden)\t3.0",
        "b07\t\"The Oaks\" Menlo Park, CA\tList(Bars)\t4.0",
        "b08\t8 Elm St Austin, TX\tList(Gyms)\t2.0",
        "b10\t\t\t5.0",
        "b12\t12 Elm St Austin, TX\tList(Parks)\t4.0",
    ]
    assert not os.path.exists(stage), "the stored ratings of this run are deleted after success"


def test_details_resume_uses_stored_ratings(spark, fixture_files):
    folder, business, review = fixture_files
    stage = f"{folder}/stage"
    jobs.stage_top_ratings(read_lines(spark, review), stage, f"{folder}/bad0")
    # Reviews are gone after the stop: resuming must not need them.
    empty_reviews = write_file(folder, "no_reviews.txt", "")
    resumed = jobs.top_rated_details_job(read_lines(spark, empty_reviews), read_lines(spark, business),
                                         f"{folder}/out", f"{folder}/bad", stage, resume=True)
    assert resumed.count() == 10
    uninterrupted = f"{folder}/full"
    jobs.top_rated_details_job(read_lines(spark, review), read_lines(spark, business), uninterrupted,
                               f"{folder}/bad2", f"{folder}/stage2")
    assert output_lines(f"{folder}/out") == output_lines(uninterrupted)
    # A resume after a finished run leaves the output as it is.
    before = output_lines(uninterrupted)
    jobs.top_rated_details_job(read_lines(spark, empty_reviews), read_lines(spark, business), uninterrupted,
                               f"{folder}/bad3", f"{folder}/stage2", resume=True)
    assert output_lines(uninterrupted) == before


MALFORMED_BUSINESS = """\
b1::Stanford::
b2::Palo Alto::List(A)::extra
b3:::x::List(B)

b4
b5::Palo Alto::x
b6::5 Main St Palo Alto::List(C) \r
b7::Palo Alto
"""


def test_quarantine_and_invariant(spark, scratch):
    path = write_file(scratch, "business.txt", MALFORMED_BUSINESS)
    lines = read_lines(spark, path)
    table = jobs.ingest_business_lines(lines, f"{scratch}/table", f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert table.count() + bad.count() == lines.count()
    reasons = {r.line: r.reason for r in bad.collect()}
    assert reasons["b1::Stanford::"] == "missing categories"
    assert reasons[""] == "missing business_id"
    assert reasons["b4"] == "missing full_address"
    kept = {r.business_id: (r.full_address, r.categories) for r in table.collect()}
    assert kept["b2"] == ("Palo Alto", "List(A)")
    assert kept["b3"] == (":x", "List(B)")
    assert kept["b6"] == ("5 Main St Palo Alto", "List(C) \r")


def test_unique_categories_job_quarantine(spark, scratch):
    path = write_file(scratch, "business.txt", MALFORMED_BUSINESS)
    out = f"{scratch}/out"
    result = jobs.unique_categories_job(read_lines(spark, path), out, f"{scratch}/bad")
    assert [r.category for r in result.collect()] == ["A", "C"]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/bad").collect())
    assert reasons == ["missing categories", "missing full_address", "missing full_address"]


def test_review_ingest_reasons(spark, scratch):
    # Made-up review lines covering every quarantine reason.
    text = "r1::u1::b1::4.0\nr2::u1::b1::\nr3::u1::b1::bad\nr4::u1\n\nr5::::b2:: 4f \nr6::u2::b3::5::x\n"
    path = write_file(scratch, "review.txt", text)
    table = jobs.ingest_review_lines(read_lines(spark, path), f"{scratch}/t", f"{scratch}/q")
    rows = {r.review_id: r for r in table.collect()}
    assert set(rows) == {"r1", "r5", "r6"}
    assert rows["r5"].user_id == "" and rows["r5"].stars == " 4f " and rows["r5"].stars_value == 4.0
    reasons = {r.line: r.reason for r in spark.read.parquet(f"{scratch}/q").collect()}
    assert reasons == {"r2::u1::b1::": "missing stars", "r3::u1::b1::bad": "invalid stars",
                       "r4::u1": "missing business_id", "": "missing business_id"}


def test_output_holding_input_is_refused(spark, scratch):
    inner = os.path.join(scratch, "data")
    os.makedirs(inner)
    path = write_file(inner, "business.txt", BUSINESS)
    with pytest.raises(OutputHoldsInputError):
        jobs.unique_categories_job(read_lines(spark, path), scratch, f"{scratch}/elsewhere")
    assert os.path.exists(path), "nothing is deleted"


def test_malformed_stored_rating_fails(spark, scratch):
    from reviewlens.sources import read_ratings
    path = write_file(scratch, "ratings.txt", "b1::4.5\nb2::\n")
    with pytest.raises(Exception, match="unreadable rating line"):
        read_ratings(spark, path).collect()


def test_rating_round_trip_is_bit_exact(spark, scratch):
    import numpy as np
    from reviewlens.sources import read_ratings, write_delimited
    values = sorted({float(np.float32(a / b)) for a in range(1, 60) for b in range(1, 40)})
    df = spark.createDataFrame([(f"b{i}", v) for i, v in enumerate(values)], "business_id string, avg_rating float")
    write_delimited(df, f"{scratch}/r", "::")
    back = {r.business_id: r.avg_rating for r in read_ratings(spark, f"{scratch}/r").collect()}
    assert back == {f"b{i}": v for i, v in enumerate(values)}
    written = dict(line.split("::") for line in output_lines(f"{scratch}/r"))
    # Floats are written as their shortest round-trip text.
    differing = {k: t for k, t in written.items() if t != str(np.float32(back[k]))}
    assert not differing


def test_write_delimited_keeps_columns_aligned(spark, scratch):
    from reviewlens.sources import write_delimited
    df = spark.createDataFrame([("a", None, "c"), (None, "b", None), ("x\"y", "", " z ")],
                               "p string, q string, r string")
    write_delimited(df, f"{scratch}/out")
    assert sorted(output_lines(f"{scratch}/out")) == sorted(["a\t\tc", "\tb\t", "x\"y\t\t z "])
    write_delimited(df.where(F.col("p") == "a"), f"{scratch}/out", "::")
    assert output_lines(f"{scratch}/out") == ["a::::c"]


def test_business_line_without_categories(spark, scratch):
    # Made-up lines: b1 has an empty last field, so it has no categories.
    business = write_file(scratch, "business.txt", "b1::Stanford::\nb2::1 Elm St, Austin::List(A)\n")
    review = write_file(scratch, "review.txt", "r1::u1::b1::4.0\nr2::u2::b1::bad\nr3::u3::b2::5\nr4::u4::b7\n")
    rows = jobs.reviewers_in_place_job(read_lines(spark, review), read_lines(spark, business),
                                       f"{scratch}/q2", f"{scratch}/q2_bad")
    # The reviewers job needs only the address; bad stars are passed on verbatim.
    assert sorted(tuple(r) for r in rows.collect()) == [("u1", "4.0"), ("u2", "bad")]
    jobs.top_rated_details_job(read_lines(spark, review), read_lines(spark, business), f"{scratch}/q4",
                               f"{scratch}/q4_bad", f"{scratch}/q4_stage")
    assert output_lines(f"{scratch}/q4") == ["b1\t\t\t4.0", "b2\t1 Elm St, Austin\tList(A)\t5.0"]
    business_bad = {r.line: r.reason for r in spark.read.parquet(f"{scratch}/q4_bad/business_lines").collect()}
    assert business_bad == {"b1::Stanford::": "missing categories"}
    review_bad = {r.line: r.reason for r in spark.read.parquet(f"{scratch}/q4_bad/review_lines").collect()}
    assert review_bad == {"r2::u2::b1::bad": "invalid stars", "r4::u4::b7": "missing stars"}


def test_top_rated_job_without_reviews(spark, scratch):
    empty = write_file(scratch, "review.txt", "")
    result = jobs.top_rated_job(read_lines(spark, empty), f"{scratch}/q3", f"{scratch}/q3_bad")
    assert output_lines(f"{scratch}/q3") == ["Tree Map Size = \t0.0"]
    assert result.count() == 0


def test_fewer_than_k_businesses_give_a_smaller_size_row(spark, scratch):
    review = write_file(scratch, "review.txt", "r1::u1::b9::4\nr2::u1::b10::4\nr3::u2::b9::5\n")
    jobs.top_rated_job(read_lines(spark, review), f"{scratch}/q3", f"{scratch}/q3_bad")
    assert output_lines(f"{scratch}/q3") == ["Tree Map Size = \t2.0", "b9\t4.5", "b10\t4.0"]
