"""Merged category names and category rules, on small made-up lists and against brute force."""

from __future__ import annotations
from itertools import combinations

import pytest
from reviewlens.operators.aggregates import one_row_per_key
from reviewlens.plans import category_names
from support import bag

COLUMNS = "business_id string, full_address string, categories string"


@pytest.mark.parametrize("one, other, same", [
    ("Café", "CAFÉ", True), ("café", "Cafe", True), ("Straße", "STRASSE", True), ("Ice  Cream", "ice cream", True),
    ("Smørrebrød", "Smorrebrod", False), ("Bar & Grill", "Bar and Grill", False), ("Чай", "Чаи", False), ("Чай", "ЧАЙ", True), ("ΟΔΟΣ", "οδος", True)])
def test_names_that_are_one_category(one, other, same):
    assert (category_names.plain_name(one) == category_names.plain_name(other)) == same


def test_lists_are_written_in_merged_names(spark, scratch):
    rows = [("b1", "1 Road", "List(Café, Bars)"), ("b2", None, "List(cafe, Bars,CAFE)"), ("b3", "", "List(Café, )"), ("b3", "", "List(Café, )"),
            ("b4", "", None), ("b5", "", "List()"), ("b6", "", "List( , bars,BARS)")]
    got = category_names.tidy_categories_job(spark.createDataFrame(rows, COLUMNS), f"{scratch}/1")
    assert bag(got.select("spelling", "category", "business_count").collect()) == bag([
        ("Café", "Café", 2), ("cafe", "Café", 1), ("CAFE", "Café", 1), ("Bars", "Bars", 2), ("bars", "Bars", 1), ("BARS", "Bars", 1), ("", "", 2)])
    tidy = spark.read.parquet(f"{scratch}/1/businesses")
    assert bag(tidy.collect()) == bag([
        ("b1", "1 Road", "List(Café, Bars)"), ("b2", None, "List(Café, Bars)"), ("b3", "", "List(Café,  )"), ("b3", "", "List(Café,  )"),
        ("b4", "", None), ("b5", "", "List()"), ("b6", "", "List( , Bars)")])
    again = category_names.tidy_categories_job(tidy, f"{scratch}/2")
    assert again.where("spelling != category").count() == 0
    assert bag(spark.read.parquet(f"{scratch}/2/businesses").collect()) == bag(tidy.collect())


def rules(lists, least, min_confidence):
    """All rules by growing frequent sets one item at a time."""
    count = lambda items: sum(items <= have for have in lists)
    single = {i for have in lists for i in have if count({i}) >= least}
    frequent, level = {}, [frozenset([i]) for i in single]
    while level:
        frequent |= {s: count(s) for s in level}
        level = [s for s in {a | {i} for a in level for i in single - a} if count(s) >= least]
    for items, n in frequent.items():
        for item in items if len(items) > 1 else ():
            given = items - {item}
            if n / frequent[given] >= min_confidence:
                yield ",".join(sorted(given)), item, n, n / frequent[given], n / frequent[given] / (frequent[frozenset([item])] / len(lists))


def test_few_or_no_businesses_give_no_rules(spark):
    rows = [("b1", "", "List(A, B)"), ("b2", "", "List(A, B)"), ("b3", "", None)]
    assert category_names.category_rules(spark.createDataFrame(rows, COLUMNS)).count() == 0
    assert category_names.category_rules(spark.createDataFrame([], COLUMNS)).count() == 0
    pairs = category_names.category_rules(spark.createDataFrame(rows, COLUMNS), min_count=2).collect()
    assert bag(pairs) == bag([(a, b, 2, 1.0, 1.0) for a, b in [*combinations("AB", 2), *combinations("BA", 2)]])
