"""Exact copies, near copies and shared passages against brute force, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np

from reviewlens.llm import components, exact_copies, near_copies

SCHEMA = "doc_id long, text string, bucket string, fingerprint string"


def sentence(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 6))) for _ in range(words)]


def table(spark, texts):
    return spark.createDataFrame([(k, t, "x", "y") for k, t in texts], SCHEMA)


def test_exact_copies_match_brute_force(spark):
    texts = [(1, "Same"), (2, "sAME"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, "a" * 200_000), (8, "A" * 200_000), (9, "same "), (None, "same")]
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_copies(table(spark, texts)).collect()}
    assert found == {1: (2, 3, False), 2: (2, 3, True), None: (2, 3, False), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True), 6: (6, 1, True),
                     7: (8, 2, False), 8: (8, 2, True), 9: (9, 1, True)}
    assert exact_copies.exact_copies(table(spark, [])).count() == 0


def test_quotient_filters_merge_without_loss():
    draw = np.random.default_rng(1)
    parts = [draw.integers(0, 1 << 63, 500, np.uint64) for _ in range(3)]
    parts[1][:50], parts[2][:20] = parts[0][:50], parts[0][:20]
    merged = exact_copies.QuotientFilter.merged([exact_copies.QuotientFilter.of(p, np.ones(len(p))) for p in parts])
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (merged.fingerprints() == values).all() and (merged.counts == counts).all()


def shingle_sets(texts, size):
    out = {}
    for name, text in texts:
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        out[name] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    return out


def test_near_copies_match_brute_force(spark):
    draw, texts = random.Random(3), [(900, None), (901, " \n"), (902, "two words"), (903, "Two  WORDS")]
    for group in range(6):
        base = sentence(group, 120)
        for copy in range(12):  # a chain of edits, so that only neighbours may be similar
            base = list(base)
            base[draw.randrange(120)] = f"new{copy}"
            texts.append((group * 12 + copy, " ".join(base)))
    sets = shingle_sets(texts, 3)
    component = {name: name for name in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[a]] == component[a] for a in sets):
            break
    found = near_copies.near_copies(table(spark, texts), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert {r.doc_id: r.n_shingles for r in found} == {name: len(s) for name, s in sets.items()}
    assert near_copies.near_copies(table(spark, [(None, "a b c"), (None, None)])).where("kept").count() == 2
    assert near_copies.near_copies(table(spark, [])).count() == 0


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 3)
    base = sentence(5, 200)
    texts = [(k, " ".join(base[:k] + [f"edit{k}"] + base[k + 1 :])) for k in range(20)]
    assert {r.component_id for r in near_copies.near_copies(table(spark, texts)).collect()} == {0}


def test_components_of_a_long_path(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}
