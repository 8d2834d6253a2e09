"""Text quality, source vocabularies and conversation repair on texts and chats made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import pytest

from reviewlens.llm import conversation_repair, quality, source_divergence

WORDS = ["river", "stone", "walks", "under", "bright", "morning", "the", "a", "of", "quiet"]


def prose(draw: random.Random) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(60)) + "."


def junk(draw: random.Random) -> str:
    kind = draw.randrange(3)
    words = prose(draw).split()
    return [" ".join(w + "$$$" for w in words), " ".join(w for w in words[:6] for _ in range(9)), "\n".join(words).upper() + "!!"][kind]


def test_quality_is_learned_and_held_out_texts_are_told_apart(spark):
    draw = random.Random(3)
    texts = [(k, prose(draw) if k % 3 else junk(draw), "x") for k in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, label string")  # a clashing column
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 9.5) for k in range(400)] + [(None, 1, 0.0), (7_000, 1, 0.0), (3, None, 0.0)],
                                   "doc_id long, label int, score double")
    found = {r.doc_id: r.score for r in quality.scored(docs, quality.classifier(docs, labels)).collect()}
    assert len(found) == 600
    right = [(found[k] >= 0.7) == (k % 3 > 0) for k in range(400, 600)]
    assert sum(right) >= 195


def test_odd_texts_get_a_quality_score(spark):
    draw = random.Random(4)
    docs = spark.createDataFrame([(k, prose(draw) if k % 2 else junk(draw)) for k in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, label int")
    model = quality.classifier(docs, labels)
    odd = spark.createDataFrame([(None, "river"), (1, None), (2, ""), (3, " \n"), (4, "é" * 2_500_000), (4, "é" * 2_500_000)], "doc_id long, text string")
    scores = quality.scored(odd, model).collect()
    assert len(scores) == 6 and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if r.doc_id in (1, 2, 3)}) == 1
    assert quality.classifier(docs, labels.limit(0)) is None
    assert {r.score for r in quality.scored(odd, None).collect()} == {0.5}
    assert quality.scored(odd.limit(0), model).count() == 0


def test_repetition_has_a_feature_of_its_own():
    pairs = [next(quality.features(f"{w} {w}"))[-1] for w in ("one", "two")]
    assert pairs[0] == pairs[1] != next(quality.features("one two"))[-1]


def expected_divergence(rows: list[tuple], least: int, top: int) -> dict:
    holders, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        holders[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    apart, out = lambda p, q: (p - q) ** 2 // (p + q), {}
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= least]

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}
        own = {s: shares(c) for (of, s), c in counts.items() if of == lang}
        whole = shares(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, p in own.items():
            pair = [(sum(apart(p[t], q[t]) for t in kept), other) for other, q in own.items() if other != source]
            term = [(apart(p[t], whole[t]), t) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pair, len(pair)), ("term", term, top)):
                for rank, (value, item) in enumerate(sorted(items, key=lambda i: (-i[0], i[1].encode()))[:most], 1):
                    out[lang, source, part, item] = value, rank
    return out


def test_source_divergence_equals_exact_arithmetic(spark):
    draw = random.Random(5)
    rows = [(" ".join(draw.choices(WORDS + ["Éa", "éa", "X9y", "\U0001f600"], range(1, 15), k=12)), draw.choice(["en", None]), f"s{draw.randrange(5)}") for _ in range(120)]
    rows += [(None, "en", "silent"), ("", "en", None), ("river", "lone", "s1"), ("12 !?", "lone", "s2")] + rows[:3]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "text string, lang string, source string, words string")
    got = {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in source_divergence.source_divergence(docs, 10, 4).collect()}
    assert got == expected_divergence(rows, 10, 4)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def cheapest(messages: list[tuple[str, str]]) -> tuple[int, str]:
    """Tries all edits: each message kept, re-roled or deleted, with up to two insertions before each and at the end."""
    last = lambda text: text.strip(" \t\n\v\f\r")[-1:]
    best, seen = (99, ""), set()
    must = []
    for role, text in messages:
        must.append(not last(text) or (role, text) in seen)
        seen.add((role, text))
    slots = [[g + e for g in ("", "I", "II") for e in "DKR"] for _ in messages] + [["", "I", "II"]]
    for edits in product(*slots):
        cost, initials, rows = 0, [""], zip(messages, must)
        for edit in "".join(edits):
            (role, text), gone = (("", ""), False) if edit == "I" else next(rows)
            if edit == "D":
                cost += 3
                continue
            cost += (99 if gone else 0) + (2 if edit in "IR" else 0) + (1 if edit != "I" and last(text) not in (".", "!", "?") else 0)
            initials.append(role[:1] if edit == "K" else "a" if initials[-1] == "u" else "u")
        if re.fullmatch("(s?(ua)+)?", "".join(initials)):
            best = min(best, (cost, "".join(edits)))
    return best


@pytest.mark.parametrize("seed", range(4))
def test_repairs_are_the_cheapest_of_all_edits(spark, seed):
    draw = random.Random(seed)
    chats = {c: [(draw.choice(["user", "assistant", "system", "tool", "user"]), draw.choice(["Hi.", "Well", "", "So?", f"{k}!"])) for k in range(draw.randrange(1, 5))]
             for c in range(40)}
    rows = [(c, k, role, text, "x") for c, chat in chats.items() for k, (role, text) in enumerate(chat)]
    messages = spark.createDataFrame(draw.sample(rows, len(rows)), "conv_id long, turn long, role string, text string, plan string")
    found = {r.conv_id: r for r in conversation_repair.conversation_repairs(messages).collect()}
    for c, chat in chats.items():
        assert (found[c].cost, found[c].audit) == cheapest(chat), chat
        lines = "\n".join(f"{role}:{text}" for role, text in conversation_repair.repaired(chat, found[c].audit))
        assert found[c].repaired_sha256 == sha256(lines.encode()).hexdigest()


def test_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Yes."), (1, None, None, None), (2, None, "user", "A."), (2, 5, "assistant", "B."), (2, 9, "user", "A."),
            (3, 1, "user", "Same."), (3, 1, "user", "Same.")]
    rows += [(4, k, "user" if k % 2 else "assistant", f"{k}.") for k in range(1, 3001)]
    found = {r.conv_id: r for r in conversation_repair.conversation_repairs(spark.createDataFrame(rows, schema)).collect()}
    assert (found[None].cost, found[None].audit, found[None].gaps) == (0, "KK", 0)
    assert (found[1].blank, found[1].cost, found[1].audit) == (1, 3, "D")
    assert (found[2].duplicate, found[2].illegal, found[2].gaps, found[2].audit) == (1, 0, 3, "KKD")
    assert (found[3].duplicate, found[3].illegal, found[3].cost, found[3].audit) == (1, 1, 5, "KDI")
    assert (found[4].cost, found[4].audit) == (0, "K" * 3000)
    assert conversation_repair.conversation_repairs(spark.createDataFrame([], schema)).count() == 0
