"""Language, personal data, secrets, toxicity and benchmark leaks on texts made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from reviewlens.llm import benchmark_leaks, language, personal_data, secret_scan, toxicity

ODD = [(None, "a@b.co"), (1, None), (2, ""), (3, "\n \t"), (4, "x" * 150_000), (4, "x" * 150_000), (5, "9" * 50_000 + "@" * 50_000)]
SCHEMA = "doc_id long, text string, spans string, score string"


def table(spark, rows):
    return spark.createDataFrame([(k, t, "a", "b") for k, t in rows], SCHEMA)


def syllables(draw: random.Random, parts: list[str], words: int) -> str:
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 3))) for _ in range(words))


def test_languages_are_told_apart_and_strangers_rejected(spark):
    draw = random.Random(1)
    kinds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "en", "ung", "ß"], "cc": ["que", "ai", "é", "tion"]}
    rows = [(k, syllables(draw, kinds[lang], 60), lang) for k, lang in enumerate(list(kinds) * 40)]
    models = language.language_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = [(k, syllables(draw, kinds[lang], 30)) for k, lang in enumerate(list(kinds) * 10)]
    found = language.identified(table(spark, fresh + [(100, "Привет мир как дела сегодня " * 5), (101, "12 !!"), (102, None)]), models).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: r.doc_id)[:30]] == list(kinds) * 10
    assert {r.doc_id for r in found if r.rejected} == {100, 101, 102}
    assert {r.lang_pred for r in found if r.doc_id > 100} == {"und"}
    assert language.language_models(spark.createDataFrame([], "doc_id long, text string, lang string")) is None


def test_languages_are_learned_from_whole_texts(spark):
    draw = random.Random(2)
    rows = [(k, "1 " * 11_000 + syllables(draw, ["ka", "lo", "mi"], 60), "aa") for k in range(12)]
    models = language.language_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert models is not None and models.identify("kalo mika lomi")[0] == "aa"


def test_character_probabilities_sum_to_one():
    import pandas as pd

    grams = pd.DataFrame([("x", g, n) for g, n in {"  ab": 3, " aba": 2, "abab": 1, "baba": 4, "abac": 1}.items()], columns=["lang", "gram", "count"])
    model = language.LanguageModels.of(grams)
    total = sum(2.718281828 ** -(model.cross_entropies(f"ab{c}")[1][0] * 3 - model.cross_entropies("ab")[1][0] * 2) for c in "abc")
    assert 0.7 < total <= 1.0001  # the rest is for characters never seen


def test_terms_of_any_script_and_length_are_learned():
    long_word = "".join(chr(c) for c in range(0x4E00, 0x4E00 + 300))  # more letters than a byte can number
    matcher = toxicity.Matcher([long_word + "$", "scum$"])
    assert matcher.matches(f"a {long_word} b") == [(2, 0, long_word + "$")]
    assert toxicity.beginnings("x" * 100_000)[-1] == "x" * 100_000 + "$" and len(toxicity.beginnings("x" * 100_000)) < 20


PII = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


@pytest.mark.parametrize("alphabet", ["a@b.-_+1 ", "a@b.", "12.0 -", "+1 (2)3-.456789"])
def test_fixed_formats_match_their_plain_patterns(alphabet):
    draw = random.Random(alphabet)
    digits = lambda text: re.sub("[^0-9]", "", text)
    keep = [lambda t: True, lambda t: all(int(p) < 256 for p in t.split(".")), lambda t: 13 <= len(digits(t)) <= 19 and personal_data.passes_luhn(digits(t)),
            lambda t: 9 <= len(digits(t)) <= 15]
    for _ in range(3000):
        text = "".join(draw.choice(alphabet) for _ in range(50))
        assert personal_data.formatted(text) == [(k, *m.span()) for k, p in enumerate(PII) for m in re.finditer(p, text) if keep[k](m[0])]


def test_contexts_discover_identifiers_of_no_fixed_format(spark):
    rows = [(k, f"Some talk {k}. reach me at user{k}@mail.org anytime") for k in range(20)] + [(50, "Hello, reach me at user50(at)mail anytime")]
    found = {r.doc_id: r for r in personal_data.personal_data(table(spark, rows)).collect()}
    assert found[50].n_email == 0 and found[50].spans.startswith("email:19:")
    assert found[3].spans == f"email:{rows[3][1].index('user3')}:{rows[3][1].index(' anytime')}"
    assert personal_data.personal_data(table(spark, ODD)).count() == len(ODD)
    assert personal_data.personal_data(table(spark, [])).count() == 0


def test_random_strings_are_secrets_and_identifiers_are_not(spark):
    draw = random.Random(4)
    secret = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(40))
    name = lambda: "_".join(draw.choice(["customer", "order", "total", "value", "index", "table"]) for _ in range(5))
    rows = [(k, f"token = {secret()} then {name()}") for k in range(200)] + [(500, f"see {secret()} here"), (501, f"see {name()} here")]
    found = {r.doc_id: r for r in secret_scan.secrets(table(spark, rows)).collect()}
    assert found[500].spans == "random:4:44" and found[501].spans == ""
    assert found[0].n_assign == 1 and found[0].spans == "assign:0:48"
    assert secret_scan.secrets(table(spark, ODD)).count() == len(ODD)
    assert secret_scan.secrets(table(spark, [])).count() == 0


def test_misspelled_terms_match_and_others_do_not():
    matcher = toxicity.Matcher(["idiot$", "scum$", "lowei"])
    near = lambda word: {word[:k] + c + word[k + 1 :] for k in range(len(word)) for c in "xyz"} | {word[:k] + word[k + 1 :] for k in range(len(word))} \
        | {word[:k] + c + word[k:] for k in range(len(word) + 1) for c in "xyz"}
    assert all(matcher.matches(w) == [(0, 1, "idiot$")] for w in near("idiot") - {"idiot"})
    assert matcher.matches("an idiot, loweixy") == [(3, 0, "idiot$"), (10, 0, "lowei")]
    assert not any(matcher.matches(w) for w in ["scam", "scums", "idoti", "idxxt", "lowe", "xlowei", "", " "])


def test_toxicity_is_learned_from_labels(spark):
    draw = random.Random(5)
    text = lambda: syllables(draw, ["ka", "lo", "mi", "tu", "re", "sa"], 30)
    rows = [(k, text() + (f" you blockhead {text()}" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = toxicity.toxicity_scorer(labelled, labelled)
    tests = [(1, text() + " blockhead"), (2, text()), (3, "such a blockheed"), (4, None), (5, f'they wrote "{text()[:20]}" to us')]
    assert {r.doc_id: r.predicted for r in toxicity.toxicity(table(spark, tests), scorer).collect()} == {1: 1, 2: 0, 3: 1, 4: 0, 5: 0}
    assert toxicity.quoted('he said "you blockhead" to me', 13) and not toxicity.quoted('"Hi" you blockhead', 9)
    nothing = toxicity.toxicity_scorer(labelled.limit(0), labelled.limit(0))
    assert toxicity.toxicity(table(spark, ODD), nothing).where("predicted = 0").count() == len(ODD)


def distance(item, passage):
    row = [0] * (len(passage) + 1)
    for k, a in enumerate(item, 1):
        before, row[0] = row[0], k
        for j, b in enumerate(passage, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return min(row)


def test_bit_parallel_distance_matches_dynamic_programming():
    draw = random.Random(6)
    for _ in range(500):
        item, passage = [draw.randrange(4) for _ in range(draw.randint(1, 80))], [draw.randrange(4) for _ in range(draw.randint(0, 100))]
        assert benchmark_leaks.edit_distance(item, passage)[0] == distance(item, passage)


def test_leaks_within_the_error_budget_are_found(spark):
    draw = random.Random(7)
    text = lambda words: syllables(draw, ["ka", "lo", "mi", "tu", "re", "sa", "ne", "po"], words)
    item = text(40).split()
    edited = [w for k, w in enumerate(item) if k not in (3, 20)] + ["extra"]
    rows = [(1, text(50) + " " + " ".join(item).upper() + ". " + text(9)), (2, " ".join(edited)), (3, text(200)), (4, " ".join(item[:20])), *ODD]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "..."), (7, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in benchmark_leaks.benchmark_leaks(table(spark, rows), benchmark).collect()}
    assert found == {(1, 7): 0, (2, 7): 2}
    assert benchmark_leaks.benchmark_leaks(table(spark, rows), benchmark.where("false")).count() == 0


def test_benchmark_items_without_an_id_come_last(spark):
    item, other = "one two three four five six seven eight nine ten", "red green blue black white brown grey pink gold lime"
    benchmark = spark.createDataFrame([(None, item), (3, other)], "item_id long, text string")
    found = benchmark_leaks.benchmark_leaks(table(spark, [(1, f"{item} and {other}")]), benchmark).collect()
    assert [(r.item_id, r.distance) for r in found] == [(3, 0), (None, 0)]


def test_long_runs_of_zeros_and_signs_are_read():
    zeros = "0" * 10_000 + ".1.1.1"
    assert (1, 0, len(zeros)) in personal_data.formatted(zeros)
    assert personal_data.formatted("@" * 50_000 + "x" * 200 + "@a.bc") == [(0, 50_000, 50_205)]


@pytest.mark.parametrize("size", [60, 2000])
def test_random_strings_are_found_in_tables_of_any_size(spark, size):
    draw = random.Random(6)
    letters = secret_scan.TOKEN_CHARACTERS.decode()[:62]
    rows = [(k, " ".join("".join(draw.choice(["tion", "ment", "able", "river", "stone", "_"]) for _ in range(7)) for _ in range(5))) for k in range(size)]
    secret = ["".join(draw.choices(letters, k=40)) for _ in range(6)]  # made up for this test
    rows += [(-1 - k, f"see {value} below") for k, value in enumerate(secret)]
    found = {r.doc_id for r in secret_scan.secrets(table(spark, rows)).collect() if "random" in r.spans}
    assert found == {-1 - k for k in range(6)}
