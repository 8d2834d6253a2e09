"""Packing and web archives as exact round trips, and the pipeline on a few made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reviewlens.llm import exact_copies, near_copies, packing, web_archive
from reviewlens.llm.tokens import WordTokenizer

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabularies")


@needs_vocabulary
def test_kept_words_give_the_tokenizer_s_own_ids():
    tokenizer, draw = WordTokenizer(PATH), random.Random(1)
    texts = ["", " ", "don't you'll 'tis", "é é ﬁ Ǆ İ ẞ Σας ΟΔΟΣ", "<|endoftext|> x<|endoftext|>", "a\0b x\x1cy z\x85q", "日本 🙂", "a-b ... (x)?!"]
    texts += ["".join(draw.choice("abE é'\"-.,1\t\n\r ß ") for _ in range(40)) for _ in range(2000)]
    expected = [e.ids for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, tokenizer.kind).tolist() for ids in tokenizer.encode(texts)] == expected


@needs_vocabulary
def test_workers_hold_few_texts_at_a_time():
    rows = pa.record_batch({"doc_id": pa.array(range(1200), pa.int64()), "text": [f"text number {k}" for k in range(1200)]})
    for step in (exact_copies._digests, near_copies._signatures(3), packing._tokenize(PATH, packing.END_ID)):
        found = [batch["doc_id"].drop_null().to_pylist() for batch in step(iter([rows]))]
        assert max(map(len, found)) <= 500 and sum(found, []) == list(range(1200))


@needs_vocabulary
def test_packed_pieces_cover_every_document(spark):
    draw = random.Random(2)
    texts = {k: " ".join(draw.choice(["red", "green", "blue", "wagon", "tree"]) for _ in range(draw.randint(0, 400))) for k in range(60)} | {60: None, 61: "", 62: "long " * 9000}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, shard string")
    pieces = packing.packed(docs, PATH, window=256).collect()
    tokenizer = Tokenizer.from_file(PATH)
    for name, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4"), 0
        for piece in sorted((p for p in pieces if p.doc_id == name), key=lambda p: p.start):
            assert piece.start == at and piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length]) and piece.doc_tokens == len(ids)
            at += piece.length
        assert at == len(ids)
    ends = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert all(end <= 256 and end & (end - 1) == 0 for end in ends.values())
    assert packing.packed(docs.where("false"), PATH).count() == 0


@needs_vocabulary
def test_related_documents_meet_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 20)
    draw, rows = random.Random(4), []
    for pair in range(200):
        words = ["".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(3)) for _ in range(30)]
        rows += [(pair, " ".join(draw.sample(words, 28))), (1000 + pair, " ".join(draw.sample(words, 28)))]
    draw.shuffle(rows)
    sequences = {}
    for piece in packing.packed(spark.createDataFrame(rows, "doc_id long, text string"), PATH, window=512).collect():
        sequences.setdefault(piece.doc_id, set()).add(piece.sequence_id)
    assert sum(bool(sequences[pair] & sequences[1000 + pair]) for pair in range(200)) > 100


def test_neighbours_share_terms():
    docs = [np.array([1, 1, 2, 3]), np.array([9, 8, 7]), np.array([1, 2, 5]), np.array([6])]
    assert packing.Index(docs).neighbours(0, np.array([False, True, True, True])).tolist() == [2]


def test_windows_of_short_documents_are_filled_with_neighbours():
    docs = [np.array([1 + k % 2, 10 + k]) for k in range(200)]  # two topics in turn
    order = list(packing.reading_order(packing.Index(docs), docs, 1000))
    assert sorted(order) == list(range(200)) and {k % 2 for k in order[:100]} == {0}


def test_archived_pages_come_back(spark, scratch):
    long = "<p>" + "é" * 80
    pages = {5: long, 3: long, 9: long, 4: "short", 6: "short", 7: None, 8: "", 1: "x\r\n\r\ny" * 30_000}
    rows = [(k, f"http://example.org/{k}\n", html, "x") for k, html in pages.items()]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, frame string"), f"{scratch}/archive")
    found = {r.page_id: r for r in web_archive.read_archives(spark, f"{scratch}/archive").collect()}
    assert found.keys() == pages.keys()
    for name, html in pages.items():
        payload, revisits = (html or "").encode(), name in (5, 9)
        assert (found[name].payload_bytes, found[name].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (found[name].record_type, found[name].refers_to) == (("revisit", 3) if revisits else ("response", None))
        assert found[name].payload == (None if revisits else payload)


@needs_vocabulary
def test_pipeline_keeps_one_of_each_text(spark, scratch):
    draw = random.Random(3)
    text = lambda: " ".join("".join(draw.choice(["ka", "lo", "mi", "tu", "re"]) for _ in range(3)) for _ in range(80))
    item, once, base = text(), text(), text()
    texts = [once, once, base, base.replace(base.split()[5], "other", 1), "так " * 40, text() + " " + item, text(), None]
    docs = spark.createDataFrame([(k, t, None if k == 4 else "aa", "s", len(t or "")) for k, t in enumerate(texts)] + [(100 + k, text(), "aa", "s", 9) for k in range(40)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {k for k in kept if k < 100} == {1, 2, 6} and len(kept) == 43
