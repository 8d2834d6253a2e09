"""Toxicity scores: abusive terms, also misspelled ones, weighed by whether they are quoted.

Terms are words and word beginnings that labelled toxic texts have and others
lack. A trie of them is intersected with Levenshtein automata for one edit and
made deterministic, so that one table steps through all words of a text at
once. How much a match says is learned too, apart for exact and misspelled
terms and for terms inside and outside quotation marks.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import labelled_sample, read_table, stored

TRAINING_ROWS = 4000  # about so many labelled texts of each label are learned from
LEAST_TEXTS, LEAST_PRECISION = 8, 0.98  # toxic texts that must have a term, and their share of the texts that have it
LEAST_CONTEXTS = 8  # different pairs of words that must surround a term, so that copies of one text teach nothing
SHORTEST_STEM, LONGEST_STEM, SHORTEST_MISSPELLED = 4, 20, 5  # letters; whole words have any length
END = "$"  # after a whole word; without it a term is the beginning of words
WINDOW = 80  # characters on either side in which quotation marks count
WORD = re.compile(r"\w+")
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
PRIOR = {(0, 0): (3.0, 0.5), (1, 0): (2.0, 1.0), (0, 1): (1.0, 1.5), (1, 1): (0.5, 1.5)}  # (misspelled, quoted): toxic and clean texts assumed

TERM_PRIOR = 30.0  # texts that the general rate counts for against those of one term


def beginnings(word: str) -> list[str]:
    return [word[:k] for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1)] + [word + END]


def chosen_terms(toxic: dict[str, int]) -> list[str]:
    """Words and beginnings for the lexicon, from how many toxic texts have each telling one.

    A beginning that one continuation accounts for gives way to that continuation; one
    that extends another chosen beginning is left out.
    """
    largest: dict[str, int] = defaultdict(int)
    for term, texts in toxic.items():
        largest[term[:-1]] = max(largest[term[:-1]], texts)
    telling = [t for t, n in toxic.items() if t.endswith(END) or n > 1.25 * largest[t]]
    kept: set[str] = set()
    for term in sorted(telling, key=lambda t: (len(t), t)):
        if not any(term[:k] in kept for k in range(SHORTEST_STEM, min(len(term), LONGEST_STEM + 1))):
            kept.add(term)
    return sorted(kept)


class Matcher:
    """A deterministic automaton for terms with up to one edit.

    Its states are sets of (trie node, edits so far). Beginnings and short
    words must match exactly.
    """

    def __init__(self, terms: list[str]):
        self.letters = sorted(set("".join(terms)) - {END})
        self.symbols = np.zeros(0x110000, np.int32)
        self.symbols[[c for c in range(0x10000) if chr(c).isalnum()]] = len(self.letters) + 1  # any other letter or digit
        for k, letter in enumerate(self.letters, 1):
            self.symbols[ord(letter)] = k
        self.children: dict[str, set[str]] = defaultdict(set)
        for term in terms:
            for k in range(len(term)):
                self.children[term[:k]].add(term[: k + 1])
        self.stems = {t for t in terms if not t.endswith(END)}
        self.lenient = {t[:k] for t in terms if t.endswith(END) and len(t) > SHORTEST_MISSPELLED for k in range(len(t) + 1)}
        start = self._closed({("", 0)})
        states, order = {frozenset(): 0, start: 1}, [frozenset(), start]
        rows, self.ends, self.terms = [], [], []  # ends: 0 none, 1 exact word, 2 misspelled word, 3 exact beginning; terms: which one
        for state in order:
            row = [0]
            for letter in [*self.letters, None]:
                after = self._closed({step for node, edits in state for step in self._steps(node, edits, letter)})
                if after not in states:
                    states[after] = len(order)
                    order.append(after)
                row.append(states[after])
            rows.append(row)
            stems = [node for node, edits in state if node in self.stems and not edits]
            words = sorted((edits, node + END) for node, edits in state if node + END in self.children.get(node, ()))
            self.ends.append(3 if stems else 1 + words[0][0] if words else 0)
            self.terms.append(stems[0] if stems else words[0][1] if words else "")
        self.table, self.ends = np.array(rows, np.int32), np.array(self.ends, np.int8)

    def _steps(self, node: str, edits: int, letter: str | None) -> Iterator[tuple[str, int]]:
        for child in self.children.get(node, ()):
            if child[-1] == letter:
                yield child, edits
            elif not edits and child in self.lenient and child[-1] != END:
                yield child, 1  # another letter instead
        if not edits and node in self.lenient:
            yield node, 1  # a letter too many

    def _closed(self, state: set[tuple[str, int]]) -> frozenset:
        missing = {(child, 1) for node, edits in state if not edits for child in self.children.get(node, ())
                   if child in self.lenient and child[-1] != END}  # a letter left out
        every = state | missing
        return frozenset((n, e) for n, e in every if (e == 0 or n in self.lenient) and not (e and (n, 0) in every))

    def matches(self, text: str) -> list[tuple[int, int, str]]:
        """(start, misspelled, term) of every word that is a term or begins with one."""
        symbols = np.append(self.symbols[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)], np.int32(0))
        at = starts = np.flatnonzero((symbols[:-1] != 0) & (np.concatenate([[0], symbols[:-2]]) == 0)) if len(symbols) > 1 else np.zeros(0, int)
        states, found = np.ones(len(at), np.int32), []
        while len(at):
            symbol = symbols[at]
            ended = np.where(symbol == 0, self.ends[states], 3 * (self.ends[states] == 3))
            found += [(int(s), int(e == 2), self.terms[k]) for s, e, k in zip(starts[ended > 0], ended[ended > 0], states[ended > 0])]
            states = self.table[states, symbol]
            alive = (states > 0) & (ended == 0)
            at, starts, states = at[alive] + 1, starts[alive], states[alive]
        return sorted(found)


def quoted(text: str, at: int) -> bool:
    """Whether quotation marks enclose this place on its line within the window."""
    before = text[max(0, at - WINDOW) : at].rpartition("\n")[2]
    after = text[at : at + WINDOW].partition("\n")[0]
    return any((before.count(a) % 2 == 1 if a == b else before.rfind(a) > before.rfind(b)) and b in after for a, b in zip(OPENING, CLOSING))


@dataclass
class Scorer:
    matcher: Matcher
    # Labelled texts by their evidence: (misspelled, quoted) of any term, the same with the term, and None for none.
    toxic: Counter = field(default_factory=Counter)
    clean: Counter = field(default_factory=Counter)

    def evidence(self, text: str | None) -> set[tuple[int, int, str]]:
        """The matches in a text: (misspelled, quoted, term)."""
        text = text or ""
        lower = text.lower()
        source = text if len(text) == len(lower) else lower
        return {(misspelled, int(quoted(source, start)), term) for start, misspelled, term in self.matcher.matches(lower)}

    def weight(self, misspelled: int, quoted: int, term: str) -> float:
        """How likely a text with this match is toxic: what the term's own texts say, added to what all such matches say."""
        kind, own = (misspelled, quoted), (misspelled, quoted, term)
        usual = (self.toxic[kind] + PRIOR[kind][0]) / (self.toxic[kind] + self.clean[kind] + sum(PRIOR[kind]))
        return (self.toxic[own] + TERM_PRIOR * usual) / (self.toxic[own] + self.clean[own] + TERM_PRIOR)

    def score(self, text: str | None) -> float:
        """The weight of the strongest match; without any, how often labelled texts without a match are toxic."""
        found = self.evidence(text)
        if not found:
            return (self.toxic[None] + 0.5) / (self.toxic[None] + self.clean[None] + 100.0)
        return max(self.weight(*match) for match in found)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts.update({(term, toxic) for word in set(WORD.findall(text.lower())) for term in beginnings(word)})
        yield pa.record_batch({"term": pa.array([t for t, _ in counts], pa.string()), "toxic": pa.array([x for _, x in counts], pa.int64()),
                               "texts": pa.array(list(counts.values()), pa.int64())})


def _list_contexts(shared):
    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(1).to_pylist():
                words = WORD.findall(text.lower())
                found |= {(term, f"{before} {after}") for before, word, after in zip(["", *words], words, [*words[1:], ""])
                          for term in beginnings(word) if term in shared.value}
            yield pa.record_batch({"term": pa.array([t for t, _ in found], pa.string()), "around": pa.array([a for _, a in found], pa.string())})
    return contexts


def _count_evidence(shared):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = []
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = shared.value.evidence(text)
                kinds += [(toxic, *match) for match in found] + [(toxic, *kind, None) for kind in {m[:2] for m in found} or [(-1, -1)]]
            yield pa.record_batch({"toxic": pa.array([k[0] for k in kinds], pa.int64()), "misspelled": pa.array([k[1] for k in kinds], pa.int64()),
                                   "quoted": pa.array([k[2] for k in kinds], pa.int64()), "term": pa.array([k[3] for k in kinds], pa.string())})
    return count


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Learned from docs (doc_id, text) with labels (doc_id, toxic), about TRAINING_ROWS texts of each label."""
    spark = docs.sparkSession
    sample = stored(labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")).where("toxic in (0, 1)"), TRAINING_ROWS)
                    .select(F.col("label").alias("toxic"), "text").where("text is not null"))
    counts = (sample.mapInArrow(_count_terms, "term string, toxic long, texts long").groupBy("term")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("texts")).otherwise(0)).alias("toxic"),
                   F.sum(F.when(F.col("toxic") == 0, F.col("texts")).otherwise(0)).alias("clean")).where(F.col("toxic") >= LEAST_TEXTS))
    rows = counts.where(F.col("clean") <= (1 - LEAST_PRECISION) * F.col("toxic")).collect()  # the sample's size bounds them
    contexts = sample.where("toxic = 1").mapInArrow(_list_contexts(spark.sparkContext.broadcast({r.term for r in rows})), "term string, around string")
    varied = {r.term for r in contexts.distinct().groupBy("term").count().where(F.col("count") >= LEAST_CONTEXTS).collect()}
    scorer = Scorer(Matcher(chosen_terms({r.term: r.toxic for r in rows if r.term in varied})))
    kinds = sample.mapInArrow(_count_evidence(spark.sparkContext.broadcast(scorer)), "toxic long, misspelled long, quoted long, term string")
    for toxic, misspelled, inside, term, texts in kinds.groupBy("toxic", "misspelled", "quoted", "term").count().collect():
        kind = None if misspelled < 0 else (misspelled, inside) if term is None else (misspelled, inside, term)
        (scorer.toxic if toxic else scorer.clean)[kind] = texts
    return scorer


def _score(shared):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array([shared.value.score(t) for t in batch.column(1).to_pylist()], pa.float64())})
    return score


def toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5) for each row of docs (doc_id, text); null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    scored = docs.select("doc_id", "text").mapInArrow(_score(shared), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out() -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return toxicity(docs, toxicity_scorer(docs, labels.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "score", "predicted")
