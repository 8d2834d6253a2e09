"""Text classes, such as good and poor quality, from learned subword vectors.

A text's features are its words, its word pairs and its character n-grams of
three and four characters, each hashed to one of BUCKETS vectors. Their average
goes through a softmax layer. Vectors and layer are learned together by
stochastic gradient descent. In a pair, a word that repeats the one before it
counts as the repetition alone, so that one vector learns about all repetition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import labelled_sample, read_table
from reviewlens.llm.words import MULTIPLIER, WHITE_SPACE, byte_codes, shingles, word_hashes

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
TRAINING_ROWS = 3000  # about so many labelled texts of each class are learned from
SIZE, STEPS, RATE = 8, 15_000, 2.0  # of the vectors; texts learned from, each as often as the others; of the first step
WORDS = byte_codes(WHITE_SPACE)
REPEATED = np.uint64(0x5DEECE66D)
BLOCK = 1 << 20  # characters whose n-grams are hashed at a time


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes * MULTIPLIER >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of all features of a whole text, in parts of bounded size."""
    raw = (text or "").encode("utf-8", "replace")
    words = word_hashes(raw, WORDS)[0]
    if not len(words):
        return
    pairs = shingles(words, 2)
    pairs[words[1:] == words[:-1]] = REPEATED
    yield _bucket(np.concatenate([words, pairs]))
    for start in range(0, len(text), BLOCK):
        part = f" {text[start : start + BLOCK + 3]} "
        characters = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        blank = (characters == 32) | ((characters >= 9) & (characters <= 13))
        codes = np.where(blank, 32, characters).astype(np.uint64) + np.uint64(1)
        three = (codes[:-2] * MULTIPLIER + codes[1:-1]) * MULTIPLIER + codes[2:]
        four = three[:-1] * MULTIPLIER + codes[3:]
        yield _bucket(np.concatenate([three[~blank[1:-1]], four[~(blank[1:-2] | blank[2:-1])]]))


def feature_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and the share of its features in each."""
    counted = [np.unique(part, return_counts=True) for part in features(text)]
    if not counted:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    found, place = np.unique(np.concatenate([b for b, _ in counted]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([n for _, n in counted]))
    return found, (counts / counts.sum()).astype(np.float32)


@dataclass
class Classifier:
    weights: np.ndarray  # per class and bucket: the softmax layer times the bucket's vector
    bias: np.ndarray

    def probabilities(self, text: str | None) -> np.ndarray:
        """The probability of each class; a text without words gets what the classes' bias says."""
        total, count = np.zeros(len(self.bias)), 0
        for part in features(text):
            total += [row.take(part).sum(dtype=np.float64) for row in self.weights]
            count += len(part)
        logits = total / max(count, 1) + self.bias
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()


def trained(buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, classes: int = 2) -> Classifier:
    """Learned from texts given by their buckets and shares; the bias starts at the classes' frequencies."""
    draw = np.random.default_rng(7)
    vectors = draw.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    layer = draw.uniform(-1, 1, (SIZE, classes)).astype(np.float32)
    bias = np.log(np.bincount(labels, minlength=classes) + 1.0).astype(np.float32)
    bias -= bias.mean()
    order, passes, step = np.arange(len(labels)), -(-STEPS // len(labels)), 0
    for _ in range(passes):
        draw.shuffle(order)
        for row in order:
            ids, weight, rate = buckets[row], shares[row], np.float32(RATE * (1 - step / (passes * len(labels))))
            near = vectors[ids]
            average = weight @ near
            odds = np.exp((logits := average @ layer + bias) - logits.max())
            error = odds / odds.sum()
            error[labels[row]] -= 1
            vectors[ids] = near - np.outer(rate * weight, layer @ error)  # a text's buckets are distinct
            layer -= rate / SIZE * np.outer(average, error)
            bias -= rate / 100 * error
            step += 1
    return Classifier(np.ascontiguousarray((vectors @ layer).T), bias)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            buckets, shares = feature_counts(text)
            if len(buckets):
                yield pa.record_batch({"label": [label], "buckets": pa.array([buckets.tobytes()]), "shares": pa.array([shares.tobytes()])})


def classifier(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Classifier | None:
    """Learned from docs (doc_id, text) with labels (doc_id, label: a number from 0).

    About training_rows texts of each class take part, whole, chosen by a hash
    of doc_id before any text is read. Rows without a label, id or word teach
    nothing; None if nothing is left.
    """
    rows = labelled_sample(docs, labels, training_rows).mapInArrow(_count_features, "label long, buckets binary, shares binary").toArrow()
    if not rows.num_rows:
        return None
    order = sorted(zip(rows["label"].to_pylist(), rows["buckets"].to_pylist(), rows["shares"].to_pylist()))
    return trained([np.frombuffer(b, np.int32) for _, b, _ in order], [np.frombuffer(s, np.float32) for _, _, s in order],
                   np.array([label for label, _, _ in order]), max(2, order[-1][0] + 1))


def _score(shared, wanted: int):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [float(model.probabilities(t)[wanted]) if model else 0.5 for t in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(scores, pa.float64())})
    return score


def scored(docs: DataFrame, model: Classifier | None, wanted: int = 1) -> DataFrame:
    """doc_id and score, the probability of the wanted class, for each row of docs (doc_id, text).

    Null, empty and blank texts get the class's share in training; without a
    model every score is 0.5. Repeated rows are scored each; an empty table
    gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_score(shared, wanted), "doc_id long, score double")


def held_out() -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels; good from a score of 0.7."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = classifier(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
