"""Language identification with interpolated Kneser-Ney character models.

One model per language, all over the same n-grams of letters, where every run
of other characters reads as one space. The n-grams of each order lie in one
array sorted by hash, with a row of log-probabilities, one per language. A text
gets the language with the lowest cross-entropy per character, unless even that
one is far above what the language's own texts show.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import read_table, small_batches, stored, without
from reviewlens.operators.joins import broadcast_if_small

ORDER = 4
TRAINING_ROWS = 1500  # about so many labelled texts per language are learned from, a quarter of them for calibration
UNDETERMINED = "und"
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, ORDER, np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def characters(text: str | None) -> np.ndarray:
    """Lower-cased letters as code points, every run of other characters as one space, padded in front."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))[letter | np.concatenate([[False], letter[:-1]])]
    return np.concatenate([np.full(ORDER - 1, 32, np.uint32), codes]) if letter.any() else codes[:0]


def gram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For each order from 1: the hash of the n-gram that ends at each character."""
    hashes = [codes * FACTORS[0]]
    for k in range(1, ORDER):
        hashes.append(hashes[-1][1:] + codes[:-k] * FACTORS[k])
    return hashes


@dataclass
class LanguageModels:
    languages: list[str]
    grams: list[np.ndarray]  # by order: sorted hashes
    scores: list[np.ndarray]  # by order: log-probability of the last character, for each gram and language
    contexts: list[np.ndarray]  # by order of the gram they begin: sorted hashes
    backoffs: list[np.ndarray]  # log-weight of the shorter grams after each context
    typical: np.ndarray | None = None  # usual cross-entropy of each language's own texts
    spread: np.ndarray | None = None  # limit of its excess, times the square root of the length
    sharpness: float = 1.0

    @classmethod
    def of(cls, counts: pd.DataFrame) -> LanguageModels:
        """From the columns lang, gram (ORDER characters) and count."""
        languages = sorted(counts.lang.unique())
        codes = np.frombuffer("".join(counts.gram).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, ORDER)
        types, where = np.unique(codes, axis=0, return_inverse=True)
        seen = np.zeros((len(types), len(languages)))
        np.add.at(seen, (where.ravel(), counts.lang.map({x: k for k, x in enumerate(languages)}).to_numpy()), counts["count"].to_numpy())
        levels = [(types, seen)]
        for _ in range(1, ORDER):  # a shorter gram counts the different characters before it
            types, where = np.unique(levels[0][0][:, 1:], axis=0, return_inverse=True)
            kinds = np.zeros((len(types), len(languages)))
            np.add.at(kinds, where.ravel(), levels[0][1] > 0)
            levels.insert(0, (types, kinds))
        model = cls(languages, [], [], [], [])
        shorter = np.full((1, len(languages)), 1 / (len(levels[0][0]) + 1))
        for order, (types, seen) in enumerate(levels, 1):
            once, twice = (seen == 1).sum(0), (seen == 2).sum(0)
            discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
            starts, context = np.unique(types[:, :-1], axis=0, return_inverse=True) if order > 1 else (types[:1, :0], np.zeros(len(types), int))
            total, kinds = np.zeros((2, len(starts), len(languages)))
            np.add.at(total, context.ravel(), seen)
            np.add.at(kinds, context.ravel(), seen > 0)
            backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
            below = np.zeros(len(types), int) if order == 1 else np.unique(types[:, 1:], axis=0, return_inverse=True)[1].ravel()
            chances = np.maximum(seen - discount, 0) / np.maximum(total, 1)[context.ravel()] + backoff[context.ravel()] * shorter[below]
            hashes = (types.astype(np.uint64) * FACTORS[:order][::-1]).sum(1, dtype=np.uint64)
            heads = (starts.astype(np.uint64) * FACTORS[: order - 1][::-1]).sum(1, dtype=np.uint64)
            for to, values, by in ((model.grams, hashes, hashes), (model.scores, np.log(chances), hashes),
                                   (model.contexts, heads, heads), (model.backoffs, np.log(backoff), heads)):
                to.append(values[np.argsort(by)].astype(np.uint64 if values.ndim == 1 else np.float32))
            shorter = chances
        return model

    def cross_entropies(self, text: str | None) -> tuple[int, np.ndarray]:
        """How many characters count, and the mean negative log-probability of each under each language."""
        codes = characters(text)
        total = np.zeros(len(self.languages))
        length = len(codes) - ORDER + 1
        if length <= 0:
            return 0, total
        hashes = [h[-length:] for h in gram_hashes(codes)]
        before = [h[-length - 1 : -1] for h in gram_hashes(codes)]  # the same grams, one character earlier
        left = np.arange(length)
        for order in range(ORDER, 0, -1):
            at = np.searchsorted(self.grams[order - 1], hashes[order - 1][left])
            at[at == len(self.grams[order - 1])] = 0
            found = self.grams[order - 1][at] == hashes[order - 1][left]
            total += self.scores[order - 1][at[found]].sum(0, dtype=np.float64)
            left = left[~found]
            if not len(left):
                break
            if order == 1:
                total += len(left) * (self.backoffs[0][0] - np.log(len(self.grams[0]) + 1))
            else:
                at = np.searchsorted(self.contexts[order - 1], before[order - 2][left])
                at[at == len(self.contexts[order - 1])] = 0
                found = self.contexts[order - 1][at] == before[order - 2][left]
                total += self.backoffs[order - 1][at[found]].sum(0, dtype=np.float64)
        return length, -total / length

    def calibrated(self, texts: pd.DataFrame) -> LanguageModels:
        """With limits and a sharpness from the columns lang and text of rows not learned from."""
        measured = [(self.languages.index(lang), *self.cross_entropies(text)) for lang, text in zip(texts.lang, texts.text)]
        measured = [m for m in measured if m[1]]
        everywhere = np.median([h[k] for k, _, h in measured]) if measured else 0.0
        self.typical, self.spread = np.full(len(self.languages), everywhere), np.full(len(self.languages), 50.0)
        for lang in {k for k, _, _ in measured}:
            own = np.array([(n, h[lang]) for k, n, h in measured if k == lang])
            self.typical[lang] = np.median(own[:, 1])
            # Twice the largest excess seen, and at least one unit a character over a hundred characters.
            self.spread[lang] = max(10.0, 2 * ((own[:, 1] - self.typical[lang]) * np.sqrt(own[:, 0])).max())
        if measured:
            losses = {s: -np.mean([np.log(max(self._chances(h, s)[k], 1e-9)) for k, _, h in measured]) for s in (1, 2, 4, 8, 16, 32)}
            self.sharpness = min(losses, key=losses.get)
        return self

    @staticmethod
    def _chances(entropies: np.ndarray, sharpness: float) -> np.ndarray:
        odds = np.exp(-sharpness * (entropies - entropies.min()))
        return odds / odds.sum()

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the text is unlike any known language."""
        length, entropies = self.cross_entropies(text)
        if not length:
            return UNDETERMINED, 0.0, True
        best = int(entropies.argmin())
        excess = max(0.0, entropies[best] - self.typical[best] - 1.0)
        return self.languages[best], float(self._chances(entropies, self.sharpness)[best]), bool(excess * np.sqrt(length) > self.spread[best])


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            codes = characters(text)
            if len(codes) >= ORDER:
                grams, counts = np.unique(np.lib.stride_tricks.sliding_window_view(codes, ORDER), axis=0, return_counts=True)
                joined = grams.tobytes().decode("utf-32-le", "surrogatepass")
                yield pa.record_batch({"lang": pa.array([lang] * len(grams)), "count": pa.array(counts, pa.int64()),
                                       "gram": pa.array([joined[k : k + ORDER] for k in range(0, len(joined), ORDER)])})


def language_models(labelled: DataFrame) -> LanguageModels | None:
    """Models of every language in labelled (doc_id, text, lang); None without a usable row.

    Learns from TRAINING_ROWS whole texts per language, chosen by a hash of the row.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    shares = labelled.groupBy("lang").agg((F.lit(float(TRAINING_ROWS)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = stored(labelled.join(broadcast_if_small(shares), "lang").where(draw < F.col("share")).select(
        "lang", "text", (F.pmod(F.hash("doc_id"), F.lit(4)) == 0).alias("calibrates")))
    counts = sample.where("not calibrates").select("lang", "text").mapInArrow(_count_grams, "lang string, count long, gram string")
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")).toPandas()
    if not len(counts):
        counts = sample.select("lang", "text").mapInArrow(_count_grams, "lang string, count long, gram string").toPandas()
    if not len(counts):
        return None
    model = LanguageModels.of(counts)
    rows = sample.where(F.col("calibrates") & F.col("lang").isin(model.languages)).select("lang", "text").toPandas()
    return model.calibrated(rows)


def _identify(shared):
    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            model = shared.value
            found = [model.identify(t) if model else (UNDETERMINED, 0.0, True) for t in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "lang_pred": pa.array([f[0] for f in found], pa.string()),
                                   "score": pa.array([f[1] for f in found], pa.float64()), "rejected": pa.array([f[2] for f in found], pa.bool_())})
    return identify


def identified(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """doc_id, lang_pred, score and rejected for each row of docs (doc_id, text).

    A null text or one without a letter is `und`, with score 0, and rejected;
    so is every text if there are no models.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return docs.select("doc_id", "text").mapInArrow(_identify(shared), "doc_id long, lang_pred string, score double, rejected boolean")


def held_out() -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = identified(docs, language_models(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """docs without those unlike every language that they are labelled with."""
    return without(docs, identified(docs, language_models(docs)).where("rejected"))
