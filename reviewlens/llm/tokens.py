"""Token ids of whole texts for a byte-level BPE vocabulary whose tokens know the ends of words.

Such a vocabulary lower-cases a text and cuts it into runs of letters, single
digits, runs of other characters and English endings such as 's. For Latin-1
characters that is done here for many texts at once, and tiktoken, which reads
the same vocabulary as ranks, encodes the pieces. Words with any other character
go through the tokenizer itself, which knows all of Unicode but is far slower.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

END = 0  # stands for the end of a piece in tiktoken's ranks
OTHER_WORD, NEXT_TEXT = "\x01", "\x02"  # places of a word for the tokenizer itself, and of the end of a text
BATCH = 1 << 20  # characters that are encoded at a time

SPACE, LETTER, DIGIT, SIGN, MARK = range(5)
APOSTROPHE = ord("'")
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
ODD = re.compile(rf"[^ \t\n\r{LATIN}0-9!-/:-@\[-`{{-~¡-©«-±´¶-¸»¿×÷]|<\|")  # what is left to the tokenizer itself


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The kind and the lower case of every Latin-1 character."""
    characters = [chr(c) for c in range(256)]
    kinds = [SPACE if c in " \t\n\r" else LETTER if c.isalpha() else DIGIT if c.isdigit() else SIGN for c in characters]
    kinds[ord(OTHER_WORD)] = kinds[ord(NEXT_TEXT)] = MARK
    return np.array(kinds, np.uint8), np.array([ord(c.lower()) for c in characters], np.uint8)


KINDS, LOWER = _tables()


def pieces(text: str) -> str:
    """The pieces of a Latin-1 text, each followed by END."""
    raw = np.frombuffer(text.encode("latin-1") + b"   ", np.uint8)
    kinds, letters = KINDS[raw], LOWER[raw]
    ends = (kinds[:-1] != kinds[1:]) | (kinds[:-1] == DIGIT)
    # 's 't 'm 'd 're 've 'll are pieces where a piece can begin; the letters after them form the next one.
    at = np.flatnonzero(raw[:-3] == APOSTROPHE)
    at = at[(at == 0) | (kinds[at - 1] != SIGN)]
    one, two = letters[at + 1], letters[at + 2]
    short = np.isin(one, list(b"stmd"))
    long = ((two == ord("e")) & np.isin(one, list(b"rv"))) | ((one == ord("l")) & (two == ord("l")))
    ends[at[short | long]] = False
    ends[at[short] + 1] = True
    ends[at[long] + 2] = True
    ends &= (kinds[:-1] != SPACE) & (kinds[:-1] != MARK)
    kept = kinds[:-1] != SPACE
    places = np.cumsum(kept.astype(np.int64) + ends)
    out = np.zeros(places[-1], np.uint8)
    out[(places - ends - 1)[kept]] = letters[:-1][kept]
    return out.tobytes().decode("latin-1")


def _bytes_by_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as U+0100 and up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class WordTokenizer:
    def __init__(self, path: str):
        self.path, self.tokenizer = path, None
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        model = vocabulary["model"]
        suffix, of = model["end_of_word_suffix"], _bytes_by_character()
        ranks = {}
        for token, rank in model["vocab"].items():
            if all(c in of for c in token.removesuffix(suffix)) and not token.startswith("<|"):
                ranks[bytes(of[c] for c in token.removesuffix(suffix)) + bytes([END]) * token.endswith(suffix)] = rank
        self.size = 1 + max([*model["vocab"].values(), *(t["id"] for t in vocabulary["added_tokens"])])
        self.kind = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        single, self.other_word, self.next_text = ranks.keys() & {b"\x01", b"\x02"}, self.size, self.size + 1
        self.fast = tiktoken.Encoding("words", pat_str=rf"[\x01\x02]|[^\x00\x01\x02]+\x00", special_tokens={},
                                      mergeable_ranks={t: r for t, r in ranks.items() if t not in single} | {b"\x01": self.other_word, b"\x02": self.next_text})

    def _encoded_words(self, words: list[str]) -> list[np.ndarray]:
        if self.tokenizer is None:  # many workers never need it
            self.tokenizer = Tokenizer.from_file(self.path)
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encoded(self, texts: list[str]) -> list[bytes]:
        odd: list[str] = []
        for k, text in enumerate(texts):
            if ODD.search(text):
                # Only white space that the vocabulary's own rules drop separates words here.
                words = re.split("[ \t\n\r]+", text)
                odd += (found := [w for w in words if ODD.search(w)])
                texts[k] = " ".join(OTHER_WORD if ODD.search(w) else w for w in words) if found else text
        ids = self.fast.encode_to_numpy(pieces("".join(t + NEXT_TEXT for t in texts)))
        if odd:
            parts = np.split(ids, np.flatnonzero(ids == self.other_word))
            ids = np.concatenate([parts[0], *(x for word, part in zip(self._encoded_words(odd), parts[1:]) for x in (word, part[1:]))])
        ends = np.flatnonzero(ids == self.next_text).tolist()
        raw, width = ids.astype(self.kind).tobytes(), self.kind.itemsize
        return [raw[width * a : width * b] for a, b in zip([0, *(e + 1 for e in ends)], ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text the bytes of its ids, numbers of type `kind`."""
        out, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size > BATCH or end == len(texts):
                out += self._encoded(texts[start:end])
                start, size = end, 0
        return out


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this file; a Python worker keeps it from task to task."""
    return WordTokenizer(path)
