"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library.

The library spends most of its time on normalising text. Where a vocabulary drops white
space, the ids of a text are those of its words in a row, so each worker keeps the ids of
the words it has met and asks the library only for new ones.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from sys import getsizeof

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
#: Characters whose lower case is one character and that no normal form changes, without the
#: separators U+001C to U+001F, which Python takes for white space and the library does not.
_PLAIN = re.compile("[^\x00-\x1b\x20-į]")
_SEPARATORS = re.compile("[\x1c-\x1f]")
_CLOSING = ".,;:!?|)*#$%&"
#: What the words that a Python worker remembers may take, for each of two generations, and a dictionary's own share of a word.
CACHE_BYTES = 40_000_000
_ENTRY_BYTES = 100


def default_tokenizer() -> str:
    """The word vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class WordCache(dict):
    """Word -> what ``make`` returns for it, kept in two generations of at most ``limit`` bytes each.

    A full generation becomes the older one; words that are met again come back from there.
    """

    def __init__(self, limit: int = CACHE_BYTES):
        super().__init__()
        self.limit, self.held, self.older = limit, 0, {}

    def make(self, word: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, word: str) -> bytes:
        value = self.older.get(word)
        return self.remember(word, self.make(word) if value is None else value)

    def remember(self, word: str, value: bytes) -> bytes:
        size = getsizeof(word) + getsizeof(value) + _ENTRY_BYTES
        if size > self.limit // 100:
            return value
        if self.held + size > self.limit:
            self.older, self.held = dict(self), 0
            self.clear()
        self.held += size
        self[word] = value
        return value


class WordIds(WordCache):
    """Word -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer, limit: int = CACHE_BYTES):
        super().__init__(limit)
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        split = tokenizer.pre_tokenizer
        #: Lower-case letters behind ASCII as the model spells them, such as two characters for the two bytes of one.
        self.spelt = {
            ord(c): "".join(piece for piece, _ in split.pre_tokenize_str(c))
            for c in map(chr, range(0x80, 0x130))
            if split is not None and c.isalpha() and c.islower()
        }

    def library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def make(self, word: str) -> bytes:
        stem = word.rstrip(_CLOSING)
        if not (stem.isalpha() and stem.islower() and (stem.isascii() or not _PLAIN.search(stem))):
            return self.library(word)
        if stem == word:
            spelt = word if word.isascii() else word.translate(self.spelt)
            return array("I", [t.id for t in self.tokenize(spelt)]).tobytes()
        return self[stem] + self[word[len(stem) :]]  # letters and the marks behind them are separate pieces


@lru_cache(maxsize=4)
def _words(path: str) -> tuple[WordIds, bool]:
    words = WordIds(Tokenizer.from_file(path))
    parts = ["Two", "words,", "it's", "one"]
    return words, words.library(" ".join(parts)) == b"".join(map(words.library, parts))


def encode(text: str | None, path: str) -> bytes:
    """The ids of a text (null: none), as little-endian unsigned 32-bit integers."""
    if not text:
        return b""
    words, separable = _words(path)
    if not separable or _SEPARATORS.search(text) or "<|" in text:
        return words.library(text)
    if text.isascii() or not _PLAIN.search(text):
        text = text.lower()
    return b"".join(map(words.__getitem__, text.split()))


def token_ids(text: Column, path: str) -> Column:
    """Column with the ids of ``text`` as binary, four bytes each; a null text has none."""

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(t, path) for t in texts], dtype=object)

    return ids(text)
