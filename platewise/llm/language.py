"""Language identification by compression.

A text compresses best behind words of its own language. For each language the most frequent
words of all labelled documents become a zstandard raw-content dictionary; a document is encoded
with every dictionary, and the smallest result names its language. A text in a language
without a dictionary compresses about equally badly with all of them, so documents whose best
two results are too close for their size are marked as rejected. How close is learnt from
labelled documents that the dictionaries have not seen.

The document is encoded in blocks, so that a long text cannot use its own beginning in
place of the dictionary, and only its letters count, in lower case.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LEVEL = 5
BLOCK_BYTES = 2048
#: Different words that a task counts before it hands their counts on.
COUNTED_WORDS = 100_000
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_WORDS = re.compile(r"(?: ?[^ ]{1,16}){1,2}")


def letters_of(text: str | None) -> bytes:
    """The words of a text in lower case, single-spaced; nothing if it has no letter."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    # signs such as fractions count as word characters, too
    return f" {words} ".encode() if any(map(str.isalpha, words)) else b""


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, word, n) of some texts at a time: words in pairs, with the spaces before them; very long ones are cut into pieces.

    Counts are handed on as soon as there are ``COUNTED_WORDS``, so a task's memory does not grow with its texts.
    """

    def table() -> pd.DataFrame:
        return pd.DataFrame([(lang, *item) for lang, found in counts.items() for item in found.items()], columns=["lang", "word", "n"])

    counts: dict[str, Counter] = defaultdict(Counter)
    held = 0
    for docs in batches:
        for lang, text in zip(docs["lang"], docs["text"]):
            found = counts[lang]
            held -= len(found)
            found.update(_WORDS.findall(letters_of(text).decode()))
            held += len(found)
            if held >= COUNTED_WORDS:
                yield table()
                counts.clear()
                held = 0
    yield table()


def _most_frequent(size: int):
    """Of the counted words of each language in a task, the most frequent ones that fit into ``size`` bytes."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, least = pd.DataFrame({"lang": [], "word": [], "n": []}), {}
        for rows in batches:
            rows = rows[rows["n"] >= rows["lang"].map(least).fillna(0)]
            if len(rows):
                held = pd.concat([held, rows]) if len(held) else rows
                held = held.sort_values(["lang", "n", "word"], ascending=[True, False, True])
                own = held["word"].str.encode("utf-8").str.len()
                # the first one too many stays, so that none behind it takes its place
                fits = own.groupby(held["lang"].to_numpy()).cumsum() - own <= size
                least |= held[~fits].groupby("lang")["n"].max().to_dict()
                held = held[fits]
        yield held

    return keep


def learn_dictionaries(docs: DataFrame, dictionary_bytes: int = 65_536) -> dict[str, bytes]:
    """A dictionary of at most ``dictionary_bytes`` for each value of ``lang``.

    The words of all documents are counted in pairs; rows with a null text or label teach nothing.
    A dictionary holds the most frequent pairs of its language that fit, the commonest last, where
    references to them are shortest. Only these reach the driver.
    """
    labelled = docs.where("text is not null and lang is not null").select("lang", "text")
    counts = labelled.mapInPandas(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    some = counts.mapInPandas(_most_frequent(dictionary_bytes), "lang string, word string, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, 0)
    most = some.withColumn("size", F.sum(F.octet_length("word")).over(order)).where(F.col("size") <= dictionary_bytes)
    out: dict[str, list[str]] = defaultdict(list)
    for row in sorted(most.collect(), key=lambda r: -r["size"]):
        out[row["lang"]].append(row["word"])
    found = {lang: "".join(words).encode() for lang, words in out.items()}
    return {lang: held for lang, held in found.items() if len(held) >= 8}


def _compressors(dictionaries: dict[str, bytes]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, content in dictionaries.items():
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        params = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=BLOCK_BYTES, dict_size=len(content), write_content_size=0, write_dict_id=0
        )
        held.precompute_compress(compression_params=params)
        out.append((lang, zstandard.ZstdCompressor(dict_data=held, compression_params=params)))
    return out


def learn(docs: DataFrame, keep: float = 0.99) -> tuple[dict[str, bytes], float]:
    """Dictionaries from four fifths of ``docs``, and the least lead for ``identify`` from all others.

    About a share of ``keep`` of the texts in learnt languages reach that lead.
    """
    apart = F.pmod(F.xxhash64(F.lit("lead"), "doc_id", "text"), F.lit(5)) == 0
    dictionaries = learn_dictionaries(docs.where(~apart))
    labelled = docs.where(apart & F.col("text").isNotNull() & F.col("lang").isin(list(dictionaries)))
    right = labelled.select("lang", identify(F.col("text"), dictionaries).alias("found")).where("found.lang = lang")
    rows, lead = right.agg(F.count(F.lit(1)), F.percentile_approx("found.lead", 1 - keep, 100_000)).first()
    # the least lead of a few documents is no measure of the rare ones, so it counts for less
    return dictionaries, (lead or 0.0) * min(1.0, rows * (1 - keep))


def identify(text: Column, dictionaries: dict[str, bytes], min_lead: float = 0.0) -> Column:
    """Struct (lang, score, lead, rejected) for each text.

    ``lang`` is the best language, or ``und`` for a text that is null or has no letter.
    ``score`` runs from 0 to 1 and grows with the lead over the other languages. ``lead`` is
    the difference of the best two results as a share of the best, whatever the length. A text
    is ``rejected`` if it is ``und``, if its best two results are equal, or if its lead is below
    ``min_lead``. Without dictionaries every text is ``und``.
    """

    @F.pandas_udf("lang string, score double, lead double, rejected boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = _compressors(dictionaries)
        for texts in batches:
            rows = []
            for text in texts:
                data = letters_of(text)
                if not data or not coders:
                    rows.append((UNKNOWN, 0.0, 0.0, True))
                    continue
                blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
                sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in coders)
                best = sizes[0][0]
                lead = (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0
                score = 1 / sum(math.exp(max(-60.0, (best - size) / 4)) for size, _ in sizes)
                rows.append((sizes[0][1], score, lead, lead == 0 or lead < min_lead))
            yield pd.DataFrame(rows, columns=["lang", "score", "lead", "rejected"])

    return judge(text)
