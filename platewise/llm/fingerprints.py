"""I-Match fingerprints: hashes of the telling words of a document.

Very common words say little about a document and very rare ones change with every typing
error, so only words within a band of document frequency count. The sorted distinct words
are hashed once for each of several random subsets of the lexicon. A small edit spoils the
hashes of those subsets that hold a changed word and leaves the others equal, so the share
of equal hashes tells how alike two documents are.

Subsets come in four densities, because a subset should hold about one word of a document,
whether that has ten words or ten thousand.
"""

from __future__ import annotations

from functools import reduce
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.support import bound
from platewise.operators.keys import assign_surrogate_keys
from platewise.session import materialize

#: Words share 2**LEXICON_BITS places of the lexicon, so it has the same size for any table.
LEXICON_BITS = 20
#: A word counts if between these shares of all documents hold it.
RAREST, MOST_COMMON = 1e-4, 0.05
#: With fewer words in the band, all words of a text count.
FEWEST_WORDS = 3
SEEDS = 12
#: A subset holds one in 8, 64, 512 or 4096 words: those with zeros in 3, 6, 9 or 12 random bits of their hash.
DENSITIES = 4
_LEXICON_SUBSETS = [Random(seed).sample(range(64), 3 * DENSITIES) for seed in range(SEEDS)]
#: Subsets that must hold a word before their density is used for comparison.
FEWEST_SUBSETS = 4


def words_of(text: Column) -> Column:
    """Hashes of the distinct words (runs of letters and digits, lower-cased) of a text."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _place(word: Column) -> Column:
    return word.bitwiseAND(F.lit((1 << LEXICON_BITS) - 1))


def lexicon(docs: DataFrame, text_col: str = "text") -> Column:
    """Constant array of bigints with 2**20 bits, set where the document frequency is in the band.

    Frequencies are counted over all documents. Words that share a place share its frequency.
    Only the finished bits reach the driver, at most 16384 numbers for a table of any size.
    """
    places = docs.select(F.explode(words_of(F.col(text_col))).alias("word")).groupBy(_place(F.col("word")).alias("place")).count()
    total = docs.count()
    band = places.where(F.col("count").between(total * RAREST, max(total * MOST_COMMON, 5)))
    bits = F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")
    held = dict(band.groupBy(F.shiftright("place", 6).alias("at")).agg(bits).collect())
    # one text is much cheaper to hand over than an array of literals; the optimizer folds it into a constant
    return F.split(F.lit(",".join(str(held.get(i, 0)) for i in range(1 << (LEXICON_BITS - 6)))), ",").cast("array<bigint>")


def fingerprint(text: Column, held: Column) -> Column:
    """Array of SEEDS x DENSITIES hashes of 16 bits; 0 stands for a subset without a word of the text.

    ``held`` is the lexicon.
    """

    def in_band(lexicon_: Column, word: Column) -> Column:
        at = _place(word)
        bits = F.element_at(lexicon_, (F.shiftright(at, 6) + 1).cast("int"))
        return F.getbit(bits, at.bitwiseAND(F.lit(63)).cast("int")) == 1

    def telling(words: Column, banded: Column) -> Column:
        return F.sort_array(F.when(F.size(banded) >= FEWEST_WORDS, banded).otherwise(words))

    def digest(subset: Column) -> Column:
        some = F.greatest(F.lit(1), F.xxhash64(subset).bitwiseAND(F.lit(0xFFFF)))
        return F.when(F.size(subset) == 0, 0).otherwise(some).cast("int")

    def nested(words: Column, bits: list[int]) -> Column:
        """Hashes of ever sparser subsets: each asks for the values of three more bits of a word's hash."""
        mask = _signed(sum(1 << b for b in bits[:3]))
        some = F.filter(words, lambda w: w.bitwiseAND(F.lit(mask)) == 0)
        rest = bits[3:]
        return bound(some, lambda s: F.concat(F.array(digest(s)), nested(s, rest)) if rest else F.array(digest(s)))

    def subsets(words: Column) -> Column:
        return F.concat(*(nested(words, bits) for bits in _LEXICON_SUBSETS))

    def of_words(lexicon_: Column, words: Column) -> Column:
        return bound(F.filter(words, lambda w: in_band(lexicon_, w)), lambda banded: bound(telling(words, banded), subsets))

    return bound(held, lambda lexicon_: bound(words_of(text), lambda words: of_words(lexicon_, words)))


def as_text(prints: Column) -> Column:
    return F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x), 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes, from 0 to 1, over the sparsest subsets of which enough hold a word.

    Equal fingerprints give 1, also those of texts without words.
    """
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))

    def at(level: int) -> tuple[Column, Column]:
        own = F.filter(pairs, lambda p, i: (i % DENSITIES == level) & ((p["a"] > 0) | (p["b"] > 0)))
        return F.size(own), F.size(F.filter(own, lambda p: p["a"] == p["b"]))

    levels = [at(k) for k in range(DENSITIES)]
    densest = F.when(levels[0][0] > 0, levels[0][1] / levels[0][0]).otherwise(0.0)
    chosen = reduce(lambda other, x: F.when(x[0] >= FEWEST_SUBSETS, x[1] / x[0]).otherwise(other), levels[1:], densest)
    return F.when(a == b, 1.0).otherwise(chosen)


def neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tie, next_id, next_tie): for each distinct row, the one that follows in descending order of id.

    The smallest id is followed by the largest. ``tie`` is a hash of the text and orders rows
    that share an id; a null id is the smallest.
    """
    keys = docs.select(_key(F.col(id_col)).alias("id"), F.xxhash64(text_col).alias("tie")).distinct()
    ranked = materialize(assign_surrogate_keys(keys, ["id", "tie"], "rank"))
    count = ranked.count()
    after = ranked.select(F.col("id").alias("next_id"), F.col("tie").alias("next_tie"), F.col("rank").alias("next_rank"))
    follows = F.when(F.col("rank") == 1, count).otherwise(F.col("rank") - 1)
    return ranked.join(after, follows == F.col("next_rank")).select("id", "tie", "next_id", "next_tie")


def _key(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(-(2**63)))


def edited_halves(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``edited`` (second half replaced by the start of the next document) and the keys of both.

    Columns: id, tie, next_id, next_tie, doc_id, text, edited. Of the next document only the part
    that is copied is moved.
    """
    keys = (_key(F.col(id_col)).alias("id"), F.xxhash64(text_col).alias("tie"))
    texts = docs.select(*keys, F.coalesce(text_col, F.lit("")).alias("text"))
    order = materialize(neighbours(docs, id_col, text_col))
    half = F.floor(F.length("text") / 2).cast("int")
    halves = texts.select("id", "tie", half.alias("half")).distinct()
    wanted = materialize(halves.join(order, ["id", "tie"]))
    # both joins read the texts by the same keys and columns, so they are moved once
    source = texts.select(F.col("id").alias("next_id"), F.col("tie").alias("next_tie"), F.col("text").alias("source"))
    starts = (
        wanted.join(source, ["next_id", "next_tie"])
        .select("id", "tie", "next_id", "next_tie", F.left("source", "half").alias("start"))
        .groupBy("id", "tie", "next_id", "next_tie")
        .agg(F.max("start").alias("start"))
    )
    edited = F.concat(F.left("text", F.length("text") - half), "start")
    return texts.join(starts, ["id", "tie"]).select(
        "id", "tie", "next_id", "next_tie", F.nullif("id", F.lit(-(2**63))).alias("doc_id"), "text", edited.alias("edited")
    )
