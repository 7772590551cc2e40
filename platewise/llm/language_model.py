"""Scores of texts under an n-gram language model that is kept in memory-mapped files.

The model is a trie with a level for each length of context. A context is the hash of the
words before a token. A level lists its contexts in order as an Elias-Fano sequence, and
monotone pointers, coded the same way, lead to the words that followed each context, with
their quantised probabilities. A word is searched only among the successors of its context.
Levels are split by the first bits of the contexts, so every file stays small.

Probabilities are interpolated: a share ``DISCOUNT`` is taken from each count, and what is
left over in a context goes to the next shorter one. The last one is the token's own count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.files import create, mapped
from platewise.llm.support import shuffle_partitions
from platewise.session import materialize, work_folder

ORDER = 2
DISCOUNT = 0.75
#: Successors met less often than this give their share to the shorter context.
MIN_COUNT = 2
#: Texts are counted and scored in chunks of about so many tokens; a file of the trie covers the successors in about so many bytes of text.
COUNTED_TOKENS, SCORED_TOKENS = 1_000_000, 250_000
FILE_BYTES = 64_000_000
#: Steps of the quantised logarithms, to base 10, and the hash that stands for the end of a text.
STEPS = 4096
END = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: The contexts of a file are merged in 2 ** SLICE_BITS slices, one after the other.
SLICE_BITS = 4
_PACKED = np.dtype([("step", "<u8"), ("word", "<u4"), ("n", "<u4")])
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


# ---- Elias-Fano sequences ---------------------------------------------------------------


def encode_monotone(values: np.ndarray, limit: int) -> list[np.ndarray]:
    """An ascending sequence below ``limit``: the low bytes of each value, and the rest as steps in a bit row."""
    n = max(len(values), 1)
    low = min(56, 8 * round(math.log2(max(limit / n, 1)) / 8))
    values = values.astype(np.uint64)
    high = (values >> np.uint64(low)).astype(np.int64)
    bits = np.zeros(-(-(len(values) + (limit - 1 >> low) + 2) // 64) * 64, np.uint8)
    bits[high + np.arange(len(values))] = 1
    low_bytes = np.ascontiguousarray(values[:, None].view(np.uint8)[:, : low // 8])
    return [np.array([len(values), low], np.int64), low_bytes.reshape(-1), np.packbits(bits, bitorder="little")]


class Monotone:
    """Reads what ``encode_monotone`` wrote, many places at a time."""

    def __init__(self, head: np.ndarray, low: np.ndarray, steps: np.ndarray):
        self.n, self.low_bits = int(head[0]), int(head[1])
        self.low = low.reshape(self.n, self.low_bits // 8) if self.low_bits else None
        self.words = steps.view(np.uint64)
        ones = np.bitwise_count(self.words).cumsum(dtype=np.int64)
        self.ones, self.zeros = ones, np.arange(1, len(ones) + 1) * 64 - ones

    def _select(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Place of the k-th one or zero bit, from 0."""
        before = self.ones if ones else self.zeros
        word = np.searchsorted(before, k, "right")
        left = k - np.where(word > 0, before[word - 1], 0)
        bits = self.words[word] if ones else ~self.words[word]
        place = np.zeros(len(k), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            held = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left >= held
            left = np.where(beyond, left - held, left)
            bits = np.where(beyond, bits >> np.uint64(width), bits)
            place += beyond * width
        return word * 64 + place

    def _low(self, i: np.ndarray) -> np.ndarray:
        out = np.zeros(len(i), np.uint64)
        if self.low is not None:
            out.view(np.uint8).reshape(-1, 8)[:, : self.low_bits // 8] = self.low[i]
        return out

    def at(self, i: np.ndarray) -> np.ndarray:
        high = (self._select(i, True) - i).astype(np.uint64)
        return high << np.uint64(self.low_bits) | self._low(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        end = self._select(high, False) - high
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0)
        low = values & np.uint64((1 << self.low_bits) - 1)
        return search_ranges(self._low, low, start, end)


def search_ranges(read, wanted: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where ``read(place)`` is the wanted value inside each ascending range, or -1."""
    low, high = start.copy(), end.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        less = read(middle) < wanted[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    found = np.flatnonzero(low < end)
    out = np.full(len(wanted), -1)
    hit = found[read(low[found]) == wanted[found]]
    out[hit] = low[hit]
    return out


# ---- files of the trie ------------------------------------------------------------------


def write_nodes(folder: str, contexts: np.ndarray, totals: np.ndarray, sizes: np.ndarray, words: np.ndarray, counts: np.ndarray, limit: int) -> str:
    """One file with the ascending ``contexts`` below ``limit``, each followed ``sizes`` times by a word that was met ``counts`` times there."""
    shares = (counts - DISCOUNT) / np.repeat(totals, sizes)
    pointers = np.concatenate([[0], np.cumsum(sizes)])
    sums = np.concatenate([[0.0], np.cumsum(shares)])
    parts = [
        *encode_monotone(contexts, limit),
        *encode_monotone(pointers, len(words) + 1),
        totals.astype(np.int64),
        np.clip(1 - (sums[pointers[1:]] - sums[pointers[:-1]]), 0, 1).astype(np.float32),
        words.astype(np.uint32),
        np.round(-np.log10(shares) * STEPS).astype(np.uint16),
    ]
    address, out = create(folder, ".trie")
    out.write(np.array([p.nbytes for p in parts], np.int64).tobytes())
    for part in parts:
        out.write(part.tobytes() + bytes(-part.nbytes % 8))
    out.close()
    return address


class Nodes:
    """A mapped file of the trie; its contexts are counted from ``low``."""

    def __init__(self, address: str, low: int):
        data = mapped(address, "u1")
        sizes = data[: 8 * 10].view(np.int64)
        places = np.cumsum([80, *(-(-sizes // 8) * 8)])
        parts = [data[p : p + s] for p, s in zip(places, sizes)]
        self.low = np.uint64(low)
        self.contexts = Monotone(parts[0].view(np.int64), *parts[1:3])
        self.pointers = Monotone(parts[3].view(np.int64), *parts[4:6])
        self.totals, self.rest = parts[6].view(np.int64), parts[7].view(np.float32)
        self.words, self.shares = parts[8].view(np.uint32), parts[9].view(np.uint16)

    def look_up(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per context and word: how often the context was met, the word's share there, and what is left for shorter contexts."""
        total, share, rest = np.zeros(len(words), np.int64), np.zeros(len(words)), np.ones(len(words))
        first = np.flatnonzero(np.diff(contexts, prepend=contexts[:1] ^ np.uint64(1)))  # equal contexts stand together
        place = self.contexts.find(contexts[first] - self.low)
        start, end = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        held = place >= 0
        start[held], end[held] = self.pointers.at(place[held]), self.pointers.at(place[held] + 1)
        each = np.repeat(np.arange(len(first)), np.diff(first, append=len(words)))
        known = held[each]
        total[known], rest[known] = self.totals[place[each[known]]], self.rest[place[each[known]]]
        at = search_ranges(lambda i: self.words[i], words, start[each], end[each])
        share[at >= 0] = 10.0 ** (self.shares[at[at >= 0]] / -STEPS)
        return total, share, rest


# ---- texts ------------------------------------------------------------------------------


def tokens(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a text, with A-Z in lower case, and of its end."""
    words = (text or b"").translate(_LOWER).split()
    return np.fromiter([*map(xxhash.xxh3_64_intdigest, words), END], np.uint64, len(words) + 1)


def contexts_of(hashes: np.ndarray, lengths: np.ndarray, order: int) -> list[np.ndarray]:
    """For each context of 1 to ``order`` - 1 tokens: the context of every token. A text begins after an end."""
    starts = np.cumsum(lengths) - lengths
    out, before = [], hashes
    for n in range(1, order):
        before = np.roll(before, 1)
        before[starts] = np.uint64(END)
        out.append(before if n == 1 else (out[-1] * _MIX ^ before) * _MIX + np.uint64(n))
    return out


def _chunks(batches: Iterator[pa.RecordBatch], tokens_each: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(values of the other column, token hashes, token counts) of some documents at a time."""
    others, held, size = [], [], 0
    for batch in batches:
        for other, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            others.append(other.as_py())
            held.append(tokens(text.as_py()))
            size += len(held[-1])
            if size >= tokens_each:
                yield others, np.concatenate(held), np.array([len(h) for h in held])
                others, held, size = [], [], 0
    if held:
        yield others, np.concatenate(held), np.array([len(h) for h in held])


def _summed(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each context and word once, in ascending order, with the sum of its counts."""
    order = np.lexsort((words, contexts))
    contexts, words = contexts[order], words[order]
    first = np.flatnonzero(np.append(True, (np.diff(contexts) != 0) | (np.diff(words) != 0)))
    return contexts[first], words[first], np.add.reduceat(counts[order], first)


def pack_counts(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending contexts as steps, each with a word and its count, byte plane by byte plane."""
    rows = np.empty(len(contexts), _PACKED)
    rows["step"], rows["word"], rows["n"] = np.diff(contexts, prepend=np.uint64(0)), words, counts
    planes = np.ascontiguousarray(rows.view(np.uint8).reshape(-1, _PACKED.itemsize).T)
    return len(rows).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = int.from_bytes(packed[:4], "little") * _PACKED.itemsize
    planes = np.frombuffer(pa.decompress(packed[4:], size, "zstd", asbytes=True), np.uint8)
    rows = np.ascontiguousarray(planes.reshape(_PACKED.itemsize, -1).T).reshape(-1).view(_PACKED)
    return np.cumsum(rows["step"], dtype=np.uint64), rows["word"], rows["n"].astype(np.int64)


def _counts(order: int, bits: int):
    """(level, slice, file, counts): what followed the contexts of a chunk, packed for each slice of a file."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, lengths in _chunks(batches, COUNTED_TOKENS):
            for level, contexts in enumerate(contexts_of(hashes, lengths, order), 1):
                found = _summed(contexts, hashes.astype(np.uint32), np.ones(len(hashes), np.int64))
                slices = (found[0] >> np.uint64(64 - bits - SLICE_BITS)).astype(np.int64)
                starts = np.flatnonzero(np.diff(slices, prepend=-1))
                packed = [pack_counts(*(f[a:b] for f in found)) for a, b in zip(starts, [*starts[1:], len(slices)])]
                own = slices[starts]
                columns = [np.full(len(own), level), own, own >> SLICE_BITS, packed]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["level", "slice", "file", "counts"])

    return count


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows that share the first two columns."""
    held, key = [], None
    for batch in batches:
        level, file = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        cuts = [0, *(np.flatnonzero((np.diff(level) != 0) | (np.diff(file) != 0)) + 1).tolist(), len(level)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                if held and key != (level[a], file[a]):
                    yield pa.Table.from_batches(held)
                    held = []
                key = (level[a], file[a])
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _merged(packed: pa.ChunkedArray, level: int) -> tuple[np.ndarray, ...]:
    """Contexts of a slice, their totals, how many frequent successors each has, and these with their counts."""
    contexts, words, n = _summed(*map(np.concatenate, zip(*(unpack_counts(p.as_py()) for p in packed))))
    first = np.flatnonzero(np.append(True, np.diff(contexts) != 0))
    frequent = n >= MIN_COUNT
    totals, sizes = np.add.reduceat(n, first), np.add.reduceat(frequent.astype(np.int64), first)
    # without successors, only the totals of single tokens are of use
    kept = (sizes > 0) | (level == 1)
    return contexts[first][kept], totals[kept], sizes[kept], words[frequent], n[frequent]


def _trie_files(folder: str, bits: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices, key = [], None
        for rows in _runs(batches):
            level, file = rows["level"][0].as_py(), rows["file"][0].as_py()
            if slices and key != (level, file):
                yield node_file(*key, slices)
                slices = []
            key = level, file
            slices.append(_merged(rows["counts"], level))
        if slices:
            yield node_file(*key, slices)

    def node_file(level: int, file: int, slices: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        contexts, totals, *successors = map(np.concatenate, zip(*slices))
        address = write_nodes(folder, contexts - np.uint64(file << 64 - bits), totals, *successors, 1 << 64 - bits)
        found = [[level], [file], [address], [len(contexts)], [int(totals.sum())]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["level", "file", "address", "contexts", "tokens"])

    return write


@dataclass
class Model:
    """The files of the trie as (first context, address) for each level, and the numbers of all and of distinct training tokens."""

    levels: list[list[tuple[int, str]]]
    tokens: int
    vocabulary: int


def learn(docs: DataFrame, order: int = ORDER) -> Model:
    """Count the words of all texts of ``docs`` (column ``text``) and what follows up to ``order`` - 1 tokens.

    Every text ends with a token of its own, also a null or empty one. Without rows, the model
    takes every token for equally likely.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, math.ceil(math.log2(size / FILE_BYTES + 1)))
    texts = docs.select(F.lit(None).cast("int").alias("none"), "text")
    # counts cross one shuffle, packed: most successors are met once, so single rows would outgrow the texts
    counts = texts.mapInArrow(_counts(order, bits), "level long, slice long, file long, counts binary")
    dealt = counts.repartition(shuffle_partitions(spark), "level", "file")
    files = materialize(
        dealt.sortWithinPartitions("level", "slice").mapInArrow(
            _trie_files(work_folder(spark, "trie"), bits), "level long, file long, address string, contexts long, tokens long"
        )
    )
    rows = files.orderBy("level", "file").collect()
    levels = [[(r["file"] << 64 - bits, r["address"]) for r in rows if r["level"] == level] for level in range(1, order)]
    return Model(levels, *(sum(r[c] for r in rows if r["level"] == 1) for c in ("tokens", "contexts")))


def _look_up(files: list[tuple[int, str]], contexts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``Nodes.look_up`` over all files of a level, one file at a time."""
    order = np.argsort(contexts)
    contexts, words = contexts[order], hashes[order] & np.uint64(0xFFFFFFFF)
    out = np.zeros(len(order), np.int64), np.zeros(len(order)), np.ones(len(order))
    cuts = [*np.searchsorted(contexts, np.array([low for low, _ in files], np.uint64)), len(order)]
    for (low, address), a, b in zip(files, cuts, cuts[1:]):
        if b > a:
            for whole, part in zip(out, Nodes(address, low).look_up(contexts[a:b], words[a:b])):
                whole[order[a:b]] = part
    return out


def _scored(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, lengths in _chunks(batches, SCORED_TOKENS):
            starts = np.cumsum(lengths) - lengths
            found = [_look_up(f, c, hashes) for f, c in zip(model.levels, contexts_of(hashes, lengths, len(model.levels) + 1))]
            # a token is the context of the next one; the end is that of the first
            counts = np.roll(found[0][0], -1)
            counts[starts + lengths - 1] = found[0][0][starts]
            chance = (counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
            base = np.log10(chance)
            for _, share, rest in found:
                chance = share + rest * chance
            sums = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), base, np.log10(chance))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *map(pa.array, (lengths, *sums))], ["doc_id", "n_tokens", "n_known", "base_score", "score"]
            )

    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Logarithms to base 10 of the probability of every text of ``docs`` (``doc_id``, ``text``).

    Returns for each row doc_id, ``n_tokens``: its words and its end, ``n_known``: those of them that
    the model has met, ``base_score``: by the tokens' own counts alone, and ``score``: by the whole
    model. A null text is like an empty one: only its end is scored. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_scored(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")
