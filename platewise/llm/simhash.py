"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; each is set if more than half of the text's word shingles have
it set in their hash. Texts link if their fingerprints differ in few bits.

Equal fingerprints are first merged into one class, so copies are never compared. Two
fingerprints that differ in at most r bits agree wholly in all but r of any b bands, so
classes meet in buckets keyed by b - r bands; b grows with the table, which keeps the
buckets small. A bucket beyond ``BLOCK`` classes is cut into blocks that meet in pairs.
Inside a bucket the fingerprints lie as bit planes: one machine word holds the same bit of
64 fingerprints, and carry-save counters add up the differing bits of all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.support import group_roots, shuffle_partitions
from platewise.session import materialize

BITS = 64
BLOCK = 2048
SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of one text as an unsigned 64-bit integer (no words: 0)."""
    words = (text or "").encode().lower().split()  # on bytes, only A-Z and ASCII white space count
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, SEED)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-shingle_words]]
    hash_ = xxhash.xxh64_intdigest
    hashes = np.array([hash_(line[s : e - 1], SEED) for s, e in zip(starts, ends[shingle_words - 1 :])], ">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of each text as a bigint with the same bits."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return bits(text)


def close_pairs(prints: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes (query, print) of all pairs that differ in at most ``radius`` bits."""
    lanes = -(-len(prints) // 64)
    padded = np.zeros(lanes * 64, ">u8")
    padded[: len(prints)] = prints
    # planes[b]: bit b of every fingerprint, 64 fingerprints to a word
    planes = np.unpackbits(padded.view(np.uint8)).reshape(-1, BITS).T
    planes = np.ascontiguousarray(np.packbits(planes, axis=1)).view(np.uint64)
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    asked = np.where(np.unpackbits(queries.astype(">u8").view(np.uint8)).reshape(-1, BITS), full, np.uint64(0))
    width = (radius + 1).bit_length()
    # counters start so that the top counter overflows exactly beyond the radius
    start = (1 << width) - 1 - radius
    live = np.arange(len(queries))
    counts = [np.full((len(queries), lanes), full if start >> k & 1 else np.uint64(0)) for k in range(width)]
    beyond = np.zeros((len(queries), lanes), np.uint64)
    for bit in range(BITS):
        carry = planes[bit][None, :] ^ asked[live, bit][:, None]
        for k in range(width):
            counts[k], carry = counts[k] ^ carry, counts[k] & carry
        beyond |= carry
        if bit % 8 == 7 and bit > 2 * radius:
            keep = (beyond != full).any(axis=1)
            if not keep.all():  # nothing near is left for these queries
                live, beyond, counts = live[keep], beyond[keep], [c[keep] for c in counts]
                if not len(live):
                    break
    row, col = np.nonzero(np.unpackbits((~beyond).view(np.uint8), axis=1)) if len(live) else (live, live)
    real = col < len(prints)
    return live[row[real]], col[real]


def bands_for(classes: int, radius: int) -> int:
    """How many bands keep the expected bucket near a thousand classes."""
    bands = radius + 1
    while bands < BITS // 2 and classes >> (BITS * (bands - radius) // bands) > 1000:
        bands += 1
    return bands


def _band_keys(bands: int, radius: int) -> Column:
    """Array of (table, key) for a fingerprint: its bits in every choice of bands - radius bands."""
    edges = [BITS * i // bands for i in range(bands + 1)]
    keys = []
    for table, held in enumerate(combinations(range(bands), bands - radius)):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in held)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(table).alias("table"), F.col("print").bitwiseAND(F.lit(signed)).alias("key")))
    return F.explode(F.array(*keys))


def _bucket_links(radius: int):
    """Reads buckets in order and gives each class's link to the smallest class it reaches there."""

    def links(ids: np.ndarray, prints: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(ids, kind="stable")
        ids, prints, sides = ids[order], prints[order], sides[order]
        left, right = np.empty(0, np.int64), np.empty(0, np.int64)
        first, second = (np.flatnonzero(sides == s) for s in (False, True))
        ask, held = (second, first) if len(second) and len(first) else (np.arange(len(ids)),) * 2
        for i in range(0, len(ask), 512):
            q, p = close_pairs(prints[held], prints[ask[i : i + 512]], radius)
            q, p = ask[i + q], held[p]
            other = q != p
            left, right = np.concatenate([left, q[other]]), np.concatenate([right, p[other]])
            root = group_roots(len(ids), left, right)  # only a spanning link for each class is kept
            left = np.flatnonzero(root != np.arange(len(ids)))
            right = root[left]
        return ids[left], ids[right]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] | None = None
        for batch in _with_end(batches):
            if batch is not None:
                new = [np.asarray(batch.column(k).to_numpy(zero_copy_only=False)) for k in range(6)]
                rest = new if rest is None else [np.concatenate(x) for x in zip(rest, new)]
            if rest is None or not len(rest[0]):
                continue
            change = np.flatnonzero(np.any([x[1:] != x[:-1] for x in rest[:3]], axis=0)) + 1
            cuts = [0, *change.tolist(), *([len(rest[0])] if batch is None else [])]
            found = [
                links(rest[3][a:b], rest[4][a:b].view(np.uint64), rest[5][a:b]) for a, b in zip(cuts, cuts[1:]) if b - a > 1
            ]
            if found:
                child, parent = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(child), pa.array(parent)], ["child", "parent"])
            rest = [x[cuts[-1] :] for x in rest]

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """(id, print, component) for every row of ``docs``.

    ``component`` is the smallest id that can be reached over links of at most ``max_bits``
    differing bits. Null and empty texts have the fingerprint 0, which links like any other.
    Repeated rows stay and share a component. Rows with a null id link like any others; their
    component is null only if no row with an id can be reached.
    """
    spark = docs.sparkSession
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")))
    classes = materialize(prints.groupBy("print").agg(F.min("id").alias("first")).withColumn("class", F.monotonically_increasing_id()))
    keyed = classes.select("class", "print", _band_keys(bands_for(classes.count(), max_bits), max_bits).alias("at"))
    keyed = keyed.select("at.table", "at.key", "class", "print")
    # large buckets: each class goes to every pair of blocks that its own block is part of
    large = materialize(keyed.groupBy("table", "key").count().where(F.col("count") > BLOCK))
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    placed = (
        keyed.join(large, ["table", "key"], "left")
        .withColumn("own", F.pmod(F.xxhash64("class"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "table",
            "key",
            (F.least("own", "other") * F.lit(1 << 20) + F.greatest("own", "other")).alias("pair"),
            "class",
            "print",
            (F.col("own") > F.col("other")).alias("side"),
        )
    )
    links = (
        placed.repartition(shuffle_partitions(spark), "table", "key", "pair")
        .sortWithinPartitions("table", "key", "pair")
        .mapInArrow(_bucket_links(max_bits), "child long, parent long")
    )
    linked = materialize(
        classes.join(connected_components(links), F.col("class") == F.col("node"), "left").select(
            F.col("print").alias("same"), "first", F.coalesce("component", "class").alias("group")
        )
    )
    smallest = linked.groupBy("group").agg(F.min("first").alias("component"))
    groups = linked.join(smallest, "group").select("same", "component")
    return prints.join(groups, F.col("print") == F.col("same"), "left").select("id", "print", "component")
