"""Packing of token sequences into training sequences of fixed length.

Documents go into as few sequences as possible. Each group of pieces is placed best-fit
first; while more sequences are in use than the tokens need, a local search works on the
sequences that still have room. It shifts tokens between two of them by moving a piece,
exchanging one piece for one, or one for two. Every step raises the sum of the squared
fills, so the search ends; a sequence that empties is saved. The search stops early only
at the least possible number of sequences, else when no two sequences can be improved.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from heapq import heappop, heappush
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.tokens import token_ids
from platewise.session import materialize

CAPACITY = 4096
END_ID = 1
GROUP_ROWS = 65_536


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Piece numbers of each sequence: longest piece first, each into the fullest sequence that has room."""
    with_room: dict[int, list[list[int]]] = defaultdict(list)
    rooms = 0  # bit r is set while a sequence has room for exactly r tokens
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[piece]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, []
        sequence.append(piece)
        with_room[room - need].append(sequence)
        rooms |= 1 << (room - need)
    return [s for held in with_room.values() for s in held]


def _combined(sequence: list[int], lengths: list[int], pieces: int) -> dict[int, tuple[int, ...]]:
    """Every total that ``pieces`` pieces of a sequence can have, with pieces that have it."""
    by_length: dict[int, list[int]] = defaultdict(list)
    for i in sequence:
        if len(by_length[lengths[i]]) < pieces:
            by_length[lengths[i]].append(i)
    few = [i for same in by_length.values() for i in same]
    return {sum(lengths[i] for i in c): c for c in combinations(few, pieces)}


def _exchange(giver: list[int], taker: list[int], room: int, lengths: list[int], lead: int) -> bool:
    """Shift tokens from ``giver`` to ``taker``, which has ``room`` left and is ``lead`` tokens fuller."""
    best, change = 0, None
    # a move, one for one, two for one, one for two
    for given_pieces, back_pieces in ((1, 0), (1, 1), (2, 1), (1, 2)):
        given, back = _combined(giver, lengths, given_pieces), _combined(taker, lengths, back_pieces)
        totals = sorted(back)
        for size, pieces in given.items():
            k = bisect_left(totals, size - room)  # the least to take back, for the largest gain
            if k < len(totals) and best < size - totals[k]:
                best, change = size - totals[k], (pieces, back[totals[k]])
        if best == room:
            break
    if change is None or best + lead <= 0:
        return False
    for i in change[0]:
        giver.remove(i)
    for i in change[1]:
        taker.remove(i)
    giver.extend(change[1])
    taker.extend(change[0])
    return True


class _Partners:
    """The kinds of sequences with room, searched all at once for one to exchange pieces with.

    A kind is the sorted lengths of a sequence. Every total of no, one or two of its pieces
    has an entry in flat arrays: number of the kind, pieces, total, and fill of the kind.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.places: dict[tuple[int, ...], slice] = {}
        self.kinds: list[tuple[int, ...]] = []
        self.entries = np.zeros((4, 1024), np.int64)
        self.used = self.unused = 0

    def add(self, kind: tuple[int, ...]) -> None:
        totals = [(n, total) for n in (0, 1, 2) for total in _combined(range(len(kind)), kind, n)]
        end = self.used + len(totals)
        while end > self.entries.shape[1]:
            self.entries = np.concatenate([self.entries, np.zeros_like(self.entries)], axis=1)
        self.places[kind] = place = slice(self.used, end)
        self.entries[0, place], self.entries[3, place] = len(self.kinds), sum(kind)
        self.entries[1:3, place] = np.array(totals).T
        self.kinds.append(kind)
        self.used = end

    def remove(self, kind: tuple[int, ...]) -> None:
        place = self.places.pop(kind)
        self.entries[3, place] = self.capacity  # a full sequence has no part in any exchange
        self.unused += place.stop - place.start
        if self.unused > 1024 + self.used // 2:
            kinds, self.places, self.kinds, self.used, self.unused = list(self.places), {}, [], 0, 0
            for other in kinds:
                self.add(other)

    def best(self, kind: tuple[int, ...], alone: bool) -> tuple[tuple[int, ...], bool] | None:
        """The kind whose exchange with ``kind`` raises the squared fills most, and whether it takes the tokens."""
        place, capacity, fill = self.places[kind], self.capacity, sum(kind)
        number, pieces, total, fills = self.entries[:, : self.used]
        own_pieces, own_total = pieces[place], total[place]
        far = 2 * capacity + 1

        def at_most(choice: np.ndarray) -> np.ndarray:
            table = np.full(capacity + 1, -far)
            table[own_total[choice]] = own_total[choice]
            return np.maximum.accumulate(table)

        def at_least(choice: np.ndarray) -> np.ndarray:
            table = np.full(capacity + 1, far)
            table[own_total[choice]] = own_total[choice]
            return np.minimum.accumulate(table[::-1])[::-1]

        single = pieces == 1
        limit = total + capacity - fills
        given = np.where(single, at_most(own_pieces > 0)[limit], at_most(own_pieces == 1)[limit]) - total
        least = np.maximum(total - (capacity - fill), 0)
        taken = total - np.where(single, at_least(own_pieces >= 0)[least], at_least(own_pieces == 1)[least])
        taken[pieces == 0] = 0
        best, found = 0, None
        for gain, lead, takes in ((given, fills - fill, True), (taken, fill - fills, False)):
            worth = np.where((gain > 0) & (gain + lead > 0), gain * (gain + lead), 0)
            if alone:
                worth[place] = 0
            k = int(worth.argmax())
            if worth[k] > best:
                best, found = worth[k], (self.kinds[number[k]], takes)
        return found


def local_search(sequences: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Fewer sequences with the same pieces, if exchanges between those with room can empty some."""
    fewest = max(1, -(-sum(lengths) // capacity))
    if len(sequences) <= fewest:
        return sequences
    done: list[list[int]] = []
    empty: list[int] = []  # pieces of length 0 from sequences that hold nothing else
    roomy: dict[tuple[int, ...], list[list[int]]] = {}
    waiting: list[tuple[int, tuple[int, ...]]] = []  # kinds not tried since they came up, least filled first
    partners = _Partners(capacity)

    def put(sequence: list[int]) -> int:
        """File a sequence under its kind; 1 if it holds tokens, else 0."""
        kind = tuple(sorted(lengths[i] for i in sequence))
        fill = sum(kind)
        if fill == 0:
            empty.extend(sequence)
        elif fill == capacity:
            done.append(sequence)
        else:
            if kind not in roomy:
                roomy[kind] = []
                partners.add(kind)
            roomy[kind].append(sequence)
            if len(roomy[kind]) <= 2:  # the second can be exchanged with the first
                heappush(waiting, (fill, kind))
        return int(fill > 0)

    def take(kind: tuple[int, ...]) -> list[int]:
        sequence = roomy[kind].pop()
        if not roomy[kind]:
            del roomy[kind]
            partners.remove(kind)
        return sequence

    count = sum(map(put, sequences))
    while waiting and count > fewest:
        fill, kind = heappop(waiting)
        found = partners.best(kind, len(roomy[kind]) == 1) if kind in roomy else None
        if found is None:
            continue
        other, takes = found
        giver, taker = (take(kind), take(other)) if takes else (take(other), take(kind))
        lead = sum(other) - fill if takes else fill - sum(other)
        _exchange(giver, taker, capacity - (sum(other) if takes else fill), lengths, lead)
        count += put(giver) + put(taker) - 2
        if kind in roomy:
            heappush(waiting, (fill, kind))
    out = done + [s for same in roomy.values() for s in same]
    out[0].extend(empty)
    return out


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in the sequence, gapless from 0) to every row of ``pieces``.

    Lengths run from 0 to ``capacity``; a null length counts as 0. Groups of about
    ``group_rows`` rows are packed apart, each at the cost of at most one partly filled
    sequence more than packing all rows together. Rows are dealt to groups by their position
    in a written copy, so equal rows spread evenly.
    """
    number, group, size = "_piece", "_group", "_size"
    held = materialize(
        pieces.withColumn(number, F.monotonically_increasing_id()).withColumn(size, F.coalesce(length_col, F.lit(0)).cast("long"))
    )
    groups = max(1, round(held.count() / group_rows))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([size, number], ignore_index=True)
        lengths = rows[size].tolist()
        out = []
        for k, sequence in enumerate(local_search(best_fit(lengths, capacity), lengths, capacity)):
            at = 0
            for i in sequence:
                out.append((rows[number][i], (int(rows[group][i]) << 32) + k, at))
                at += lengths[i]
        return pd.DataFrame(out, columns=[number, "sequence_id", "offset"])

    placed = (
        held.select(number, size, F.pmod(F.xxhash64(number), F.lit(groups)).alias(group))
        .groupBy(group)
        .applyInPandas(place, f"{number} long, sequence_id long, offset long")
    )
    return held.drop(size).join(placed, number).drop(number)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids) with the token ids of every text and ``end_id`` behind them.

    Texts of more than ``capacity`` ids are cut; only the last piece may be shorter. A null
    text is the end id alone. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    end = F.lit(bytearray(end_id.to_bytes(4, "little")))
    ids: Column = F.concat(token_ids(F.col("text"), tokenizer), end)
    whole = docs.select("doc_id", ids.alias("all"))
    last = F.floor((F.octet_length("all") / 4 - 1) / capacity).cast("int")
    cut = whole.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
    part = F.substring(F.col("all"), F.col("piece") * (4 * capacity) + 1, F.lit(4 * capacity))
    return cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), part.alias("ids")).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"
    )
