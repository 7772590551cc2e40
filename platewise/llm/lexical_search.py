"""Ranked search: the documents that answer each item best, by weighted common terms.

A first pass over the texts keeps, for every document, how often it holds each term that
any item asks for. The ranking then works through blocks of documents. For each item the
presence of its terms in a block lies in bitmaps, which group the documents by the set of
terms they hold. A set has a highest possible score. The sets are scored in that order,
best first, until no remaining set can reach the item's best documents so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platewise.session import materialize

#: Documents are ranked in blocks of so many, and items searched in rounds of about so many bytes of text.
BLOCK_DOCUMENTS = 65_536
ROUND_BYTES = 8_000_000
#: Stands for a null document id inside a block.
NO_ID = -(2**63)

#: Bytes of letters and digits, with A-Z in lower case; every other ASCII byte becomes a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM lengths),
asked AS (
    SELECT item_id, term, count(*) AS repeats FROM (
        SELECT item_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM benchmark)
    GROUP BY item_id, term
), held AS (
    SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY doc_id, term
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight
    FROM held, corpus GROUP BY term, docs
), scored AS (
    SELECT item_id, doc_id, sum(repeats * weight * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // total))))::BIGINT AS score
    FROM asked JOIN held USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) <= 10
"""


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z in lower case."""
    # a byte beyond ASCII is never white space to bytes.split
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass
class Item:
    """An item's terms by number, with weight times repeats for each."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


def _postings(numbers: dict[bytes, int]):
    """Per document: its length in terms, and the numbers and counts of the terms that were asked for."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = terms(text.as_py())
                held = Counter(map(numbers.get, words))
                held.pop(None, None)
                lengths.append(len(words))
                found.append(np.fromiter(held, np.uint32, len(held)).tobytes())
                counts.append(np.fromiter(held.values(), np.uint32, len(held)).tobytes())
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return count


def _document_counts(size: int):
    """How many documents of a partition hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            totals += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32), minlength=size)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["term", "docs"])

    return count


def presence_masks(planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group documents by the terms they hold.

    ``planes`` has a row of booleans for each term and a column for each document. Returns the
    distinct masks, one row of booleans each, and the mask number of every document.
    """
    packed = np.packbits(planes, axis=0)
    group = np.zeros(planes.shape[1], np.int64)
    for i in range(0, len(packed), 4):  # 32 terms at a time join the number of the groups so far
        word = np.zeros(planes.shape[1], np.int64)
        for row in packed[i : i + 4]:
            word = word << 8 | row
        first, group = np.unique(group << 32 | word, return_index=True, return_inverse=True)[1:]
    return planes[:, first].T, group


class Block:
    """Documents of one block with the contributions of their terms, ordered by term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, found: list[bytes], counts: list[bytes], docs: int, total: int):
        self.ids = ids
        number = np.frombuffer(b"".join(found), np.uint32)
        tf = np.frombuffer(b"".join(counts), np.uint32).astype(np.int64)
        doc = np.repeat(np.arange(len(ids)), [len(f) // 4 for f in found])
        length_part = 25 + 75 * lengths * docs // max(total, 1)
        order = np.argsort(number, kind="stable")
        self.number, self.doc = number[order], doc[order]
        self.part = (1_000_000_000 * tf // (1000 * tf + 8 * length_part[doc]))[order]

    def rank(self, item: Item, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) among ``best`` and this block."""
        starts = np.searchsorted(self.number, item.terms)
        ends = np.searchsorted(self.number, item.terms, "right")
        held = [(slice(a, b), w) for a, b, w in zip(starts, ends, item.weights) if b > a and w > 0]
        if not held:
            return best
        planes = np.zeros((len(held), len(self.ids)), bool)
        for plane, (span, _) in zip(planes, held):
            plane[self.doc[span]] = True
        masks, group = presence_masks(planes)
        highest = masks @ np.array([w * self.part[span].max() for span, w in held])
        by_group = np.argsort(group, kind="stable")
        sizes = np.bincount(group, minlength=len(masks))
        begin = np.cumsum(sizes) - sizes
        masks_left = np.argsort(-highest, kind="stable")
        masks_left = masks_left[highest[masks_left] > 0]
        at, take = 0, 16
        while at < len(masks_left) and (len(best[0]) < k or highest[masks_left[at]] >= best[0][-1]):
            chosen = masks_left[at : at + take]
            docs = np.sort(np.concatenate([by_group[begin[g] : begin[g] + sizes[g]] for g in chosen]))
            scores = np.zeros(len(docs), np.int64)
            for span, weight in held:
                place = np.searchsorted(self.doc[span], docs)
                place[place == span.stop - span.start] = 0
                scores += np.where(self.doc[span][place] == docs, weight * self.part[span][place], 0)
            best = top((np.append(best[0], scores), np.append(best[1], self.ids[docs])), k)
            at, take = at + take, take * 2
        return best


def top(found: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest positive scores with their ids; equal scores by ascending id."""
    scores, ids = found[0][found[0] > 0], found[1][found[0] > 0]
    if len(scores) > 4 * k:  # only those that reach the k-th score need sorting
        enough = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _ranking(items: list[Item], docs: int, total: int, k: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item.number: (np.empty(0, np.int64), np.empty(0, np.int64)) for item in items}
        for table in _blocks(batches):
            ids = table["doc_id"].fill_null(NO_ID).to_numpy()
            block = Block(ids, table["n"].to_numpy(), table["terms"].to_pylist(), table["counts"].to_pylist(), docs, total)
            for item in items:
                best[item.number] = block.rank(item, k, best[item.number])
        for number, (scores, ids) in best.items():
            columns = [np.full(len(ids), number), pa.array(ids, mask=ids == NO_ID), scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return rank


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_DOCUMENTS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def best_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` documents with the highest scores for each item.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``; other columns are
    ignored. Only documents that share a term of some weight with the item are listed, so an item
    without text, or an empty table, gives no row. Equal scores are ordered by ascending doc_id,
    null first. Rows of ``docs`` that share an id are documents of their own. Equal rows of
    ``items`` count once; texts that share an item_id are ranked apart.

    A term weighs 1000 ln((2 N + 2) / (2 df + 1)), rounded down, where df of the N documents with
    terms hold it; each further occurrence in a document adds less, and long documents need more.
    """
    number, round_ = "_item", "_round"
    asked = materialize(
        items.select("item_id", "text").where("text is not null").distinct().withColumn(number, F.monotonically_increasing_id())
    )
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = max(1, math.ceil(size / ROUND_BYTES))
    dealt = asked.withColumn(round_, F.pmod(F.xxhash64(number), F.lit(rounds)))
    found = [_search(dealt.where(F.col(round_) == r), docs, k) for r in range(rounds)]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked, F.col("item") == F.col(number)).select("item_id", "rank", "doc_id", "score")


def _search(asked: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each partition for the items of one round."""
    counted = {r["_item"]: Counter(terms(r["text"].encode())) for r in asked.select("_item", "text").collect()}
    numbers = {term: i for i, term in enumerate(sorted(set().union(*counted.values())))}
    held = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _postings(numbers), "doc_id long, n long, terms binary, counts binary"
        )
    )
    n_docs, total = held.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    partial = held.select("terms").mapInArrow(_document_counts(len(numbers)), "term long, docs long")
    frequency = np.zeros(len(numbers), np.int64)
    for row in partial.groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        frequency[row["term"]] = row["docs"]
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()]
    work = []
    for number, repeats in counted.items():
        own = sorted((numbers[term], n * weights[numbers[term]]) for term, n in repeats.items())
        work.append(Item(number, *np.array(own, np.int64).reshape(-1, 2).T))
    return held.mapInArrow(_ranking(work, n_docs, total, k), "item long, doc_id long, score long")
