"""Ranked search against a plain Python version that scores every document."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from platewise.llm import lexical_search, queries
from platewise.llm.support import workers_import_package

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


@pytest.fixture(autouse=True)
def _workers(spark):
    workers_import_package(spark)


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _score_all(items, docs, k):
    held = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    held = [(doc_id, c, c.total()) for doc_id, c in held if c]
    total, df = sum(n for *_, n in held), Counter(t for _, c, _ in held for t in c)
    out = []
    for item_id, text in items:
        found = []
        for doc_id, count, n in held:
            m = 100 - 75 + 75 * n * len(held) // total
            weights = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) for t in df}
            score = sum(weights[t] * (10**9 * count[t] // (1000 * count[t] + 8 * m)) for t in _terms(text) if t in count)
            if score > 0:
                found.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "Straße", "naïve", "x1"]

    def text(n):
        return rng.choice(" -_\x00").join(rng.choices(words, range(len(words), 0, -1), k=n))

    docs = [(i, text(rng.randrange(1, 40))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, " .,!"), (2003, text(5000)), (2004, "É é W1\xa0w1")]
    items = [(i, text(n)) for i, n in enumerate([1, 2, 5, 12, 45, 80])] + [(6, None), (7, ""), (8, "unheard of"), (9, "W1 w1 é")]
    got = lexical_search.best_documents(
        spark.createDataFrame([(*r, "extra") for r in items], "item_id long, text string, score string").repartition(3),
        spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, rank int").repartition(5),
        k=7,
    )
    want = _score_all(items, docs, 7)
    assert sorted(map(tuple, got.collect())) == want
    monkeypatch.setattr(lexical_search, "ROUND_BYTES", 60)  # several rounds of items
    again = lexical_search.best_documents(
        spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string"), k=7
    )
    assert sorted(map(tuple, again.collect())) == want


def test_small_blocks_give_the_same_ranking():
    rng = np.random.default_rng(2)
    ids, lengths = np.arange(300), rng.integers(5, 60, 300)
    found = [np.sort(rng.choice(50, 8, replace=False)).astype(np.uint32) for _ in ids]
    counts = [rng.integers(1, 5, 8).astype(np.uint32) for _ in ids]
    item = lexical_search.Item(0, np.arange(0, 50, 2), rng.integers(0, 3000, 25))

    def ranked(size):
        best = (np.empty(0, np.int64), np.empty(0, np.int64))
        for i in range(0, 300, size):
            part = slice(i, i + size)
            held = [f.tobytes() for f in found[part]], [c.tobytes() for c in counts[part]]
            best = lexical_search.Block(ids[part], lengths[part], *held, 300, int(lengths.sum())).rank(item, 10, best)
        return [b.tolist() for b in best]

    assert ranked(300) == ranked(13) == ranked(1)


def test_documents_are_grouped_by_the_terms_they_hold():
    planes = np.random.default_rng(1).random((70, 200)) < 0.02
    planes[:, 100:] = planes[:, :100]
    masks, group = lexical_search.presence_masks(planes)
    assert (masks[group] == planes.T).all() and len(masks) == len({tuple(c) for c in planes.T.tolist()})


def test_rows_without_ids_repeated_items_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (4, "c"), (5, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (None, "c")], "item_id long, text string")
    got = [tuple(r)[:3] for r in lexical_search.best_documents(items, docs).collect()]
    assert sorted(got, key=str) == sorted([(1, 1, None), (1, 2, 3), (1, 3, 3), (None, 1, 4)], key=str)
    assert lexical_search.best_documents(items, docs.limit(0)).count() == 0
    assert lexical_search.best_documents(items.limit(0), docs).count() == 0


def test_whole_tables_match_the_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.001"
    got = queries.rank_documents(spark, str(folder)).collect()
    db = duckdb.connect()
    for name in ("documents", "benchmark"):
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    assert got and sorted(map(tuple, got)) == sorted(db.sql(lexical_search.RANKED_DOCUMENTS_SQL).fetchall())
