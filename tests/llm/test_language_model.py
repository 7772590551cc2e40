"""The language model against plain counting, and its Elias-Fano sequences against lists."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from platewise.llm import language_model, queries
from platewise.llm.language_model import Monotone, encode_monotone
from platewise.llm.support import workers_import_package


@pytest.fixture(autouse=True)
def _workers(spark):
    workers_import_package(spark)


@pytest.mark.parametrize("limit", [2, 100, 70_000, 1 << 40, 1 << 63])
def test_monotone_sequences_are_read_back(limit):
    rng = random.Random(limit)
    for n in (0, 1, 2, 500):
        held = sorted({rng.randrange(limit) for _ in range(n)} | ({0, limit - 1} if n > 1 else set()))
        values = np.array(held, np.uint64)
        coded = Monotone(*encode_monotone(values, limit))
        assert coded.at(np.arange(len(held))).tolist() == held
        asked = held + [rng.randrange(limit) for _ in range(200)]
        places = {v: i for i, v in enumerate(held)}
        assert coded.find(np.array(asked, np.uint64)).tolist() == [places.get(v, -1) for v in asked]
    repeated = np.sort(np.random.default_rng(1).integers(0, min(limit, 50), 300)).astype(np.uint64)
    assert Monotone(*encode_monotone(repeated, limit)).at(np.arange(300)).tolist() == repeated.tolist()


def _tokens(text):
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def _scores(train, texts, order):
    follow = [defaultdict(Counter) for _ in range(order)]
    for text in train:
        words = [None] * (order - 1) + _tokens(text)
        for i in range(order - 1, len(words)):
            for n in range(order):
                follow[n][tuple(words[i - n : i])][words[i]] += 1
    count = follow[0][()]
    total, vocabulary = count.total(), len(count)
    out = []
    for text in texts:
        words, base, score = [None] * (order - 1) + _tokens(text), 0.0, 0.0
        for i in range(order - 1, len(words)):
            p = (count[words[i]] + 0.5) / (total + 0.5 * (vocabulary + 1))
            base += math.log10(p)
            for n in range(1, order):
                held = follow[n].get(tuple(words[i - n : i]))
                if held:
                    kept = {w: (c - 0.75) / held.total() for w, c in held.items() if c >= 2}
                    p = kept.get(words[i], 0) + (1 - sum(kept.values())) * p
            score += math.log10(p)
        own = words[order - 1 :]
        out.append((len(own), sum(count[w] > 0 for w in own), base, score))
    return out, total


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_plain_counting(spark, monkeypatch, order):
    rng = random.Random(order)
    words = [f"W{i}" for i in range(30)] + ["\u00c9a", "x\xa0y", "."]

    def text(n):
        return rng.choice([" ", "\n", " \t"]).join(rng.choices(words, range(len(words), 0, -1), k=n))

    train = [text(rng.randrange(30)) for _ in range(200)] + [None, "", " \n ", text(3000)] + ["same words here again"] * 20
    texts = [*train[:20], None, "", "never met before", "w1 W1 w2", text(2000), "same words here"]
    monkeypatch.setattr(language_model, "FILE_BYTES", 3000)  # several files a level
    model = language_model.learn(spark.createDataFrame([(t, 0) for t in train], "text string, word int").repartition(3), order)
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(2)
    got = {r[0]: r[1:] for r in language_model.score(rows, model).collect()}
    want, total = _scores(train, texts, order)
    assert model.tokens == total and all(len(files) > 1 for files in model.levels)
    for i, (n, known, base, score) in enumerate(want):
        assert got[i][:2] == (n, known)
        assert got[i][2] == pytest.approx(base, rel=1e-12) and got[i][3] == pytest.approx(score, rel=1e-3, abs=1e-3)


def test_counts_are_dealt_in_few_bytes():
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 50_000}" for _ in range(500)) for _ in range(400)]
    batch = pa.RecordBatch.from_arrays([pa.nulls(len(texts), pa.int32()), pa.array(texts)], ["none", "text"])
    packed = [p for rows in language_model._counts(3, 2)(iter([batch])) for p in rows["counts"].to_pylist()]
    tokens = 501 * len(texts)
    assert sum(map(len, packed)) < 2 * 10 * tokens
    assert sum(int(language_model.unpack_counts(p)[2].sum()) for p in packed) == 2 * tokens


def test_without_training_rows_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    model = language_model.learn(docs.limit(0))
    rows = {tuple(r) for r in language_model.score(docs, model).collect()}
    assert rows == {(1, 3, 0, 0.0, 0.0), (None, 1, 0, 0.0, 0.0)}
    assert language_model.score(docs.limit(0), model).count() == 0


def test_context_makes_unseen_documents_likelier(spark, data_dir):
    rows = [r for r in queries.score_documents(spark, str(data_dir / "sf0.01")).collect() if r["held_out"]]
    assert len(rows) > 100 and sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_two_words_before_a_word_count(spark, tmp_path):
    """Made-up texts whose last word follows from the first one, not from the word before it."""
    texts = ["red car stops", "blue car drives"] * 30
    rows = [(i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r["score"] for r in queries.score_documents(spark, str(tmp_path)).collect()}
    want, _ = _scores([t for i, t in rows if zlib.crc32(str(i).encode()) % 5 != 1], texts, 3)
    assert [got[i] for i, _ in rows] == pytest.approx([score for *_, score in want], rel=1e-3, abs=1e-3)
