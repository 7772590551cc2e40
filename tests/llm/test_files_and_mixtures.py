"""Token files, archives, packing, mixing, URL rules and near vectors, by round trips and plain Python versions."""

import io
import itertools
import math
import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platewise.llm import mixing, packing, queries, token_files, warc
from platewise.llm.near_vectors import near_vectors
from platewise.llm.support import workers_import_package
from platewise.llm.tokens import WordIds, default_tokenizer, encode
from platewise.llm.url_rules import judge_urls

DOCS = "doc_id long, text string"
ODD_TEXTS = ["It's THE end, isn't  it?", "naïve Straße ÉCOLE İstanbul ΣΑΣ", "a\x1cb \x85 c\xa0d", "x<|endoftext|>y <|ENDOFTEXT|>", "e\u0301 café 😀 — “q”", "12 3.5% a_b don't.*** rock'n'roll's", "word.,! (ab) ###", " \n\t", ""]


@pytest.fixture(autouse=True)
def _workers(spark):
    workers_import_package(spark)


@lru_cache
def _library():
    return Tokenizer.from_file(default_tokenizer())


def _library_ids(text):
    return _library().encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_equal_the_librarys(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    rng = random.Random(6)
    texts = ODD_TEXTS + ["".join(rng.choice("abcZ' .,é1*ß\n|") for _ in range(80)) for _ in range(300)]
    for text in texts:
        assert np.frombuffer(encode(text, path), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_token_files_round_trip(spark, tmp_path):
    rows = [*enumerate(ODD_TEXTS, -3), (None, "no id"), (90, None), (90, "again"), (50, "long text " * 3000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("start", F.lit("clash"))
    parts = token_files.write_token_files(docs, str(tmp_path / "t"), default_tokenizer(), part_tokens=20)
    got = sorted(token_files.read_token_files(parts).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: -math.inf if i is None else i)
    at = 0
    for r in got:
        ids = np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        assert r["start"] == at and ids[-1] == 1
        assert any(i == r["doc_id"] and _library_ids(t) == ids[:-1] for i, t in rows)
        at += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), str(tmp_path / "e"), default_tokenizer())).count() == 0


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}", t) for i, t in enumerate(["<p>é</p>", "same", "same", None, "", "x" * 200_000, "\r\n\r\nWARC/1.1"])]
    rows += [(-5, None, "same"), (9, "http://b\r\nX: y", "other"), (None, "http://c", "same"), (2, "http://again", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("sha", F.lit(0))
    got = warc.read_archives(warc.write_archives(pages, str(tmp_path / "w"))).collect()
    assert len(got) == len(rows)
    for r in got:
        html = next(h or "" for i, _, h in rows if i == r["page_id"])
        same = [i for i, _, h in rows if (h or "") == html and i is not None]
        revisit = r["page_id"] is not None and r["page_id"] < max(same)
        assert (r["record_type"], r["refers_to"]) == (("revisit", max(same)) if revisit else ("response", None))
        assert r["payload_bytes"] == len(html.encode()) and r["payload_digest"] == warc.sha1_base32(html.encode())
        assert revisit or bytes(r["payload"]) == html.encode()


def test_small_payloads_are_stored_each_time(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(pages, str(tmp_path / "w"), min_revisit_bytes=3)).collect()
    assert [r["record_type"] for r in got] == ["response"] * 2


def test_damaged_archives_are_reported():
    good = warc.make_record(1, "http://a", b"payload", None, "2024-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(good * 3)))) == 3
    bad = zlib.decompress(good, 31).replace(b"payload", b"pay1oad")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    for data in (good[:-9], good + b"rubbish", packer.compress(bad) + packer.flush()):
        with pytest.raises(warc.ArchiveError):
            list(warc.read_records(io.BytesIO(data)))


def test_local_search_saves_a_sequence():
    lengths = [6, 5, 5, 4, 4, 4, 2]  # best fit needs four sequences of 10, three are enough
    start = [[0, 3], [1, 4], [2, 5], [6]]
    after = packing.local_search(start, lengths, 10)
    assert len(after) == 3 and sorted(i for s in after for i in s) == list(range(7))


def test_local_search_goes_on_behind_sequences_that_cannot_be_improved():
    lengths = [3000] * 12 + [1638] * 600 + [1229] * 1200  # 1638 + 1229 + 1229 fill a sequence
    start = packing.best_fit(lengths, 4096)
    after = packing.local_search(start, lengths, 4096)
    assert len(after) == 612 and sorted(i for s in after for i in s) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in s) <= 4096 for s in after)


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(9)
    texts = [*ODD_TEXTS, None, *(" ".join(rng.choice(["cat", "dog."]) for _ in range(rng.randrange(1, 400))) for _ in range(300)), "long " * 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("length", F.lit("clash"))
    rows = packing.pack(packing.token_pieces(docs, default_tokenizer(), capacity=256), capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in pieces), "<u4").tolist()
        assert ids == [*_library_ids(text), 1]
        assert [r["start"] for r in pieces] == [256 * k for k in range(len(pieces))]
    for held in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(held)))
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 256) + 1
    assert packing.pack(packing.token_pieces(docs.limit(0), default_tokenizer())).count() == 0


def test_words_with_accents_skip_the_slow_part_of_the_library(monkeypatch):
    library = Tokenizer.from_file(default_tokenizer())
    words = WordIds(library)
    letters = [c for c in map(chr, range(0x80, 0x130)) if c.isalpha() and c.islower()]
    # invented words, one with each letter, alone and before a mark
    invented = [f"{a}{c}{b}" for c in letters for a, b in (("", ""), ("st", "ro"), ("", "."))]
    right = [np.array(library.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in invented]
    asked = []
    monkeypatch.setattr(words, "library", lambda word: asked.append(word) or np.array(library.encode(word, add_special_tokens=False).ids, "<u4").tobytes())
    assert [words[w] for w in invented] == right and asked == ["."]


def test_packing_of_equal_rows_and_null_lengths(spark):
    pieces = spark.createDataFrame([(1, 5)] * 50 + [(2, None)], "doc_id long, length long")
    rows = packing.pack(pieces, capacity=10, group_rows=20).collect()
    assert len(rows) == 51 and len({r["sequence_id"] for r in rows}) <= 28


TREE = {"big": (1.0, {"en": 1.0, "de": 1.0}), "small": (1.0, {"en": 3.0, "*": 1.0})}


def test_shortages_go_to_siblings_before_others():
    room = {("big", "en"): 1000, ("big", "de"): 10, ("small", "en"): 1000, ("small", "*"): 1000}
    got = mixing.share_out(400, TREE, room)
    assert got == pytest.approx({("big", "en"): 190, ("big", "de"): 10, ("small", "en"): 150, ("small", "*"): 50})
    room[("big", "en")] = 50  # now the whole branch is short
    got = mixing.share_out(400, TREE, room)
    assert got == pytest.approx({("big", "en"): 50, ("big", "de"): 10, ("small", "en"): 255, ("small", "*"): 85})


@pytest.mark.parametrize("epochs", [1, 3])
def test_mixture_reaches_its_targets(spark, epochs):
    rng = random.Random(10)
    rows = [(i, rng.choice(["big"] * 5 + ["small"]), rng.choice(["en", "de", "fr", None]), rng.randrange(0, 50)) for i in range(3000)]
    rows += [(5000, None, "en", 9), (5001, "none", "en", 9), (None, "big", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, kind string, lang string, n int").withColumn("_leaf", F.lit(1)).withColumn("_size", F.lit(1))
    got = mixing.mix(docs, TREE, [F.col("kind"), F.col("lang")], F.coalesce("n", F.lit(0)), max_epochs=epochs, budget_share=0.5)
    got = got.collect()
    leaf = lambda kind, lang: (kind, lang if lang in TREE[kind][1] else "*")
    room, total = dict.fromkeys(mixing.leaf_paths(TREE), 0), 0
    for _, kind, lang, n in rows:
        if kind in TREE and leaf(kind, lang) in room:
            room[leaf(kind, lang)] += n or 0
            total += n or 0
    want = mixing.share_out(0.5 * total, TREE, {k: v * epochs for k, v in room.items()})
    for path, tokens in want.items():
        taken = sum(r["n"] or 0 for r in got if leaf(r["kind"], r["lang"]) == path)
        assert tokens - 60 * epochs < taken <= tokens + 1
    assert len({(r["doc_id"], r["epoch"]) for r in got}) == len(got)
    again = mixing.mix(docs.repartition(7), TREE, [F.col("kind"), F.col("lang")], F.coalesce("n", F.lit(0)), max_epochs=epochs, budget_share=0.5)
    assert {(r["doc_id"], r["epoch"]) for r in again.collect()} == {(r["doc_id"], r["epoch"]) for r in got}
    assert mixing.mix(docs.limit(0), TREE, [F.col("kind"), F.col("lang")], F.col("n")).count() == 0


def test_every_source_has_its_own_share(spark, tmp_path):
    sizes = {"src0": 400, "s1": 200, "s\n2": 50, "*": 50, None: 50, **{f"s{i}": 50 for i in range(3, 7)}, "short": 10}
    rows = [(s, "en") for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, "a b c d e f g h i j", lang, s) for i, (s, lang) in enumerate(rows)], f"{DOCS}, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    taken = {r["source"]: r["count"] for r in queries.mix_sources(spark, str(tmp_path)).groupBy("source").count().collect()}
    # 7680 words: a third for the crawled source; of the rest 200 for the short one, the others share what it leaves
    assert taken == {s: {"src0": 256, "short": 20}.get(s, 61) for s in sizes}


def test_words_are_counted(spark):
    texts = spark.createDataFrame([(None,), ("",), (" \n",), (" a  b\tc ",)], "t string")
    assert [r[0] for r in texts.select(mixing.word_count(F.col("t"))).collect()] == [0, 0, 0, 3]


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("a.net", "", "allow"), (None, "/", "block"), ("b.net", "/x", None)]


def _plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if h and v and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_url_rules_match_brute_force(spark):
    rng = random.Random(11)
    hosts = ["com", "example.com", "WWW.example.com", "x.www.example.com", "notexample.com", "a.net", "b.a.net", "net", "org", "a..net", ""]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/5', '/es/', '/es', '?a=/en/', '#x'])}" for _ in range(400)]
    urls += [None, "", "no url", "http://", "x://y://z.com/", "http://a.com/\nen/"] + ["https://example.com/en/1"] * 300
    pages = spark.createDataFrame([*enumerate(urls), (None, "http://a.com/")], "page_id long, url string").withColumn("host", F.lit(1))
    got = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        url = "http://a.com/" if r["page_id"] is None else urls[r["page_id"]]
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == _plain_verdict(url), url
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, "host string, path string, verdict string")).count() == 0


@pytest.mark.parametrize("lists", [1, 6])
def test_near_vectors_match_brute_force(spark, lists):
    rng = np.random.default_rng(12)
    base = rng.normal(size=(150, 20))
    near = base[:60] + rng.normal(size=(60, 20)) * np.linspace(0.05, 0.5, 60)[:, None]
    crowd = base[70] + rng.normal(size=(40, 20)) * 0.2
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate([base, near, crowd, base[:5], base[:5] * 3]).astype(np.float32))]
    odd = [None, [0.0] * 20, [math.nan] + [1.0] * 19, [math.inf] + [1.0] * 19, [None] + [1.0] * 19, []]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1][:7], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("codes", F.lit(1))
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(vectors, lists=lists).collect()}

    good = {i: (np.array(v + [0.0] * (20 - len(v)), float), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    linked = [
        (a, b)
        for a, b in itertools.combinations(good, 2)
        if good[a][1] == good[b][1] and good[a][0] @ good[b][0] / np.linalg.norm(good[a][0]) / np.linalg.norm(good[b][0]) >= 0.93
    ]
    comp = {r[0]: r[0] for r in rows}
    for _ in range(20):
        for a, b in linked:
            comp[a] = comp[b] = min(comp[a], comp[b])
    count = {i: sum(i in link for link in linked) for i in comp}
    assert got == {i: (count[i], comp[i], comp[i] == i) for i in comp}


def test_near_vectors_of_an_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
