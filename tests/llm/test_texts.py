"""Near-duplicate texts, languages, personal data and fingerprints, against plain Python versions."""

import hashlib
import itertools
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, keep_known_languages
from platewise.llm import fingerprints, language, personal_data
from platewise.llm.components import connected_components
from platewise.llm.simhash import bands_for, close_pairs, near_duplicates, simhash
from platewise.llm.support import workers_import_package

DOCS = "doc_id long, text string"


@pytest.fixture(autouse=True)
def _workers(spark):
    workers_import_package(spark)


def _smallest_reachable(nodes, linked):
    """Component of each node by repeated merging."""
    comp = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(comp[a], comp[b])
            changed |= comp[a] != low or comp[b] != low
            comp[a] = comp[b] = low
    return comp


def test_components_of_chains_stars_and_repeated_links(spark):
    rng = random.Random(3)
    links = [(i + 1, i) for i in range(100, 160)] + [(0, i) for i in range(1, 40)] + [(5, 5), (200, 201), (201, 200)]
    links += [(rng.randrange(300, 340), rng.randrange(300, 340)) for _ in range(30)]
    rows = connected_components(spark.createDataFrame(links, "child long, parent long")).collect()
    want = _smallest_reachable({n for link in links for n in link}, links)
    assert {r["node"]: r["component"] for r in rows} == {n: c for n, c in want.items() if n != c}
    assert connected_components(spark.createDataFrame([], "child long, parent long")).count() == 0


def _simhash_bit_by_bit(text, k):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_its_definition():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one two three four", "É\xa0É a\x0bb \x1cc D", "x " * 300]
    texts += [" ".join(rng.choice(["The", "cat", "sat", "É", "on"]) for _ in range(n)) for n in (3, 5, 40, 400)]
    for text in texts:
        assert simhash(text, 4) == _simhash_bit_by_bit(text, 4), text


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_planes_find_every_close_pair(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 1 << 63, 130, dtype=np.uint64)
    near = prints[:60].copy()
    for i in range(60):
        for b in rng.choice(64, i % 9, replace=False):
            near[i] ^= np.uint64(1 << int(b))
    prints = np.concatenate([prints, near])
    query, held = close_pairs(prints, prints[:70], radius)
    want = {(i, j) for i in range(70) for j in range(len(prints)) if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}
    assert set(zip(query.tolist(), held.tolist())) == want


def test_more_bands_for_more_documents():
    assert bands_for(1000, 4) == 5 and 5 < bands_for(10**9, 4) <= bands_for(10**11, 4)


def _varied_texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(500)]
    base = [" ".join(rng.choice(words) for _ in range(200)) for _ in range(20)]
    texts = list(base)
    for text in base[:8]:
        for cut in (1, 2, 3, 60):
            texts.append(" ".join(text.split()[cut:]))
    return texts + [base[3]] * 40 + [None, "", " ", "short", "Short"]


def test_near_duplicates_match_brute_force(spark):
    texts = _varied_texts()
    rows = [(i * 7 % 997, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("print", F.lit("clash")).withColumn("component", F.lit(1))
    got = {r["id"]: (r["print"] % (1 << 64), r["component"]) for r in near_duplicates(docs).collect()}
    prints = {i: simhash(t, 4) for i, t in rows}
    linked = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = _smallest_reachable(prints, linked)
    assert got == {i: (prints[i], want[i]) for i in prints}


def test_large_buckets_are_cut_into_blocks(spark, monkeypatch):
    from platewise.llm import simhash as module

    monkeypatch.setattr(module, "BLOCK", 4)
    test_near_duplicates_match_brute_force(spark)


def test_near_duplicates_of_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (None, "only here"), (1, None)], DOCS)
    got = sorted(((r["id"] or 0, r["component"] or 0) for r in near_duplicates(docs).collect()))
    assert got == [(0, 0), (0, 3), (1, 1), (3, 3), (3, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_a_text_without_id_links_others(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(500)}" for _ in range(400)]

    def far(a, b):
        return (simhash(" ".join(a), 4) ^ simhash(" ".join(b), 4)).bit_count()

    def changed(words):
        out = list(words)
        out[rng.randrange(len(out))] = f"x{rng.random()}"
        return out

    middle = next(w for w in iter(lambda: changed(words), None) if 0 < far(words, w) <= 4)
    end = middle
    while not (far(middle, end) <= 4 < far(words, end)):
        end = changed(end) if far(middle, end) <= 4 else middle
    docs = spark.createDataFrame([(5, " ".join(words)), (None, " ".join(middle)), (9, " ".join(end)), (None, "alone")], DOCS)
    assert sorted((r["id"] or 0, r["component"]) for r in near_duplicates(docs).collect() if r["component"]) == [(0, 5), (5, 5), (9, 5)]


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert keep_known_languages(spark, docs, "").count() == 2


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    rows = [(None, "a b"), (3, "a b"), (3, "a b"), (7, "a b"), (None, "only here"), (None, "only here"), (1, "another text")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(1, "another text"), (3, "a b"), (None, "only here")]


# invented words with endings typical of each language, made up for the test
_ENDINGS = {"aa": ["tion", "ing", "the", "ly"], "bb": ["ung", "keit", "sch", "der"], "cc": ["eux", "ment", "que", "oi"]}


def _invented(lang, rng, words):
    return " ".join("".join(rng.choice(_ENDINGS[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    train = [(i, _invented(lang, rng, 80), lang) for i, lang in enumerate(list(_ENDINGS) * 40)]
    schema = "doc_id long, text string, lang string"
    dictionaries = language.learn_dictionaries(spark.createDataFrame([*train, (900, None, "aa"), (901, "ung", None)], schema))
    assert set(dictionaries) == set(_ENDINGS) and all(len(d) <= 65_536 for d in dictionaries.values())
    fresh = [(i, _invented(lang, rng, 40).upper() + " 12!", lang) for i, lang in enumerate(list(_ENDINGS) * 30)]
    fresh += [(500, None, "und"), (501, "", "und"), (502, "12 !? _", "und"), (503, "½ ²", "und")]
    judged = spark.createDataFrame(fresh, schema).select("lang", language.identify(F.col("text"), dictionaries).alias("found")).collect()
    right = sum(r["found"]["lang"] == r["lang"] for r in judged)
    assert right >= 0.97 * len(judged)
    assert all(0 <= r["found"]["score"] <= 1 for r in judged)
    assert all(r["found"]["rejected"] for r in judged if r["lang"] == "und")
    assert not any(r["found"]["rejected"] for r in judged if r["lang"] != "und")


def test_every_labelled_text_teaches_its_words(spark):
    # invented words, one for each text
    words = ["".join(letters) for letters in itertools.product("abcdefgh", repeat=4)][:3000]
    docs = spark.createDataFrame([(i, f"common {word}", "aa") for i, word in enumerate(words)], "doc_id long, text string, lang string")
    learnt = language.learn_dictionaries(docs)["aa"].decode().split()
    assert set(learnt) == {"common", *words}


def test_words_are_counted_in_small_tables(monkeypatch):
    monkeypatch.setattr(language, "COUNTED_WORDS", 50)
    texts = [" ".join(f"{chr(97 + i % 26)}{chr(97 + j)} x" for j in range(20)) for i in range(200)]
    docs = pd.DataFrame({"lang": ["aa", "bb"] * 100, "text": texts})
    tables = list(language._count_words(iter([docs, docs])))
    assert max(map(len, tables)) < 50 + 20
    counted = pd.concat(tables).groupby(["lang", "word"])["n"].sum()
    assert len(counted) == 26 * 20 and counted.sum() == 2 * 200 * 20


def test_long_texts_in_other_languages_are_rejected(spark, monkeypatch):
    rng = random.Random(3)
    schema = "doc_id long, text string, lang string"
    train = spark.createDataFrame([(i, _invented(lang, rng, (40, 200, 1500)[i // 3 % 3]), lang) for i, lang in enumerate(list(_ENDINGS) * 200)], schema)
    dictionaries, min_lead = language.learn(train)
    fresh = [(i, _invented(lang, rng, words), lang) for words in (40, 1500) for i, lang in enumerate(list(_ENDINGS) * 20)]
    monkeypatch.setitem(_ENDINGS, "other", ["owa", "ski", "zym", "prz", "ych", "jak"])  # made up like the others, but not learnt
    fresh += [(i, _invented("other", rng, words), None) for i, words in enumerate([40, 1500, 6000] * 10)]
    judged = spark.createDataFrame(fresh, schema).select("lang", language.identify(F.col("text"), dictionaries, min_lead)["rejected"].alias("rejected"))
    rejected = {known: [r["rejected"] for r in judged.collect() if (r["lang"] is not None) == known] for known in (True, False)}
    assert sum(rejected[True]) <= 0.04 * len(rejected[True]) and sum(rejected[False]) >= 0.9 * len(rejected[False])


def test_without_labels_every_language_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.learn_dictionaries(docs) == {}
    assert docs.select(language.identify(F.col("text"), {}).alias("x")).first()["x"]["lang"] == "und"


def _luhn(digits):
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _plain_spans(text):
    """The usual spans by the plain patterns, without the short cuts of the library."""
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, text or "") if ok(m[0])]


def test_usual_personal_data_matches_the_plain_patterns(spark):
    # invented addresses and numbers, some of them broken on purpose
    texts = [None, "", "no data", "a@b.c_d@e.f x@y", "é😀 jo.e+1@ex-a.co.uk, 10.0.0.256 10.0.0.255 1.2.3.4.5.6.7.8", "4111 1111 1111 1111-4111111111111111"]
    texts += ["4111-1111-1111-1112 then 4111 1111 1111 1111.", "+1 (017) 555-7713 +1 2 +49 30 12345678 +", "007.08.09.010 and 00000255.1.1.1", "@@a@b..c@d.e"]
    rng = random.Random(4)
    texts += ["".join(rng.choice("ab1239 .@+-()_%é") for _ in range(60)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("spans", F.lit("clash"))
    judge = personal_data.fit_judge(spark)
    found = personal_data.find(docs, judge, usual="usual_", spans="all_").collect()
    for r in found:
        want = _plain_spans(r["text"])
        assert [(s["kind"], s["start"], s["end"]) for s in r["usual_"]] == want, r["text"]
        assert {(s["kind"], s["start"], s["end"]) for s in r["all_"]} >= set(want)
        assert all((r["text"] or "")[s["start"] : s["end"]] == s["match"] for s in r["all_"])


def test_judged_candidates(spark):
    judge = personal_data.fit_judge(spark)
    # invented numbers and names
    right = ["reach ann (at) example.org today", "call (030) 555-1234 now", "the 5105-1051-0510-5101 one", "was 4785380592391139 and"]
    wrong = ["version 12.10.2024", "order 20240117123456 shipped", "isbn 978-3-16-148410-0", "we met at noon. Then", "9 of 12 in 2019-2021"]
    docs = spark.createDataFrame(list(enumerate(right + wrong)), DOCS)
    found = [len(r["spans"]) for r in personal_data.find(docs, judge).orderBy("doc_id").collect()]
    assert found == [1] * len(right) + [0] * len(wrong)


def test_numbers_next_to_other_numbers(spark):
    # invented numbers
    texts = {
        "call 415-555-1234 415-555-9876 now": ["415-555-1234", "415-555-9876"],
        "call 415-555-1234 24 hours": ["415-555-1234"],
        "the (415) 555-1234 (415) 555-9876 and": ["(415) 555-1234", "(415) 555-9876"],
        "in 2001 2002 2003 2004 2005 2006 and": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = personal_data.find(docs, personal_data.fit_judge(spark)).collect()
    assert {r["text"]: [s["match"] for s in r["spans"]] for r in found} == texts


def test_spelt_out_addresses_alone_in_a_text(spark):
    # invented addresses; "at" with a plain point is ordinary prose, so it is proposed but not accepted
    forms = list(itertools.product(["(at)", " (at) ", "[at]", " at ", "@"], ["(dot)", " [dot] ", " dot ", "."]))
    docs = spark.createDataFrame([(i, f"see john{at}example{dot}org") for i, (at, dot) in enumerate(forms)], DOCS)
    found = personal_data.find(docs, personal_data.fit_judge(spark)).withColumn("proposed", F.size(personal_data.candidates(F.col("text"))))
    for r in found.collect():
        assert r["proposed"] == 1, r["text"]
        accepted = [r["text"][4:]] if forms[r["doc_id"]] != (" at ", ".") else []
        assert [s["match"] for s in r["spans"]] == accepted, r["text"]


def test_redaction_replaces_spans_by_their_kind(spark):
    docs = spark.createDataFrame([(1, "é a@b.co, +1 (017) 555-7713!"), (2, None), (3, "plain")], DOCS)
    found = personal_data.find(docs, personal_data.fit_judge(spark))
    texts = [r[0] for r in found.orderBy("doc_id").select(personal_data.redact(F.col("text"), F.col("spans"))).collect()]
    assert texts == ["é [EMAIL], [PHONE]!", None, "plain"]


def test_long_texts_are_searched_whole_and_in_proportion_to_their_length(spark):
    # invented numbers and addresses, between words, after commas, and without anything between them
    parts = ["call 415-555-1234 now", "é😀, +1 415 555 1234 or", "write to ann at example dot org or", "see a.b@example.com or", "the 5105-1051-0510-5100 one"]
    rng = random.Random(9)
    texts = [" ".join(rng.choice(parts) for _ in range(4000)), "\n".join(parts * 300), " ".join(["+1 415 555 1234"] * 200)]
    docs = spark.createDataFrame([*enumerate(texts), (3, None), (4, "")], DOCS)
    found = personal_data.find(docs, personal_data.fit_judge(spark), redacted="clean").orderBy("doc_id").collect()
    for r in found:
        assert [(s["kind"], s["start"], s["end"]) for s in r["usual"]] == sorted(_plain_spans(r["text"]), key=lambda s: (personal_data.KINDS.index(s[0]), s[1]))
        assert all(r["text"][s["start"] : s["end"]] == s["match"] for s in r["spans"])
    for r in found[:2]:
        assert len(r["spans"]) == sum(r["text"].count(p) for p in parts) and not re.search("[0-9]{3}|example", r["clean"])
    assert [r["clean"] for r in found[3:]] == [None, ""]


def test_fingerprints_tell_edited_texts_from_others(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]
    texts = [" ".join(rng.choice(words) for _ in range(n)) for n in [30, 100, 300, 1000] * 15]
    docs = spark.createDataFrame([*enumerate(texts), (100, None), (101, ""), (102, texts[0])], DOCS)
    lexicon = fingerprints.lexicon(docs)
    rows = fingerprints.edited_halves(docs).select(
        "doc_id", "text", "edited", fingerprints.fingerprint(F.col("text"), lexicon).alias("a"), fingerprints.fingerprint(F.col("edited"), lexicon).alias("b")
    )
    rows = rows.withColumn("near", fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    by_id = {r["doc_id"]: r for r in rows}
    ordered = sorted(by_id, reverse=True)
    for here, after in zip(ordered, [*ordered[1:], ordered[0]]):
        text, half = by_id[here]["text"], len(by_id[here]["text"]) // 2
        assert by_id[here]["edited"] == text[: len(text) - half] + by_id[after]["text"][:half]
    assert by_id[0]["a"] == by_id[102]["a"] and by_id[100]["near"] == 1.0
    near = [r["near"] for r in rows if r["text"]]
    assert all(0 <= x <= 1 for x in near) and sum(near) / len(near) > 0.15
    pairs = spark.createDataFrame([(by_id[i]["a"], by_id[i + 1]["a"]) for i in range(50)], "a array<int>, b array<int>")
    other = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert sum(other) / len(other) < 0.05


def test_edited_texts_with_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "abcd"), (1, "abcd"), (2, "xyz"), (None, "pq")], DOCS)
    got = sorted((r["doc_id"] or 0, r["edited"]) for r in fingerprints.edited_halves(docs).collect())
    assert got == [(0, "px"), (1, "abpq"), (1, "abpq"), (2, "xya")]
    assert hashlib.sha256(b"px").hexdigest() == spark.range(1).select(F.sha2(F.lit("px"), 256)).first()[0]
