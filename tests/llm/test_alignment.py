"""Alignment of two tokenizers against a plain version that compares all tokens of a text."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from platewise.llm import token_alignment
from platewise.llm.support import workers_import_package
from platewise.llm.tokens import CACHE_BYTES, WordCache

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(autouse=True)
def _workers(spark):
    workers_import_package(spark)


def _letters_to_bytes():
    """The byte that each letter of the byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _spans(parts):
    out, at = [], 0
    for part in parts:
        out.append((at, at + len(part)))
        at += len(part)
    return out


def _align_all(docs):
    a_tok, b_tok = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(f"{FOLDER}/piece_bpe_32k.model")
    a_tok.encode_special_tokens = True
    byte_of, rows, counts = _letters_to_bytes(), [], Counter()
    for doc_id, text in docs:
        line = f" {text}".encode()
        a = a_tok.encode(line.decode(), add_special_tokens=False).ids if text else []
        b = b_tok.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in a_tok.id_to_token(i)) for i in a]
        names = [b_tok.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if n[:3] == "<0x" and len(n) == 6 else n.replace("\u2581", " ").encode() for n in names]
        if not text or b"".join(a_bytes) != line or b"".join(b_bytes) != line:
            rows.append((doc_id, [], [], [], []))
            continue
        sa, sb = _spans(a_bytes), _spans(b_bytes)
        links = [(a[i], b[j]) for i, x in enumerate(sa) for j, y in enumerate(sb) if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({e for _, e in sa} & {e for _, e in sb})
        groups = [
            ",".join(str(i) for i, (_, e) in zip(a, sa) if low < e <= cut) + "|" + ",".join(str(i) for i, (_, e) in zip(b, sb) if low < e <= cut)
            for low, cut in zip([0, *cuts], cuts)
        ]
        counts.update(set(links))
        rows.append((doc_id, a, b, groups, links))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (
            *(doc_id, len(a), len(b), len(groups), len(links)),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
            sum(counts[x] == best[x[0]] for x in links),
            sum(counts[x] for x in links),
        )
        for doc_id, a, b, groups, links in rows
    ]


def test_alignment_equals_comparing_all_tokens(spark, monkeypatch):
    rng = random.Random(4)
    words = ["the", "Vi\u00e8le", "eaux.", "it's", "don't", "42", "3.14", "\u4e2d\u6587", "\U0001f600", "x\ny", "\n", "\t", "", "a\u0301", "re-run", "\ufb01n", "\u00a0"]
    texts = [" ".join(rng.choices(words, k=n)) for n in (1, 1, 2, 3, 5, 8, 20, 60, 200) for _ in range(6)]
    texts += [None, "", " ", "  ", " a", "a ", "a  b", "\n b", "b \n  c", "\u2581", "a\u2581b", "<|endoftext|>", "<s> </s> <unk>", "<0x41>", "\x00 \x1c x", "e" * 3000]
    texts += [texts[3]] * 5
    docs = list(enumerate(texts)) + [(None, "the end"), (3, "the end")]
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 500)
    rows = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, pairs string").repartition(3)
    got = token_alignment.align_tokenizers(rows, *token_alignment.default_vocabularies())
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_align_all(docs), key=str)


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(docs, *token_alignment.default_vocabularies()).count() == 0


def test_remembered_words_stay_within_their_bytes():
    class Doubled(WordCache):
        def make(self, word):
            made.append(word)
            return word.encode() * 2

    made = []
    cache = Doubled(limit=30_000)
    for i in range(5_000):
        assert cache[f"word{i}"] == b"word%d" % i * 2 and cache["often"] == b"often" * 2
    assert len(cache) + len(cache.older) < 400 and made.count("often") == 1
    assert cache["long" * 1000] and "long" * 1000 not in cache


def test_both_ids_of_a_word_are_remembered_as_long_as_one():
    assert token_alignment.TwoTokenizers(*token_alignment.default_vocabularies()).limit == CACHE_BYTES
