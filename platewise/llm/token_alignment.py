"""Alignment of two tokenizers over a corpus: which token of one covers which token of the other.

Both tokenizers cut the same bytes. Where a token of each ends at the same place, both cut
the text there, which gives groups of tokens that cover the same bytes. Two tokens are
linked if their bytes overlap. How many documents link a pair of ids tells which tokens
of the two vocabularies stand for each other.

Tokens lie in Arrow arrays: lists are flattened, byte ends are sums within each document,
and a hash join on (document, end) finds the shared ends. The counts of pairs are merged by
Spark and written to sorted files, which tasks map into memory to look their pairs up.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platewise.llm.files import create, mapped
from platewise.llm.support import shuffle_partitions
from platewise.llm.tokens import WordCache
from platewise.session import materialize, work_folder

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are aligned in chunks of about so many bytes, and pairs counted in tables of so many rows.
CHUNK_BYTES = 1_000_000
COUNTED_ROWS = 4_000_000

_LOOSE_SPACE = re.compile(r"\s | \s|\A | \Z")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary"
_ALIGNED_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string()), ("pairs", pa.binary())]
)


def default_vocabularies() -> tuple[str, str]:
    """Byte-level and piece vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


class TwoTokenizers(WordCache):
    """Word -> its ids in both vocabularies, each as 32-bit integers; None if a vocabulary does not give the word's bytes back.

    The word stands behind a space. No token of either vocabulary goes on from one word into
    the space before the next, so the ids of a text are those of its words in a row.
    """

    def __init__(self, byte_ranks: str, piece_model: str):
        super().__init__()
        with open(byte_ranks, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bytes_ = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.piece_bytes = [
            bytes.fromhex(m[1]) if (m := _BYTE_PIECE.fullmatch(name)) else name.replace("▁", " ").encode() for name in names
        ]
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.sizes = pa.array(sizes), pa.array([len(b) for b in self.piece_bytes], pa.int64())
        self.names = tuple(pa.array([str(i) for i in range(len(s))]) for s in self.sizes)

    def make(self, word: str) -> tuple[bytes, bytes] | tuple[None, None]:
        return self.cut([word])[0]

    def cut(self, words: list[str]) -> list[tuple[bytes, bytes] | tuple[None, None]]:
        out = []
        for word, b in zip(words, self.pieces.encode(words, num_threads=1)):
            line = f" {word}"
            if b"".join(map(self.piece_bytes.__getitem__, b)) == line.encode():
                out.append((array("i", self.bytes_.encode_ordinary(line)).tobytes(), array("i", b).tobytes()))
            else:
                out.append((None, None))
        return out

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """The ids of a space and ``text`` in both vocabularies; none if ``text`` is null, empty or not given back."""
        if not text:
            return b"", b""
        words = _BETWEEN_WORDS.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
        new = [w for w in set(words) if w not in self and w not in self.older and len(w) < 100]
        for word, ids in zip(new, self.cut(new)):  # the libraries are faster on many words at once
            self.remember(word, ids)
        a, b = zip(*map(self.__getitem__, words))
        return (b"", b"") if None in a else (b"".join(a), b"".join(b))


@lru_cache(maxsize=2)
def _tokenizers(byte_ranks: str, piece_model: str) -> TwoTokenizers:
    return TwoTokenizers(byte_ranks, piece_model)


def _ends(tokens: pa.ListArray, sizes: pa.Array, name: str) -> pa.Table:
    """(at, ``name``): the id of every token, with its document's number and its byte end there in one key."""
    ids, document = tokens.flatten(), pc.list_parent_indices(tokens)
    running = pc.cumulative_sum(sizes.take(ids))
    before = pa.array(np.concatenate([[0], running.to_numpy()])[tokens.offsets.to_numpy()[:-1]])
    end = pc.subtract(running, before.take(document))
    return pa.table({"at": pc.add(pc.shift_left(document.cast(pa.int64()), 40), end), name: ids})


def _joined(ids: pa.Array, names: pa.Array, last: np.ndarray) -> pa.Array:
    """The ids of each group, comma-joined; ``last`` marks the last token of a group."""
    offsets = np.concatenate([[0], np.flatnonzero(last) + 1]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), names.take(ids)), ",")


def align(a: pa.ListArray, b: pa.ListArray, both: TwoTokenizers) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Table]:
    """Groups and links of documents whose tokens ``a`` and ``b`` cover the same bytes.

    Returns the number of groups and links of each document, its groups as text, and the table
    (document, a, b) of all links in the order of the text.
    """
    ends = _ends(a, both.sizes[0], "a").join(_ends(b, both.sizes[1], "b"), "at", join_type="full outer", use_threads=False)
    ends = ends.take(pc.sort_indices(ends["at"])).combine_chunks()
    document = ends["at"].to_numpy() >> 40
    own_a, own_b = (ends[side].is_valid().to_numpy() for side in "ab")
    shared = own_a & own_b
    groups, links = (np.bincount(d, minlength=len(a)) for d in (document[shared], document))
    texts = pc.binary_join_element_wise(
        _joined(ends["a"].drop_null().combine_chunks(), both.names[0], shared[own_a]),
        _joined(ends["b"].drop_null().combine_chunks(), both.names[1], shared[own_b]),
        "|",
    )
    offsets = pa.array(np.concatenate([[0], np.cumsum(groups)]).astype(np.int32))
    # between two ends, one token of each vocabulary goes on to its own end
    linked = pa.table({"document": document, "a": pc.fill_null_backward(ends["a"]), "b": pc.fill_null_backward(ends["b"])})
    return groups, links, pc.binary_join(pa.ListArray.from_arrays(offsets, texts), ";"), linked


def _packed(pairs: np.ndarray, repeats: np.ndarray) -> bytes:
    """Ascending pairs as steps, with their repeats, byte plane by byte plane."""
    steps = np.stack([np.diff(pairs, prepend=0), repeats]).astype("<u4")
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    if not packed:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    size = int.from_bytes(packed[:4], "little")
    planes = np.frombuffer(pa.decompress(packed[4:], size * 8, "zstd", asbytes=True), np.uint8)
    steps, repeats = np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").reshape(2, -1).astype(np.int64)
    return np.cumsum(steps), repeats


def _aligned(paths: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*paths)
        for batch in batches:
            ids, coded, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                coded.append(both.encode(text.as_py()))
                size += sum(map(len, coded[-1]))
                if size > 4 * CHUNK_BYTES:
                    yield rows(ids, coded, both)
                    ids, coded, size = [], [], 0
            if ids:
                yield rows(ids, coded, both)

    def rows(ids: list[int | None], coded: list[tuple[bytes, bytes]], both: TwoTokenizers) -> pa.RecordBatch:
        lists, sizes = [], []
        for side in zip(*coded):
            sizes.append(np.array([len(c) // 4 for c in side]))
            offsets = np.concatenate([[0], np.cumsum(sizes[-1])]).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(side), np.int32))))
        groups, links, texts, linked = align(*lists, both)
        digests = [hashlib.sha256(t.as_buffer()).hexdigest() if n else "" for t, n in zip(texts, sizes[0])]
        pair = pc.add(pc.multiply(linked["a"].cast(pa.int64()), len(both.sizes[1])), linked["b"].cast(pa.int64()))
        held = pa.table({"document": linked["document"], "pair": pair}).group_by(["document", "pair"], use_threads=False)
        held = held.aggregate([([], "count_all")]).sort_by([("document", "ascending"), ("pair", "ascending")])
        pairs, repeats = held["pair"].to_numpy(), held["count_all"].to_numpy()
        cuts = np.searchsorted(held["document"].to_numpy(), np.arange(len(ids) + 1))
        packed = [(b - a).item().to_bytes(4, "little") + _packed(pairs[a:b], repeats[a:b]) if b > a else b"" for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip([ids, *sizes, groups, links, digests, packed], _ALIGNED_SCHEMA)], schema=_ALIGNED_SCHEMA
        )

    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each pair is linked, in parts that Spark adds up."""

    def count(held: list[np.ndarray]) -> pa.RecordBatch:
        counts = pa.table({"pair": np.concatenate(held)}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
        return counts.combine_chunks().to_batches()[0].rename_columns(["pair", "n"])

    held, size = [], 0
    for packed in (p for batch in batches for p in batch.column(0) if len(p.as_py())):
        held.append(_unpacked(packed.as_py())[0])
        size += len(held[-1])
        if size > COUNTED_ROWS:
            yield count(held)
            held, size = [], 0
    if held:
        yield count(held)


def _count_files(folder: str):
    """Writes ascending pairs and their values to a file each; one row tells where they are and the first pair."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: list = []
        for batch in batches:
            if batch.num_rows and not files:
                first, files = batch.column(0)[0], [create(folder, suffix) for suffix in (".pairs", ".values")]
            for (_, out), column in zip(files, batch.columns):
                out.write(column.to_numpy().astype("<i8").tobytes())
        if files:
            for _, out in files:
                out.close()
            names = [pa.array([address]) for address, _ in files]
            yield pa.RecordBatch.from_arrays([pa.array([first.as_py()]), *names], ["first", "pairs", "counts"])

    return write


def _summed(files: list[tuple[int, str, str]]):
    """Per document: its links that are the best of their first id, and the counts of all its links."""
    firsts = np.array([f[0] for f in files], np.int64)

    def sums(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        unpacked = [_unpacked(p) for p in packed]
        document = np.repeat(np.arange(len(packed)), [len(pairs) for pairs, _ in unpacked])
        pairs, repeats = (np.concatenate(x) for x in zip(*unpacked))
        order = np.argsort(pairs)
        pairs, values = pairs[order], np.empty(len(pairs), np.int64)
        cuts = [*np.searchsorted(pairs, firsts), len(pairs)]
        for (_, keys, counts), a, b in zip(files, cuts, cuts[1:]):
            if b > a:
                values[a:b] = mapped(counts, "<i8")[np.searchsorted(mapped(keys, "<i8"), pairs[a:b])]
        best, total = np.zeros(len(packed), np.int64), np.zeros(len(packed), np.int64)
        np.add.at(best, document[order], (values & 1) * repeats[order])
        np.add.at(total, document[order], (values >> 1) * repeats[order])
        return best, total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column("n_links").to_numpy())
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + COUNTED_ROWS)))
                part = batch.slice(at, end - at)
                columns = [*part.columns[:-1], *map(pa.array, sums(part.column("pairs").to_pylist()))]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:-1], "n_best", "count_sum"])
                at = end

    return run


def align_tokenizers(docs: DataFrame, byte_ranks: str, piece_model: str) -> DataFrame:
    """How two tokenizers cut each text of ``docs`` (``doc_id``, ``text``), and which of their ids stand for each other.

    A space goes before every text. Returns for each row doc_id, the numbers of tokens ``n_a`` and
    ``n_b``, of groups between places where both cut (``n_groups``) and of overlapping token pairs
    (``n_links``), ``n_best``: links whose pair of ids no other pair of the same first id beats in the
    number of documents that link it, ``count_sum``: the sum of those numbers over all links, and
    ``groups_sha256``: the digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that a vocabulary does not give back byte for byte, count as
    without tokens: all numbers are 0 and the digest is an empty string. Rows that share an id, or
    have none, are documents of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = materialize(rows.mapInArrow(_aligned((byte_ranks, piece_model)), _ALIGNED))
    n_pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size()
    counts = aligned.select("pairs").mapInArrow(_counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # an id has at most as many pairs as the other vocabulary has ids
    highest = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / n_pieces)))
    value = F.col("n") * 2 + (F.col("n") == highest).cast("long")
    ordered = counts.select("pair", value.alias("value")).repartitionByRange(shuffle_partitions(spark), "pair").sortWithinPartitions("pair")
    files = materialize(ordered.mapInArrow(_count_files(work_folder(spark, "pairs")), "first long, pairs string, counts string"))
    listed = sorted(tuple(f) for f in files.collect())  # at most one for each shuffle partition
    return aligned.mapInArrow(_summed(listed), _ALIGNED.replace("pairs binary", "n_best long, count_sum long"))
