"""Token ids in flat binary files, for training code that maps them into memory.

A part consists of three files: ``.ids`` with the token ids of its documents in a row,
as unsigned 16-bit integers where the vocabulary allows and else 32-bit; ``.offsets``
with one 64-bit integer for each document and one for the end; ``.docs`` with the 64-bit
document ids. Parts follow the order of document ids. The list of parts gives the number
of ids before each part, so a document's place in the whole is that base plus its offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from platewise.llm.files import create, mapped
from platewise.llm.support import shuffle_partitions
from platewise.llm.tokens import encode
from platewise.session import materialize

END_ID = 1
#: A part ends once it holds so many ids; this bounds what a reader without memory mapping loads.
PART_TOKENS = 64_000_000
#: Stands for a null document id in ``.docs``.
NO_ID = -(2**63)
_PARTS = "partition int, part int, ids string, offsets string, docs string, dtype string, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, part_tokens: int = PART_TOKENS) -> DataFrame:
    """Write the texts of ``docs`` (``doc_id``, ``text``) in ascending order of doc_id.

    Returns the list of parts with ``base``, the number of ids before each. ``end_id`` follows
    every document; a null text is that id alone. Null ids come first; rows that share an id
    are ordered by a hash of their text.
    """
    dtype = "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, part = TaskContext.get().partitionId(), 0
        stream, offsets, held = None, [0], []

        def close() -> pa.RecordBatch:
            stream.close()
            others = []
            for suffix, data in ((".offsets", np.array(offsets, "<u8")), (".docs", np.array(held, "<i8"))):
                name, out = create(folder, suffix)
                out.write(data.tobytes())
                out.close()
                others.append(name)
            row = [partition, part, address, *others, dtype, len(held), offsets[-1]]
            names = [c.split()[0] for c in _PARTS.split(", ")]
            types = [pa.int32(), pa.int32(), *[pa.string()] * 4, pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if stream is None:
                    address, stream = create(folder, ".ids")
                ids = np.frombuffer(encode(text.as_py(), tokenizer) + end, "<u4")
                stream.write(ids.astype(dtype).tobytes())
                offsets.append(offsets[-1] + len(ids))
                held.append(NO_ID if doc_id is None else doc_id)
                if offsets[-1] >= part_tokens:
                    yield close()
                    stream, offsets, held, part = None, [0], [], part + 1
        if stream is not None:
            yield close()

    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    parts = materialize(ordered.mapInArrow(write, _PARTS))
    # one row for each part, so a single ordered window is small
    earlier = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(parts: DataFrame) -> DataFrame:
    """(doc_id, start, ids) for every document of the parts; ``start`` counts the ids of all documents
    before it, ``ids`` is binary with little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            ids, at, docs = mapped(row["ids"], row["dtype"]), mapped(row["offsets"], "<u8"), mapped(row["docs"], "<i8")
            first = 0
            while first < len(docs):  # about a million ids at a time
                last = min(len(docs), max(first + 1, int(np.searchsorted(at, at[first] + 1_000_000))))
                own = docs[first:last]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.asarray(own), pa.int64(), mask=np.asarray(own == NO_ID)),
                        pa.array(np.asarray(at[first:last]).astype(np.int64) + row["base"]),
                        pa.array([ids[int(at[i]) : int(at[i + 1])].astype("<u4").tobytes() for i in range(first, last)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )
                first = last

    files = parts.select("ids", "offsets", "docs", "dtype", "base")
    return files.repartition(shuffle_partitions(parts.sparkSession), "ids").mapInArrow(read, "doc_id long, start long, ids binary")
