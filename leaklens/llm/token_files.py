"""Tokenised collections on disk: frequency-ranked ids in a byte-aligned code.

A file set is a Parquet dataset of blocks.  Each block holds a run of documents in
id order and decodes by itself:

* ``table``: the block's token ids (unsigned 32-bit, little-endian), most frequent first;
* ``control``: two bits per token, four tokens to a byte, lowest bits first: bytes of its rank less one;
* ``data``: the ranks' bytes, little-endian, without leading zeros.

The control bytes stand apart, so that one table lookup gives the lengths of four
tokens and whole blocks decode with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaklens.llm.arrow_text import SLICE_BYTES
from leaklens.llm.tokens import encoded

BLOCKS = (
    "part int, block int, first_token bigint, n_tokens bigint, ids array<bigint>, sizes array<int>, "
    "table binary, control binary, data binary"
)
#: Ids up to this one are counted in one array.
COUNTED = 1 << 22
#: For every control byte, the byte lengths of its four tokens.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(table, control, data) of a run of token ids."""
    values, code = ids, ids
    if len(ids) and ids.max() > COUNTED:  # ids of no usual vocabulary are numbered first
        values, code = np.unique(ids, return_inverse=True)
    count = np.bincount(code)
    known = np.flatnonzero(count)
    order = known[np.argsort(-count[known], kind="stable")]
    rank = np.empty(len(count), "<u4")
    rank[order] = np.arange(len(order))
    ranks = rank[code]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    quads = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    quads[: len(ids)] = extra
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    table = order if values is ids else values[order]
    return table.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(table: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids that ``encode_ids`` was given; ``n`` is their number."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(sizes) - sizes
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = raw[starts].astype(np.int64)
    for more in (1, 2, 3):
        longer = np.flatnonzero(sizes > more)
        ranks[longer] |= raw[starts[longer] + more].astype(np.int64) << 8 * more
    return np.frombuffer(table, "<u4")[ranks]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Tokenise every text and write the files, in ascending order of ``key``, to ``path``.

    ``tokenizer`` is the definition (JSON text) of a tokenizer that drops white
    space; ``end_id`` closes every document.  A null text counts as empty; a null key
    comes first; rows that repeat a key follow each other in order of their texts.
    Tasks hold one block at a time, and Spark's own writer commits the files, so a
    lost task is simply run again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for number, (rows, ends, ids) in enumerate(encoded(batches, "text", shared.value, end_id, SLICE_BYTES)):
            sizes = np.diff(ends, prepend=0)
            row = [part, number, first, len(ids), rows.column("id").to_pylist(), sizes.tolist(), *encode_ids(ids)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), *[pa.binary()] * 3]
            names = ["part", "block", "first_token", "n_tokens", "ids", "sizes", "table", "control", "data"]
            yield pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)
            first += len(ids)

    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, summary, columns: str, key: str = "doc_id") -> DataFrame:
    """One row per document of the files at ``path``: ``key``, ``start``, ``n_tokens`` and what ``summary`` makes of its ids.

    ``start`` counts the ids of all documents before it.  ``summary`` takes a
    document's ids (a NumPy array) and returns a tuple of the values for ``columns``
    (a schema text); ``lambda ids: (ids.tolist(),)`` with ``"ids array<bigint>"`` gives the ids.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    schema = spark.createDataFrame([], f"`{key}` bigint, start bigint, n_tokens bigint, {columns}").schema

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        for batch in batches:
            for b in batch.to_pylist():
                ids = decode_ids(b["table"], b["control"], b["data"], b["n_tokens"])
                ends = np.cumsum(b["sizes"])
                first = b["part_start"] + b["first_token"]
                made = [summary(ids[e - n : e]) for e, n in zip(ends, b["sizes"], strict=True)]
                values = [b["ids"], first + ends - b["sizes"], b["sizes"], *zip(*made, strict=True)]
                yield pa.record_batch([pa.array(v, f.type) for v, f in zip(values, to_arrow_schema(schema), strict=True)], schema.names)

    return files.join(starts, "part").mapInArrow(documents, schema)
