"""Token ids of a corpus in a compact binary form, in document order.

A file holds blocks of consecutive documents. Within a block, ids are replaced by their
frequency rank there, so that common ids are small numbers, and each number takes one to
four bytes. The byte counts stand apart, two bits per number, in control bytes: a decoder
turns each control byte into four lengths by a table and finds every number at once with
NumPy. Blocks are rows of a Parquet table, which gives atomic commits when executors are
lost and works on every file system that Spark can write.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from isoforge.llm.vocab_chunks import cuts_before_space, library_encoder

# Ids after which a block is closed; only a longer document makes a longer block.
BLOCK_IDS = 1 << 21

BLOCKS = "part int, before_in_part long, n_ids long, doc_ids array<long>, doc_lengths array<long>, ids_by_rank binary, control binary, data binary"

# Byte lengths of the four numbers that a control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack_numbers(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of unsigned 32-bit numbers."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = np.zeros((-(-len(values) // 4), 4), np.uint8)
    quads.reshape(-1)[: len(values)] = extra
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def unpack_numbers(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers packed by ``pack_numbers``."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    values = raw[at].astype(np.uint32)
    for k in range(1, 4):
        longer = np.nonzero(lengths > k)[0]
        values[longer] |= raw[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def pack_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids by descending frequency, control bytes, data bytes) of a block. Ids are places in a
    vocabulary, so they are counted without sorting them."""
    counts = np.bincount(ids)
    distinct = np.nonzero(counts)[0]
    by_rank = distinct[np.argsort(-counts[distinct], kind="stable")]
    rank = np.zeros(len(counts), np.uint32)
    rank[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    return by_rank.astype("<u4").tobytes(), *pack_numbers(rank[ids])


def unpack_block(ids_by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(ids_by_rank, "<u4")[unpack_numbers(control, data, n)]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, close it with ``end_id`` and write all ids to ``path`` in
    ascending id order.

    A null or empty text holds only the end id. Documents without an id come first; those
    with the same id are ordered by text. An empty table writes a table without blocks.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_file, cuts_before_space)
        part, before = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = [part, before, len(ids), names, [len(h) for h in held], *pack_block(ids)]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            ids, ends = encoder.encode(batch.column(1))
            for row, name in enumerate(batch.column(0).to_pylist()):
                names.append(name)
                held.append(np.append(ids[ends[row] : ends[row + 1]], end_id).astype(np.uint32))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield close()
                    names, held, size, before = [], [], 0, before + size
        if held:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(kernel, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it),
    n_tokens, ids (little-endian unsigned 32-bit)."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = unpack_block(b["ids_by_rank"], b["control"], b["data"], b["n_ids"]).astype("<u4")
                lengths = np.array(b["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([b["part"]] * n, pa.int32()),
                        pa.array(b["doc_ids"], pa.int64()),
                        pa.array(b["before_in_part"] + ends - lengths),
                        pa.array(lengths),
                        pa.array([ids[e - k : e].tobytes() for e, k in zip(ends, lengths, strict=True)], pa.binary()),
                    ],
                    names=["part", "doc_id", "within", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(BLOCKS).parquet(path)
    docs = blocks.mapInArrow(kernel, "part int, doc_id long, within long, n_tokens long, ids binary")
    # One row per task that wrote the files: small enough to order in one task and to broadcast.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    return docs.join(F.broadcast(starts), "part").select("doc_id", (F.col("part_start") + F.col("within")).alias("start"), "n_tokens", "ids")
