"""Best-fit packing of tokenised documents into sequences, planned on a length histogram.

Best-fit decreasing needs only how many pieces there are of each length, and there are at
most ``capacity`` lengths. The plan is therefore made from counts, whatever the number of
documents: bins with the same free space are kept as ranges of sequence numbers, and one
step places all pieces of a length that such a range can take. Pieces then take the planned
slots by their rank within their length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoforge.llm.ranks import rank_within
from isoforge.llm.store import settle
from isoforge.llm.vocab_chunks import cuts_at_space, library_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first_rank long, n long, per_bin long, first_sequence long, offset long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text, close it with ``end_id`` and cut it into pieces of at most
    ``capacity`` ids: (doc_id, piece, start, length, ids_crc32). A null or empty text is
    one piece holding the end id."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_file, cuts_at_space, lower=True)
        for batch in batches:
            ids, ends = encoder.encode(batch.column(1))
            rows: list[tuple[int, int, int, int, int]] = []
            for row in range(batch.num_rows):
                own = np.append(ids[ends[row] : ends[row + 1]], end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    rows.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)), *(pa.array(table[:, i]) for i in (2, 3, 4))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(kernel, PIECES)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``{length: how many}``.

    Each row (length, first_rank, n, per_bin, first_sequence, offset) says: the ``n`` pieces
    of this length from ``first_rank`` on go, ``per_bin`` side by side, into consecutive
    sequences from ``first_sequence`` on, starting at ``offset`` there.
    """
    free: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    plan = []
    opened = 0

    def put(space: int, first: int, bins: int) -> None:
        if space and bins:
            if space not in free:
                free[space] = []
                bisect.insort(sizes, space)
            free[space].append((first, bins))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                space = sizes[at]
                first, bins = free[space].pop()
                if not free[space]:
                    del free[space], sizes[at]
            else:
                space, first, bins = capacity, opened, -(-left // (capacity // length))
                opened += bins
            per_bin = min(space // length, left)
            used = min(bins, left // per_bin)
            plan.append((length, rank, used * per_bin, per_bin, first, capacity - space))
            put(space - per_bin * length, first, used)
            put(space, first + used, bins - used)
            rank += used * per_bin
            left -= used * per_bin
    return plan


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table with a ``length`` column (1 to
    ``capacity``), filling as few sequences as best-fit decreasing needs, without gaps.

    ``order`` ranks pieces of one length; ties take slots in any order. An empty table
    stays empty. The plan that is broadcast depends on the distinct lengths, not on the
    number of rows.
    """
    spark = pieces.sparkSession
    ranked = rank_within(pieces, "length", order)
    counts = {int(r["length"]): int(r["count"]) for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(best_fit_plan(counts, capacity), PLAN)
    slot = F.col("rank") - F.col("first_rank")
    inside = (ranked["length"] == plan["length"]) & (F.col("rank") >= F.col("first_rank")) & (slot < F.col("n"))
    return (
        ranked.join(F.broadcast(plan), inside)
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(slot / F.col("per_bin")))
        .withColumn("offset", F.col("offset") + (slot % F.col("per_bin")) * plan["length"])
        .select(*[ranked[c] for c in pieces.columns], "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise and pack whole documents: one row per piece with its place.

    Only documents longer than ``capacity`` are cut. Rows repeated in the input are packed
    as often as they occur; rows without an id are packed too.
    """
    pieces = settle(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), "pieces")
    return pack(pieces, capacity, ["doc_id", "piece"])
