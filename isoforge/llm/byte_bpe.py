"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A text is cut into chunks that overlap. Every chunk is pre-tokenised on its own, starting
at its first character, which may lie inside a pre-token. Inside an overlap, the chunk
before and the chunk after soon agree on a boundary; from there on they split alike,
because the pattern only looks ahead. Those agreed boundaries cut the text into pieces
that are encoded independently and put together in order. The chunks of an ordinary text
are stitched by the task that reads it; those of a very long one are dealt to many tasks.
Decoding concatenates the ids' raw bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoforge.llm.store import settle

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of a chunk dealt to another task, and of one within a task, with their overlaps.
CHUNK_CHARS, OVERLAP_CHARS = 50_000, 2_000
TASK_CHUNK_CHARS, TASK_OVERLAP_CHARS = 4_000, 200


def load_ranks(path: str) -> dict[bytes, int]:
    """The rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def load_encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def boundaries(text: str, first: int, last: int, complete: bool) -> list[int]:
    """Pre-token starts of ``text`` between ``first`` and ``last``. Unless the text is
    ``complete``, its last two matches may continue beyond it and don't count."""
    import regex

    starts = [m.start() for m in regex.finditer(SPLIT_PATTERN, text)]
    starts = [*starts, len(text)] if complete else starts[:-1]
    return [s for s in starts if first <= s < last]


def stitched_pieces(text: str, chunk: int, overlap: int) -> list[str]:
    """Cut a text where neighbouring chunks agree on a pre-token boundary. It stays whole if
    some overlap holds no such boundary, as in one endless word."""
    cuts = [0]
    for at in range(0, len(text) - chunk, chunk):
        border = at + chunk
        tail = {at + s for s in boundaries(text[at : border + overlap], chunk, chunk + overlap, border + overlap >= len(text))}
        # Twice the overlap is enough to see where pre-tokens within it begin.
        head = [border + s for s in boundaries(text[border : border + 2 * overlap], 0, overlap, border + 2 * overlap >= len(text))]
        joint = next((s for s in head if s in tail), None)
        if joint is None:
            return [text]
        cuts.append(joint)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def encode_corpus(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> DataFrame:
    """One row per input row: ``id_col`` and ``ids`` (little-endian unsigned 32-bit).

    A null or empty text has no ids. Rows without an id and repeated rows are encoded like
    all others. The result is that of encoding each text whole.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            pieces = (stitched_pieces(text.as_py(), TASK_CHUNK_CHARS, TASK_OVERLAP_CHARS) for text in batch.column(1))
            ids = [b"".join(_as_bytes(encoding.encode_ordinary(piece)) for piece in own) for own in pieces]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])

    short = rows.filter(F.length("text") <= chunk).mapInArrow(encode_here, f"id {kind}, ids binary")
    long = _encode_in_chunks(rows.filter(F.length("text") > chunk), kind, rank_file, chunk, overlap)
    return short.unionByName(long).withColumnRenamed("id", id_col)


def _encode_in_chunks(rows: DataFrame, kind: str, rank_file: str, chunk: int, overlap: int) -> DataFrame:
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, text in zip(frame["row"], frame["text"], strict=True):
                for at in range(0, len(text), chunk):
                    yield pd.DataFrame({"row": [row], "at": [at], "text": [text[at : at + chunk + overlap]], "ends": [at + chunk >= len(text)]})

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["head"] = [[a + s for s in boundaries(t, 0, overlap, e)] for a, t, e in zip(frame["at"], frame["text"], frame["ends"], strict=True)]
            frame["tail"] = [[a + s for s in boundaries(t, chunk, chunk + overlap, e)] for a, t, e in zip(frame["at"], frame["text"], frame["ends"], strict=True)]
            yield frame

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(rank_file)
        for frame in frames:
            pieces = [t[b - a : e - a] for a, t, b, e in zip(frame["at"], frame["text"], frame["begin"], frame["end"], strict=True)]
            yield pd.DataFrame({"row": frame["row"], "at": frame["at"], "ids": [_as_bytes(encoding.encode_ordinary(p)) for p in pieces]})

    def encode_joined(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        """A text whose overlaps hold no common boundary, such as one endless word."""
        text = "".join(t[:chunk] for t in frame.sort_values("at")["text"])
        return pd.DataFrame({"row": [key[0]], "at": [0], "ids": [_as_bytes(load_encoding(rank_file).encode_ordinary(text))]})

    # Row numbers are written down once, so that all later steps agree on them.
    named = settle(rows.withColumn("row", F.monotonically_increasing_id()), "long_texts")
    chunks = named.select("row", "text").mapInPandas(cut, "row long, at long, text string, ends boolean").repartition("row", "at")
    chunks = settle(chunks.mapInPandas(split, "row long, at long, text string, ends boolean, head array<long>, tail array<long>"), "chunks")
    heads = chunks.select("row", (F.col("at") - chunk).alias("at"), F.col("head").alias("next_head"))
    tails = chunks.filter(~F.col("ends")).select("row", "at", "tail")
    joints = settle(tails.join(heads, ["row", "at"]).select("row", "at", F.array_min(F.array_intersect("tail", "next_head")).alias("joint")), "joints")
    torn = joints.filter(F.col("joint").isNull()).select("row").distinct()
    starts = joints.select("row", (F.col("at") + chunk).alias("at"), F.col("joint").alias("begin"))
    pieces = (
        chunks.select("row", "at", "text")
        .join(torn, "row", "left_anti")
        .join(starts, ["row", "at"], "left")
        .join(joints.withColumnRenamed("joint", "end"), ["row", "at"], "left")
        .withColumn("begin", F.coalesce("begin", F.lit(0)))
        .withColumn("end", F.coalesce("end", F.col("at") + F.length("text")))
    )
    coded = pieces.mapInPandas(encode, "row long, at long, ids binary").unionByName(
        chunks.select("row", "at", "text").join(torn, "row", "left_semi").groupBy("row").applyInPandas(encode_joined, "row long, at long, ids binary")
    )
    # One document's ids: as long as the document, not as the corpus.
    whole = coded.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return whole.select("row", joined.alias("ids")).join(named.select("row", "id"), "row").select(F.col("id").cast(kind), "ids")


def decode_corpus(coded: DataFrame, rank_file: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the raw bytes that the ids of each row stand for."""
    names = coded.columns
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in coded.schema)}, `{into}` binary"

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load_ranks(rank_file)
        tokens = np.empty(max(ranks.values()) + 1, dtype=object)
        for token, rank in ranks.items():
            tokens[rank] = token
        for batch in batches:
            ids = batch.column(names.index(ids_col))
            raw = [b"".join(tokens[np.frombuffer(i.as_buffer(), "<u4")]) if i.is_valid else None for i in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary())], names=[*names, into])

    return coded.mapInArrow(kernel, schema)
