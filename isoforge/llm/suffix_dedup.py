"""Repeated byte strings of a fixed length, found by refining groups of suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts elsewhere. All
suffixes of a corpus needn't meet for that: the least hashed 32-gram within a string is its
anchor, and equal strings have equal anchors. Only suffixes under anchors that occur again
are compared, in buckets of anchors. The strings of a frequent anchor are dealt to several
buckets, and those found once in their bucket are then compared by fingerprint.

Within a bucket, suffixes are grouped by their first 16 bytes, and then by fingerprints of
blocks that double in length. Groups of one leave at every level, and what stays together to
the full length is repeated. Only equality counts, so suffixes are never put in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoforge.llm.store import settle
from isoforge.llm.words import mix

ANCHOR_BYTES = 32
# Stretches of text sorted in one task.
BUCKET_STRETCHES = 8_000

_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def words_at_every_byte(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as a number that sorts like them."""
    return np.ndarray((max(0, len(data) - 7),), ">u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)


def _longer(blocks: np.ndarray, step: int) -> np.ndarray:
    """Fingerprints of every block joined with the one ``step`` bytes on."""
    n = max(0, len(blocks) - step)
    return mix(blocks[:n] * _LEFT + blocks[step:] * _RIGHT)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes: (first string, last string, hash, whether
    the anchor occurs there more than once). Neighbours with one hash are one row."""
    strings = len(data) - length + 1
    if strings < 1:
        return (np.zeros(0, np.int64),) * 4
    grams = _longer(_longer(words_at_every_byte(data), 8), 16)
    # The leftmost of the least hashes, by minima over blocks from both sides.
    key = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span = length - ANCHOR_BYTES + 1
    padded = np.full(-(-len(key) // span) * span, np.iinfo(np.uint64).max)
    padded[: len(key)] = key
    rows = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    place = (np.minimum(behind[:strings], ahead[span - 1 : span - 1 + strings]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    hashes = grams[place].astype(np.int64)
    first = np.concatenate([[0], np.nonzero(hashes[1:] != hashes[:-1])[0] + 1])
    last = np.append(first[1:], strings) - 1
    return first, last, hashes[first], place[first] != place[last]


def _still_together(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups by ``key``: (rows that aren't alone, in order; their new groups)."""
    order = np.lexsort((key, group))
    same = (group[order[1:]] == group[order[:-1]]) & (key[order[1:]] == key[order[:-1]])
    number = np.concatenate([[0], np.cumsum(~same)])
    together = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    return order[together], number[together]


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of the distinct ``starts`` whose next ``length`` bytes also follow another one."""
    group = np.zeros(len(starts), np.int64)
    words = words_at_every_byte(data)
    for depth in (0, 8):
        rows, group = _still_together(group, words[starts + depth]) if len(starts) else (group, group)
        starts = starts[rows]
    blocks, size = words, 8
    while len(starts):
        if 2 * size >= length:
            blocks, size = _longer(blocks, length - size), length
        else:
            blocks, size = _longer(blocks, size), 2 * size
        if size >= 64:
            rows, group = _still_together(group, blocks[starts])
            starts = starts[rows]
        if size == length:
            break
    return np.sort(starts)


def fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of all strings of ``length`` bytes."""
    blocks, size = words_at_every_byte(data), 8
    while size < length:
        step = min(size, length - size)
        blocks, size = _longer(blocks, step), size + step
    return blocks


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def dealt_stretches(docs: DataFrame, length: int) -> DataFrame:
    """The stretches of all distinct texts under anchors that occur again, each with the
    ``bucket`` it is sorted in. Those of a frequent anchor are ``dealt`` to several buckets.

    ``docs`` has the columns text, h1 and h2.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["h1", "h2", "first", "last", "anchor", "again"]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                found = [anchors(_bytes(t), length) for t in batch.column(2).slice(at, 500).to_pylist()]
                row = at + np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).take(pa.array(row)) for i in (0, 1)), *map(pa.array, columns[:3]), pa.array(columns[3].astype(bool))], names=names)

    found = docs.select("h1", "h2", "text").mapInArrow(find, "h1 long, h2 long, first long, last long, anchor long, again boolean")
    found = settle(found, "anchors")
    # Copies of a text have the same places, so they alone make no anchor repeated.
    place = F.xxhash64("h1", "h2", "first")
    repeated = found.groupBy("anchor").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.max("again").alias("again"), F.count("*").alias("n")).filter("low <> high or again")
    # An anchor with many stretches is dealt to several tasks.
    repeated = repeated.select("anchor", F.ceil(F.col("n") / BUCKET_STRETCHES).alias("parts"))
    wanted = found.join(repeated, "anchor").groupBy("h1", "h2").agg(F.collect_set(F.struct("first", "last", "anchor", "parts")).alias("wanted"))
    wanted = settle(wanted, "wanted_anchors")
    total = wanted.agg(F.sum(F.size("wanted"))).first()[0] or 0
    buckets = 1 + total // BUCKET_STRETCHES

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for h1, h2, text, own in zip(frame["h1"], frame["h2"], frame["text"], frame["wanted"], strict=True):
                data = text.encode()
                rows = [
                    ((w["anchor"] + (h1 ^ w["first"]) % w["parts"]) % buckets, h1, h2, w["first"], w["parts"] > 1, data[w["first"] : w["last"] + length])
                    for w in own
                ]
                yield pd.DataFrame(rows, columns=["bucket", "h1", "h2", "first", "dealt", "stretch"])

    # One row of each distinct text, whether it has an id or not.
    texts = docs.select("h1", "h2", "text").dropDuplicates(["h1", "h2"]).join(wanted, ["h1", "h2"]).select("h1", "h2", "text", "wanted")
    return texts.mapInPandas(cut, "bucket long, h1 long, h2 long, first long, dealt boolean, stretch binary")


def repeated_spans(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Per distinct text (h1, h2): how many rows have it, and the spans of its repeated strings.

    ``docs`` has the columns text, h1 and h2.
    """

    def located(bucket: pd.DataFrame, begins: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
        """Places in the joined stretches as places in their texts."""
        shift = bucket["first"].to_numpy()[row] - begins[row]
        return pd.DataFrame({"h1": bucket["h1"].to_numpy()[row], "h2": bucket["h2"].to_numpy()[row], "start": start + shift, "end": end + shift})

    def sort(bucket: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(bucket["stretch"]), np.uint8)
        sizes = bucket["stretch"].map(len).to_numpy()
        begins = np.cumsum(sizes) - sizes
        strings = sizes - length + 1
        starts = np.repeat(begins - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
        hits = repeated_suffixes(data, starts, length)
        row = np.searchsorted(begins, hits, "right") - 1
        new = np.ones(len(hits), bool)
        new[1:] = (hits[1:] != hits[:-1] + 1) | (row[1:] != row[:-1])
        first = np.nonzero(new)[0]
        final = np.append(first[1:], len(hits))[: len(first)] - 1
        here = located(bucket, begins, row[first], hits[first], hits[final] + length)
        # Strings of dealt stretches may have their equals in other tasks: each goes on once.
        apart = starts[np.repeat(bucket["dealt"].to_numpy(bool), strings)]
        if not len(apart):
            return here.assign(string=None, again=True)
        string, at, times = np.unique(fingerprints(data, length)[apart], return_index=True, return_counts=True)
        apart = apart[at]
        there = located(bucket, begins, np.searchsorted(begins, apart, "right") - 1, apart, apart + length)
        there = there.assign(string=string.astype(np.int64), again=times > 1)
        return pd.concat([here.assign(string=None, again=True), there], ignore_index=True).astype({"string": "Int64"})

    classes = settle(docs.groupBy("h1", "h2").agg(F.count("*").alias("copies")), "texts")
    sorted_out = settle(dealt_stretches(docs, length).groupBy("bucket").applyInPandas(sort, "h1 long, h2 long, start long, end long, string long, again boolean"), "repeated_spans")
    strings = sorted_out.filter("string is not null")
    elsewhere = strings.groupBy("string").agg(F.count("*").alias("tasks")).filter("tasks > 1").select("string")
    place = ["h1", "h2", "start", "end"]
    # The spans of a task already cover what is repeated within it.
    spans = sorted_out.filter("string is null").select(place).unionByName(strings.filter("not again").join(elsewhere, "string").select(place))
    return classes.select("h1", "h2", "copies"), spans.groupBy("h1", "h2").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def drop_repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_bytes, ``spans`` (maximal removed runs as (start,
    end) in UTF-8 bytes) and ``kept`` (the other bytes).

    Every byte covered by a string of ``length`` bytes that also starts anywhere else, in the
    same text or another, is removed; strings never cross texts. A null text is empty, and
    shorter texts stay whole. Repeated rows repeat their text, so they go. Rows without an id
    are treated like all others. ``length`` must be 64 or more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    classes, spans = repeated_spans(rows, length)
    # A text with copies is repeated as a whole.
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit((1 << 62)).alias("end")))
    verdicts = classes.join(spans, ["h1", "h2"], "left").select("h1", "h2", F.when(F.col("copies") > 1, whole).otherwise(F.col("spans")).alias("spans"))
    kind = "array<struct<start: long, end: long>>"

    @F.pandas_udf(f"n_bytes long, spans {kind}, kept binary")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, found, strict=True):
            data, merged, kept, done = text.encode(), [], [], 0
            for span in own if own is not None and len(data) >= length else []:
                start, end = span["start"], min(span["end"], len(data))
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            for span in merged:
                kept.append(data[done : span["start"]])
                done = span["end"]
            out.append((len(data), merged, b"".join(kept) + data[done:]))
        return pd.DataFrame(out, columns=["n_bytes", "spans", "kept"])

    return rows.join(verdicts, ["h1", "h2"]).select(F.col("id").alias(id_col), remove("text", "spans").alias("found")).select(id_col, "found.*")
