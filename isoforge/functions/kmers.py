"""Canonical k-mers as packed 2-bit words, computed batch by batch with NumPy.

A k-mer is stored as W = ceil(k / 32) signed 64-bit words: word 0 holds the first
k - 32 * (W - 1) bases, every later word 32 bases, two bits per base (A=0, C=1, G=2,
T=3). For equal lengths this order of words equals the byte order of the text, so the
canonical form (the lesser of a k-mer and its reverse complement) is chosen on words.

Windows holding any base other than A, C, G or T are skipped. Kernels run inside
``mapInArrow`` over Arrow batches: the sequences stay in their Spark partition and
only packed words (and, for counts, one row per distinct k-mer of the batch) come out,
so the shuffle that follows moves 8 bytes per k-mer word instead of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isoforge.session import spread

# 0 to 3 for A, C, G and T, 4 for anything else.
BASE_CODES = np.full(256, 4, dtype=np.uint8)
for _i, _b in enumerate(b"ACGT"):
    BASE_CODES[_b] = _i

# Bases per chunk of a batch: bounds the memory of the window arrays.
CHUNK_BASES = 1 << 21


def n_words(k: int) -> int:
    return (k + 31) // 32


def word_columns(k: int) -> list[str]:
    return [f"w{i}" for i in range(n_words(k))]


def _word_spans(k: int):
    w = n_words(k)
    first = k - 32 * (w - 1)
    spans = [(0, first)]
    for i in range(1, w):
        spans.append((first + 32 * (i - 1), 32))
    return spans


def string_buffers(arr: pa.Array):
    """Flat uint8 bytes and int64 offsets of an Arrow string array (nulls read as empty)."""
    arr = arr.cast(pa.large_string()) if arr.type != pa.large_string() else arr
    if arr.null_count:
        arr = arr.fill_null("")
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int64)[arr.offset : arr.offset + len(arr) + 1]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    return data, offsets


def windows(lengths: np.ndarray, k: int):
    """Read index and 0-based start of every window of k bases."""
    nwin = np.maximum(lengths - k + 1, 0)
    total = int(nwin.sum())
    read_idx = np.repeat(np.arange(len(lengths)), nwin)
    first = np.cumsum(nwin) - nwin
    pos = np.arange(total, dtype=np.int64) - np.repeat(first, nwin)
    return read_idx, pos


def _packed(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every stretch of ``length`` bases as a word, and the word of its reverse complement. Words
    are made of two halves, so a few steps are enough."""
    one, other = codes.astype(np.uint64), np.uint64(3) - codes.astype(np.uint64)
    forward, reverse, size = one, other, 1
    for bit in f"{length:b}"[1:]:
        shift = np.uint64(2 * size)
        forward, reverse = (forward[:-size] << shift) | forward[size:], (reverse[size:] << shift) | reverse[:-size]
        size *= 2
        if bit == "1":
            forward, reverse = (forward[:-1] << np.uint64(2)) | one[size:], (other[size:] << np.uint64(2 * size)) | reverse[:-1]
            size += 1
    return forward, reverse


def canonical_words(codes: np.ndarray, starts: np.ndarray, k: int):
    """Canonical packed words (list of uint64 arrays) and a forward-strand flag per window."""
    fw, rc = [], []
    for s, ln in _word_spans(k):
        forward, reverse = _packed(codes, ln)
        fw.append(forward[starts + s])
        rc.append(reverse[starts + (k - s - ln)])
    less = np.zeros(len(starts), dtype=bool)
    decided = np.zeros(len(starts), dtype=bool)
    for f, r in zip(fw, rc):
        lt, gt = f < r, f > r
        less |= ~decided & lt
        decided |= lt | gt
    forward = less | ~decided
    words = [np.where(forward, f, r) for f, r in zip(fw, rc)]
    return words, forward


def _valid_windows(codes: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    bad = np.concatenate([[0], np.cumsum(codes > 3, dtype=np.int64)])
    return (bad[starts + k] - bad[starts]) == 0


def chunks(lengths: np.ndarray):
    """Index ranges of reads whose bases add up to about CHUNK_BASES."""
    n = len(lengths)
    start = 0
    csum = np.cumsum(lengths)
    while start < n:
        base = csum[start - 1] if start else 0
        stop = int(np.searchsorted(csum, base + CHUNK_BASES, side="right"))
        stop = max(stop, start + 1)
        yield start, min(stop, n)
        start = stop


def batch_windows(seq_arr: pa.Array, k: int):
    """Yield (read_idx, pos, words, forward) for the valid windows of a batch, chunk by chunk."""
    data, offsets = string_buffers(seq_arr)
    lengths = np.diff(offsets)
    for a, b in chunks(lengths):
        lo, hi = offsets[a], offsets[b]
        codes = BASE_CODES[data[lo:hi]]
        ridx, pos = windows(lengths[a:b], k)
        if len(ridx) == 0:
            continue
        starts = (offsets[a:b][ridx] - lo) + pos
        ok = _valid_windows(codes, starts, k)
        ridx, pos, starts = ridx[ok], pos[ok], starts[ok]
        if len(ridx) == 0:
            continue
        words, forward = canonical_words(codes, starts, k)
        yield ridx + a, pos, words, forward


def kmer_slots(seq: np.ndarray, k: int, slots: int) -> np.ndarray:
    """A slot from 0 for every k-mer of a sequence, from its least hashed 8-mer: the same on both
    strands, and mostly the same for neighbours."""
    size = min(8, k)
    codes = (BASE_CODES[seq] & 3).astype(np.uint64)
    n = len(seq) - size + 1
    forward, reverse = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    for i in range(size):
        forward = (forward << np.uint64(2)) | codes[i : i + n]
        reverse = (reverse << np.uint64(2)) | (np.uint64(3) - codes[size - 1 - i : size - 1 - i + n])
    least = (np.minimum(forward, reverse) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    least ^= least >> np.uint64(29)
    width = 1
    while width <= k - size:
        step = min(width, k - size + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return (least % np.uint64(slots)).astype(np.int64)


def _distinct_counts(g: np.ndarray, words: list[np.ndarray]):
    """(group, k-mer) rows of a chunk and how often each occurs. They are sorted by one hash; two
    rows that share it by chance may part a third, whose counts then come in several rows."""
    mixed = g.astype(np.uint64)
    for w in words:
        mixed = (mixed ^ w) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed)
    gs = g[order]
    ws = [w[order] for w in words]
    change = np.zeros(len(gs), dtype=bool)
    change[0] = True
    change[1:] |= gs[1:] != gs[:-1]
    for w in ws:
        change[1:] |= w[1:] != w[:-1]
    starts = np.nonzero(change)[0]
    counts = np.diff(np.append(starts, len(gs))).astype(np.int64)
    return gs[starts], [np.ascontiguousarray(w[starts]) for w in ws], counts


def _signed(u: np.ndarray) -> np.ndarray:
    return u.view(np.int64)


def count_partials(df: DataFrame, key_cols: list[str], seq_col: str, k: int) -> DataFrame:
    """Per Arrow batch, occurrences of each (keys, canonical k-mer): a map-side combine.

    The result still holds one row per batch and k-mer; group it by keys and words
    and sum ``n`` for the totals.
    """
    wcols = word_columns(k)
    key_fields = [df.schema[c] for c in key_cols]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [T.StructField(w, T.LongType(), False) for w in wcols]
        + [T.StructField("n", T.LongType(), False)]
    )

    def kernel(batches):
        for rb in batches:
            if rb.num_rows == 0:
                continue
            keys = rb.select(key_cols)
            gid = group_ids(keys, key_cols)
            for ridx, _pos, words, _fw in batch_windows(rb.column(seq_col), k):
                g, uniq_words, counts = _distinct_counts(gid[ridx], words)
                first_row = _first_row_of_group(gid)
                out = {c: keys.column(c).take(pa.array(first_row[g])) for c in key_cols}
                for i, w in enumerate(wcols):
                    out[w] = pa.array(_signed(uniq_words[i]))
                out["n"] = pa.array(counts)
                yield pa.RecordBatch.from_pydict(out, schema=_arrow_schema(schema, keys, key_cols))

    return spread(df.select(*key_cols, seq_col)).mapInArrow(kernel, schema)


def kmer_counts(df: DataFrame, key_cols: list[str], seq_col: str, k: int) -> DataFrame:
    """Occurrences of each canonical k-mer per key: keys, word columns and ``count``."""
    wcols = word_columns(k)
    return count_partials(df, key_cols, seq_col, k).groupBy(*key_cols, *wcols).agg(F.sum("n").alias("count"))


def kmer_windows(df: DataFrame, key_cols: list[str], seq_col: str, k: int, step: int = 1) -> DataFrame:
    """One row per valid window that starts at a multiple of ``step``: keys, 0-based ``pos``, word
    columns and ``forward``."""
    wcols = word_columns(k)
    key_fields = [df.schema[c] for c in key_cols]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [T.StructField("pos", T.LongType(), False)]
        + [T.StructField(w, T.LongType(), False) for w in wcols]
        + [T.StructField("forward", T.BooleanType(), False)]
    )

    def kernel(batches):
        for rb in batches:
            if rb.num_rows == 0:
                continue
            keys = rb.select(key_cols)
            for ridx, pos, words, fw in batch_windows(rb.column(seq_col), k):
                if step > 1:
                    at = np.nonzero(pos % step == 0)[0]
                    ridx, pos, words, fw = ridx[at], pos[at], [w[at] for w in words], fw[at]
                take = pa.array(ridx)
                out = {c: keys.column(c).take(take) for c in key_cols}
                out["pos"] = pa.array(pos.astype(np.int64))
                for i, w in enumerate(wcols):
                    out[w] = pa.array(_signed(np.ascontiguousarray(words[i])))
                out["forward"] = pa.array(fw)
                yield pa.RecordBatch.from_pydict(out, schema=_arrow_schema(schema, keys, key_cols))

    return spread(df.select(*key_cols, seq_col)).mapInArrow(kernel, schema)


def _digits(c: Column, ln: int) -> Column:
    return F.translate(F.lpad(F.conv(c.cast("string"), 10, 4), ln, "0"), "0123", "ACGT")


def decode(k: int, prefix: str = "") -> Column:
    """The k-mer text of packed word columns (built-in expressions only). A word of more
    than 16 bases is decoded as two non-negative 32-bit halves."""
    parts = []
    for (_, ln), w in zip(_word_spans(k), word_columns(k)):
        c = F.col(prefix + w)
        if ln <= 16:
            parts.append(_digits(c, ln))
        else:
            parts.append(_digits(F.shiftrightunsigned(c, 32), ln - 16))
            parts.append(_digits(c.bitwiseAND(F.lit(0xFFFFFFFF)), 16))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def group_ids(keys: pa.RecordBatch, key_cols: list[str]) -> np.ndarray:
    """Number the distinct keys of a batch from 0, per row."""
    if len(key_cols) == 1:
        enc = keys.column(0).dictionary_encode()
        return np.asarray(enc.indices.to_numpy(zero_copy_only=False), dtype=np.int64)
    pdf = pa.Table.from_batches([keys]).to_pandas()
    import pandas as pd

    codes, _ = pd.MultiIndex.from_frame(pdf).factorize()
    return np.asarray(codes, dtype=np.int64)


def _first_row_of_group(gid: np.ndarray) -> np.ndarray:
    n = int(gid.max()) + 1 if len(gid) else 0
    first = np.full(n, -1, dtype=np.int64)
    order = np.arange(len(gid))[::-1]
    first[gid[order]] = order
    return first


def _arrow_schema(schema: T.StructType, keys: pa.RecordBatch, key_cols: list[str]) -> pa.Schema:
    fields = []
    for f in schema.fields:
        if f.name in key_cols:
            fields.append(pa.field(f.name, keys.schema.field(f.name).type))
        elif isinstance(f.dataType, T.LongType):
            fields.append(pa.field(f.name, pa.int64()))
        elif isinstance(f.dataType, T.BooleanType):
            fields.append(pa.field(f.name, pa.bool_()))
        else:
            raise TypeError(f.dataType)
    return pa.schema(fields)
