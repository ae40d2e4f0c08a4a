"""Collapse passages that repeat themselves: the same few words, over and over.

A run is a stretch of words with a smallest period, repeated several times, that no
neighbouring word extends. Runs are found from a dictionary of basic factors: for every
power of two, each stretch of so many words has a name, equal for equal stretches of a
text, made from the names of its halves. Where a stretch occurs again within a window of
twice its length, the distance is the period of a run, and neighbouring places with the
same distance form one progression that covers the run from end to end. A run of three
periods or more is found at exactly one length, the least power of two from its period on.

All texts of a block are named together, so the work is a few sorts per power of two, over
the places that still occur again near by. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoforge.llm.vocab_chunks import gather, texts_as_bytes
from isoforge.llm.words import SPACE, mix, powers

# Bytes of text searched at a time; a longer text is searched alone.
SEARCHED_BYTES = 4 << 20

_BYTE = np.random.default_rng(77).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of anything but ASCII white space; words never cross texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    begins, stops = inside[1:] & ~inside[:-1], ~inside[1:] & inside[:-1]
    edges = ends[(ends > 0) & (ends < len(data))]
    edges = edges[inside[edges] & inside[edges + 1]]
    begins[edges] = True
    stops[edges] = True
    return np.nonzero(begins)[0], np.nonzero(stops)[0]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    if not len(starts):
        return np.zeros(0, np.uint64)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    letters = _BYTE[gather(data, starts, lengths)] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(letters, firsts) + lengths.astype(np.uint64))


def find_runs(words: np.ndarray, text: np.ndarray, repeats: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs in order of start, then period.

    ``words`` are the hashes of the words of several texts and ``text`` the number of each
    word's text, ascending. A run has ``repeats`` (3 at least) periods and ``min_words``.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three periods are not found at a single length")
    n = len(words)
    sizes = np.bincount(text, minlength=1) if n else np.zeros(1, np.int64)
    farthest = (sizes // repeats)[text]
    at, key = np.arange(n), words + mix(text.astype(np.uint64))
    found = [np.zeros((3, 0), np.int64)]
    size = 1
    while len(at) and size < 2 * farthest.max():
        order = np.argsort(key, kind="stable")
        new = np.ones(len(at), bool)
        new[1:] = key[order][1:] != key[order][:-1]
        gap = np.full(len(at), n + 1)
        gap[order[:-1]] = np.where(new[1:], n + 1, at[order[1:]] - at[order[:-1]])
        back = np.full(len(at), n + 1)
        back[order[1:]] = gap[order[:-1]]
        period = np.where((gap <= size) & (2 * gap > size), gap, 0)
        first = period > 0
        first[1:] &= (period[1:] != period[:-1]) | (at[1:] != at[:-1] + 1)
        last = period > 0
        last[:-1] &= (period[:-1] != period[1:]) | (at[:-1] + 1 != at[1:])
        begin, until, period = at[first], at[last], period[first]
        length = until - begin + size + period
        whole = length >= np.maximum(min_words, repeats * period)
        found.append(np.stack([begin, length, period])[:, whole])
        # A run's words stay: each of its stretches occurs again one period away.
        near = np.minimum(gap, back) <= farthest[at]
        name = np.full(n + size, -1)
        name[at[order]] = np.cumsum(new)
        name[at[~near]] = -1
        at = at[near]
        at = at[name[at + size] >= 0]
        key = name[at] * (n + 1) + name[at + size]
        size *= 2
    runs = np.concatenate(found, axis=1)
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def collapse_block(column: pa.Array, repeats: int, min_words: int) -> tuple[pa.Array, pa.Array]:
    """Per text its runs, and the words that stay joined by single spaces."""
    data, ends = texts_as_bytes(column)
    starts, stops = word_bounds(data, ends)
    text = np.searchsorted(ends, starts, "right") - 1
    begin, length, period = find_runs(word_hashes(data, starts, stops), text, repeats, min_words)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, begin + period, 1)
    np.add.at(change, begin + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    firsts = np.searchsorted(text, np.arange(len(column)))
    owner = text[begin]
    fields = [begin - firsts[owner], length, period]
    runs = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(column) + 1))
    # Each word is copied with the byte after it, which then becomes the space between words.
    lengths, of = (stops - starts)[kept] + 1, text[kept]
    letters = gather(np.append(data, np.uint8(32)), starts[kept], lengths)
    after = np.cumsum(lengths)
    letters[after - 1] = 32
    last = np.ones(len(of), bool)
    last[:-1] = of[1:] != of[:-1]
    letters = np.delete(letters, after[last] - 1)
    sizes = np.bincount(of, lengths, minlength=len(column)).astype(np.int64) - np.bincount(of[last], minlength=len(column))
    text_ends = np.concatenate([[0], np.cumsum(sizes)])
    texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(text_ends), pa.py_buffer(letters.tobytes()))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), texts.cast(pa.string())


def collapse_runs(docs: DataFrame, repeats: int = 4, min_words: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``runs`` and ``collapsed``.

    ``runs`` lists every run of at least ``repeats`` periods (3 or more) and ``min_words``
    words as (start, length, period), counted in words from 0 and sorted by start, then
    period. ``collapsed`` is the text without the words that some run holds after its first
    period, joined by single spaces. Words are runs of anything but ASCII white space, and
    case counts. A null or empty text has no runs and collapses to an empty text. Repeated
    rows and null ids are rows like others, further columns are left out, and an empty table
    gives an empty result. A text is searched by one task, in memory proportional to it.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0)
            total = np.concatenate([[0], np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)])
            at = 0
            while at < batch.num_rows:
                until = max(at + 1, int(np.searchsorted(total, total[at] + SEARCHED_BYTES, "right")) - 1)
                part = batch.slice(at, until - at)
                yield pa.RecordBatch.from_arrays([part.column(0), *collapse_block(part.column(1), repeats, min_words)], names=[id_col, "runs", "collapsed"])
                at = until

    rows = docs.select(F.col(id_col), F.col(text_col))
    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return rows.mapInArrow(kernel, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, runs {runs}, collapsed string")
