"""Encode whole text columns with a tokenizer by encoding each distinct chunk once.

A tokenizer that first splits a text by a pattern never merges across the places where
the pattern always splits. Texts are cut at such places (found on raw bytes with NumPy),
Arrow's dictionary encoding finds the distinct chunks of a batch, only chunks that are new
to the worker go through the tokenizer, and the ids of all texts are gathered from there.
The result equals encoding every text whole.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

# Distinct chunks that a worker remembers before it starts afresh.
MEMORY_CHUNKS = 400_000
# Bytes of text that are cut and encoded at a time.
BLOCK_BYTES = 4 << 20
# New chunks given to the tokenizer in one call.
NEW_CHUNKS = 20_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32
_PUNCT = np.zeros(256, dtype=bool)
_PUNCT[33:127] = True
_PUNCT[48:58] = _PUNCT[65:91] = _PUNCT[97:123] = False


def cuts_before_space(data: np.ndarray) -> np.ndarray:
    """Marks the bytes where a split pattern that keeps white space in front of words
    always starts a new piece: ASCII white space after a character that is surely no
    white space, and ASCII punctuation after an ASCII letter.

    Two-byte characters from U+00C0 and three-byte ones from U+4000 are never white
    space; after others no cut is made, which only makes that chunk longer.
    """
    cut = np.zeros(len(data), dtype=bool)
    if len(data) < 2:
        return cut
    before = data[:-1]
    solid = (before > 32) & (before < 127)
    tail = (before >= 0x80) & (before < 0xC0)
    solid[1:] |= tail[1:] & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    solid[2:] |= tail[2:] & (data[:-3] >= 0xE4) & (data[:-3] < 0xEE)
    cut[1:] = (solid & _SPACE[data[1:]]) | (_LETTER[before] & _PUNCT[data[1:]])
    return cut


def cuts_at_space(data: np.ndarray) -> np.ndarray:
    """Marks every change between ASCII white space and other bytes, and ASCII punctuation
    after an ASCII letter, for tokenizers that drop white space."""
    cut = np.zeros(len(data), dtype=bool)
    space = _SPACE[data]
    cut[1:] = (space[1:] != space[:-1]) | (_LETTER[data[:-1]] & _PUNCT[data[1:]])
    return cut


def texts_as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[ends[0] : ends[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s : s + n]`` for all (s, n) without a Python loop."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(lengths) else starts, lengths)
    return values[np.arange(total) + shift]


class ChunkEncoder:
    """Encodes text columns batch by batch; remembers chunks between batches."""

    def __init__(self, encode_many: Callable[[list[str]], list], cuts: Callable[[np.ndarray], np.ndarray], lower: bool = False):
        self.encode_many, self.cuts, self.lower = encode_many, cuts, lower
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _keep(self, chunks: list[str]) -> None:
        """Forget all but the given chunks, which are those in use."""
        chunks = [c for c in chunks if c in self.known]
        row = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))
        self.ids, self.lengths = gather(self.ids, self.starts[row], self.lengths[row]), self.lengths[row]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.known = dict(zip(chunks, range(len(chunks)), strict=True))

    def _lookup(self, chunks: list[str]) -> np.ndarray:
        """Positions of the chunks in the remembered table, encoding new ones."""
        if len(self.known) > MEMORY_CHUNKS:
            self._keep(chunks)
        new = [c for c in chunks if c not in self.known]
        for first in range(0, len(new), NEW_CHUNKS):
            self._learn(new[first : first + NEW_CHUNKS])
        return np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))

    def _learn(self, new: list[str]) -> None:
        coded = self.encode_many(new)
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        flat = np.fromiter(chain.from_iterable(coded), np.uint32, int(lengths.sum()))
        self.known.update(zip(new, range(len(self.lengths), len(self.lengths) + len(new)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and the offsets of the rows in it. Rows are encoded some
        at a time, as each byte takes dozens of others meanwhile."""
        data, ends = texts_as_bytes(column)
        parts, offsets = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1)
            ids, own = self._encode_rows(data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
            parts.append(ids)
            offsets.append(offsets[-1][-1] + own[1:])
            first = last
        return np.concatenate(parts), np.concatenate(offsets)

    def _encode_rows(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        if self.lower:
            # A capital letter may compose with a mark behind it where its small one doesn't.
            alone = np.append(data[1:] < 0x80, True)
            data = np.where(alone, _LOWERED[data], data)
        cut = self.cuts(data)
        cut[0] = True
        cut[ends[:-1][ends[:-1] < len(data)]] = True
        starts = np.nonzero(cut)[0]
        bounds = np.append(starts, len(data))
        parts, counts = [], []
        first = 0
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_BYTES)))
            piece = data[bounds[first] : bounds[last]]
            offsets = (bounds[first : last + 1] - bounds[first]).astype(np.int64)
            words = pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(piece))).dictionary_encode()
            row = self._lookup(words.dictionary.to_pylist())[words.indices.to_numpy(zero_copy_only=False)]
            parts.append(gather(self.ids, self.starts[row], self.lengths[row]))
            counts.append(self.lengths[row])
            first = last
        per_chunk = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        return np.concatenate(parts), per_chunk[np.searchsorted(starts, ends)]


@cache
def library_encoder(path: str, cuts: Callable[[np.ndarray], np.ndarray], lower: bool = False) -> ChunkEncoder:
    """A chunk encoder over a tokenizer file of the ``tokenizers`` library, without special
    tokens; their strings inside a text are ordinary text. ``lower`` tells that the tokenizer
    ignores case. A worker keeps its encoder from task to task."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode_many(chunks: list[str]) -> list:
        return [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    return ChunkEncoder(encode_many, cuts, lower)
