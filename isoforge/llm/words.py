"""64-bit hashes of all words of a text column, found on raw bytes with NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from isoforge.llm.vocab_chunks import BLOCK_BYTES, texts_as_bytes

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# A random number per byte; capital ASCII letters share those of small ones, white space is 0.
_BYTE = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows, A-Z counting as a-z, and the offsets of the rows.

    Words are runs of anything but ASCII white space. A null text has no words.
    """
    data, ends = texts_as_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first_bytes = ends[:-1][ends[:-1] < len(data)]
    begins[first_bytes] = inside[first_bytes]
    starts = np.nonzero(begins)[0]
    del inside, begins
    bounds = np.append(starts, len(data))
    hashes = [np.zeros(0, np.uint64)]
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_BYTES // 4)))
        own = bounds[first : last + 1]
        lengths = np.diff(own)
        place = np.arange(own[0], own[-1]) - np.repeat(own[:-1], lengths)
        hashes.append(np.add.reduceat(_BYTE[data[own[0] : own[-1]]] * powers(int(lengths.max()))[place], own[:-1] - own[0]))
        first = last
    return mix(np.concatenate(hashes)), np.searchsorted(starts, ends)


def hash_shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words; a shorter text is
    one run, and a text without words has none."""
    weight = powers(size, np.uint64(0xD6E8FEB86659FD93))
    n = max(0, len(words) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs += words[k : k + n] * weight[k]
    runs = mix(runs)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            out.append(mix((words[a:b] * weight[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))[: b - a])
    return out
