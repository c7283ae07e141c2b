"""Words of Arrow text columns as flat NumPy arrays, and hashes of words and n-grams.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Those bytes never occur inside a multi-byte UTF-8
character, so the work is done on the column's UTF-8 buffer without creating
Python strings. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
HASH_BLOCK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[str, np.ndarray] = {}


@dataclass
class Words:
    """Words of a text column: byte ranges in ``data`` and, per text, the range of its words."""

    data: np.ndarray    # UTF-8 bytes of all texts
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]
    texts: np.ndarray   # bytes of text i: texts[i] to texts[i + 1]

    def __len__(self) -> int:
        return len(self.start)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that arrays with an entry per word stay small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def bounded_batches(batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes in a text column; a longer text is a batch of its own."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            limit = size + (upto[at - 1] if at else 0)
            stop = max(at + 1, int(np.searchsorted(upto, limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` turns A-Z (only) into a-z."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw if raw is not None else b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    space = _IS_SPACE[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins = ~space
    begins[1:] &= space[:-1]
    begins[inner] = ~space[inner]
    ends = ~space
    ends[:-1] &= space[1:]
    ends[inner - 1] = ~space[inner - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets), offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit numbers over all output bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _power_table(base: int, n: int) -> np.ndarray:
    key = str(base)
    if key not in _powers or len(_powers[key]) < n:
        steps = np.full(max(n, HASH_BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers[key]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word that depends on its bytes only."""
    out = np.empty(len(words), dtype=np.uint64)
    at = 0
    while at < len(words):
        low = words.start[at]
        stop = max(at + 1, int(np.searchsorted(words.end, low + HASH_BLOCK_BYTES, side="right")))
        block = words.data[low:words.end[stop - 1]]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[block] * _power_table(_BASE, len(block))[:len(block)], out=sums[1:])
        first, last = words.start[at:stop] - low, words.end[at:stop] - low
        out[at:stop] = (sums[last] - sums[first]) * _power_table(_BASE_INVERSE, len(block))[first]
        at = stop
    return mix(out)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words starting at each word; the last n - 1 entries are left out.

    N-grams run across text borders here; :func:`whole_ngrams` tells which do not.
    """
    size = max(0, len(hashes) - n + 1)
    out = hashes[:size].copy()
    for k in range(1, n):
        out = mix(out * np.uint64(_BASE) + hashes[k:k + size])
    return out


def whole_ngrams(bounds: np.ndarray, n: int) -> np.ndarray:
    """True for each n-gram start whose n words belong to one text."""
    total = int(bounds[-1])
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(total)
    return room[:max(0, total - n + 1)] >= n
