"""Hashes of the words and word n-grams of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    size = max(PIECE_BYTES * 2, 1 << (n - 1).bit_length())
    if size not in _powers:
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        if size > 2 * PIECE_BYTES:
            return both[0], both[1]
        _powers[size] = both[0], both[1]
    return _powers[size]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``texts`` in runs of whole rows of about 256 KB: first row, bytes, and where each row begins and ends."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + PIECE_BYTES, "right")) - 1)
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the rows, and how many words each row has.

    Words are runs of bytes other than ASCII white space.  With ``lower``, A-Z
    count as a-z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
    if lower:
        data = _LOWER[data]
    word = ~_SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    filled = np.flatnonzero(np.diff(bounds))
    begins[bounds[filled]] = word[bounds[filled]]
    ends[bounds[filled + 1] - 1] = word[bounds[filled + 1] - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _base_powers(len(data))
    upto = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=upto[1:])
    hashes = mixed((upto[ends] - upto[begins]) * inverse[begins])
    return hashes, np.diff(np.searchsorted(begins, bounds))


def ngram_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``n`` words inside a row, and how many each row has."""
    grams = np.maximum(counts - n + 1, 0)
    if len(words) < n:
        return np.zeros(0, np.uint64), grams
    total = len(words) - n + 1
    h = np.zeros(total, np.uint64)
    for i in range(n):
        h += words[i : i + total] * _PLACE[i]
    row = np.repeat(np.arange(len(counts)), counts)
    return mixed(h[row[n - 1 :] == row[:total]]), grams


def sequence_hash(words: np.ndarray) -> np.uint64:
    """The hash of a whole short row, unlike that of any n-gram with more words."""
    return mixed((words * _PLACE[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))[0]
