"""Vectorized word and shingle hashing over Arrow text columns.

Words are runs of characters other than space, tab and the line-end controls;
A-Z is lower-cased. Hashes are 64 bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text hashed at a time, so that memory does not follow the batch size.
CHUNK_BYTES = 2 << 20

_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _K1
    h = (h ^ (h >> np.uint64(29))) * _K2
    return h ^ (h >> np.uint64(32))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column as (first row, UTF-8 bytes, row offsets), lower-cased on request; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        part = data[offsets[row] : offsets[end]]
        yield row, _LOWER[part] if lower else part, offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word holds none of the bytes marked in ``breaks`` and never spans two rows."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    word = ~breaks[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | first[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | first[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each span of bytes, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    length = ends - starts
    h = mix(words[starts] & _MASKS[np.minimum(length, 8)] ^ length.astype(np.uint64) * _K2)
    left = np.flatnonzero(length > 8)
    at = 8
    while len(left):
        part = words[starts[left] + at] & _MASKS[np.minimum(length[left] - at, 8)]
        h[left] = mix(h[left] * _K1 ^ part)
        at += 8
        left = left[length[left] > at]
    return h


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row, and how many each row has.

    ``words`` holds all rows' word hashes, ``counts`` each row's number. A row with
    fewer words has its whole sequence as one shingle; a row without words has none.
    """
    out = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else np.empty(0, np.int64)
    total = int(out.sum())
    start = np.repeat(begin - np.concatenate([[0], np.cumsum(out)[:-1]]), out) + np.arange(total) if total else np.empty(0, np.int64)
    have = np.repeat(np.minimum(counts, size), out)
    h = have.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    short = bool((have < size).any())
    for k in range(size):
        step = h * _K1 + padded[start + k]
        h = np.where(have > k, step ^ (step >> np.uint64(31)), h) if short else step ^ (step >> np.uint64(31))
    return mix(h), out


def row_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shingle hashes of each row in text order, as (first row, hashes, hashes per row)."""
    for row, data, offsets in text_chunks(texts):
        starts, ends = word_spans(data, offsets)
        counts = np.diff(np.searchsorted(starts, offsets))
        yield row, *shingle_hashes(hash_spans(data, starts, ends), counts, size)
