"""Word and shingle hashes of many texts at once, for use inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
SEED = 20_240_229


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of about ``size`` bytes.

    Yields the row number of the first text, the UTF-8 bytes of the run and
    each text's offsets in it. Nulls read as empty. A longer text is a run of
    its own, so memory is bounded by the longest text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, signs: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a run of texts.

    A word is a longest run of bytes other than ASCII white space and, without
    ``signs``, other than ASCII characters that are no letters or digits; A-Z
    count as a-z. Returns the hashes in order and, for each text, where its
    words begin (one more entry than texts).
    """
    space = np.array([i in (9, 10, 11, 12, 13, 32) or not signs and i < 128 and not chr(i).isalnum() for i in range(256)])
    value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(SEED))
    value[65:91] = value[97:123]
    inside = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    # Polynomial prefix sums; multiplying by the base's inverse power moves each word to the same origin.
    base, inverse = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * _powers(base, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(inverse, len(data))[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words; the last ``width - 1`` runs are cut short by the end of ``words``."""
    out = np.zeros(len(words), np.uint64)
    for k in range(min(width, len(words))):
        factor = np.uint64((2 * k + 3) * 0x9E3779B97F4A7C15 % (1 << 64) | 1)
        out[: len(words) - k] += words[k:] * factor
    return mix(out)


def text_shingles(column: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words has one shingle of all of them, and one without words none."""
    for _, data, offsets in byte_chunks(column):
        words, first = word_hashes(data, offsets)
        runs = shingle_hashes(words, width)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            else:
                yield shingle_hashes(words[a:b], width)[:1] if b > a else runs[:0]
