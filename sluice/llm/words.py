"""Words and word shingles of whole texts as 64-bit hashes, for whole Arrow columns.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``; A-Z count
as a-z.  Texts are handled in chunks of about a megabyte, so memory stays bounded
whatever the batch; a longer text is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Parts words at ASCII punctuation too.
PUNCTUATION = _SPACE.copy()
PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
#: An odd base and its inverse modulo 2**64, for hashes of slices from running sums.
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, dtype=np.uint64))])


_UP, _DOWN = _powers(_BASE, CHUNK_BYTES), _powers(_INVERSE, CHUNK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the n + 1 offsets that part them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, np.uint8), ends


def chunks(ends: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes together."""
    lo, n = 0, len(ends) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + size, side="right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


def word_spans(data: np.ndarray, ends: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the n + 1 word counts that part the texts.

    ``between`` marks the bytes that part words.
    """
    word = ~between[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    cuts = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
    first[cuts] = word[cuts]  # a word ends where its text ends
    last[cuts - 1] = word[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, ends)


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash for each word, from running sums over the bytes."""
    up, down = (_UP, _DOWN) if len(data) < len(_UP) else (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words in text order, and the n + 1 counts that part the texts.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    sizes = np.diff(bounds)
    counts = np.where(sizes >= k, sizes - k + 1, np.minimum(sizes, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], counts)
    length = np.repeat(np.minimum(sizes, k), counts)
    padded = np.concatenate([words, np.zeros(k, dtype=np.uint64)])
    total = length.astype(np.uint64)
    for j in range(k):
        term = padded[first + j]
        total = total * np.uint64(_BASE) + (term if j == 0 else np.where(length > j, term, np.uint64(0)))
    return mix(total), out_bounds


def shingle_chunks(column: pa.Array, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end text, shingle hashes, bounds) for each chunk of the column."""
    data, ends = text_bytes(column)
    for lo, hi in chunks(ends):
        part, cut = data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo]
        starts, stops, bounds = word_spans(part, cut)
        yield lo, hi, *shingle_hashes(word_hashes(part, starts, stops), bounds, k)


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for lo, hi, hashes, bounds in shingle_chunks(column, k):
        for i in range(hi - lo):
            yield np.unique(hashes[bounds[i]:bounds[i + 1]])
