"""Vectorised hashing of words and shingles over Arrow text columns.

One call works on a whole Arrow batch: words are found with byte masks, and a
word's 64-bit hash comes from prefix sums of a polynomial over its bytes, so
no Python code runs per word.  Hashes depend only on the text, never on the
batch a document arrives in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time, few enough for the processor's cache to hold
# the arrays made of them; a longer single document is one chunk.
CHUNK_BYTES = 200_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    high = x >> np.uint64(32)
    x ^= high
    for _ in range(2):
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= np.right_shift(x, np.uint64(32), out=high)
    return x


def constants(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)) | np.uint64(1)


_BYTE = constants(256, seed=11)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def _power(kind: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 40 * CHUNK_BYTES:
            _powers[kind] = have
    return have[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's offsets; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def chunks(
    texts: pa.Array, limit: int = CHUNK_BYTES, rows: int = 10_000
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a column into runs of at most ``rows`` rows and about ``limit`` bytes: (first row, bytes, offsets)."""
    data, at = text_bytes(texts)
    row, n = 0, len(at) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        end = min(end, row + rows)
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each row's offsets into the words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = at[(at > 0) & (at < len(data))]
    first[edges] |= inside[edges + 1]
    last[edges - 1] |= inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, with A-Z as a-z, and each row's offsets into them."""
    starts, ends, rows = word_spans(data, at)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power("up", _BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power("down", _INVERSE, len(data))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), rows


def shingle_sets(data: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's set of distinct ``width``-word shingles, sorted, and its offsets.

    A row of fewer words has its whole sequence as one shingle; a row without
    words has none.
    """
    words, rows = word_hashes(data, at)
    n = len(words)
    left = np.repeat(rows[1:], np.diff(rows)) - np.arange(n)
    total = np.zeros(n, np.uint64)
    for j, c in enumerate(constants(width, seed=5)):
        part = words[j:] * c
        part[left[: n - j] <= j] = 0
        total[: n - j] += part
    keep = left >= width
    keep[rows[:-1][np.diff(rows) > 0]] = True
    counts = np.concatenate([[0], np.cumsum(keep)])[rows]
    total = mix(total[keep])
    sets = [np.unique(total[a:b]) for a, b in zip(counts[:-1], counts[1:])]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else total), offsets
