"""Hashes of words and byte strings for whole Arrow text columns, computed with numpy.

A text column arrives in a task as one buffer of UTF-8 bytes with row offsets.
A polynomial prefix hash over that buffer gives the hash of any byte range from
two look-ups, so words, shingles and windows need no Python loop over texts.

With ``P[i] = sum(code[b_j] * BASE**j for j < i)`` (modulo 2**64) the range
``[s, e)`` hashes to ``(P[e] - P[s]) * BASE**-s``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 1 << 20


def _codes(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


BYTE_CODES = _codes(7)
WORD_CODES = _codes(11)
WORD_CODES[ord("A"):ord("Z") + 1] = WORD_CODES[ord("a"):ord("z") + 1]
IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base**i`` for i below ``n``, from a table that grows by doubling."""
    return _powers(base, 1 << max(16, int(n).bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``limit`` bytes: first row, bytes, row offsets into them.

    A null text counts as empty; a text longer than the limit makes a run of its own.
    """
    texts = pc.fill_null(batch.column(column), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32 if pa.types.is_string(texts.type) else np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def prefix_hash(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """``P`` of the module's formula, one longer than ``data``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(BASE, len(data)), out=out[1:])
    return out


def range_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``[start, end)``; equal bytes give equal hashes anywhere."""
    return (prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts]


def words(data: np.ndarray, offsets: np.ndarray, stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the offsets of each row's words.

    A word is a run of letters and digits; ASCII case is ignored.  With
    ``stem``, only that many first bytes of each word count.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    if stem:
        ends = np.minimum(ends, starts + stem)
    return mix(range_hash(prefix_hash(data, WORD_CODES), starts, ends)), np.searchsorted(starts, offsets)


def shingles(word: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words and the row each lies in.

    A row with fewer words, but some, has all its words as its one shingle.
    """
    counts = np.diff(offsets)
    row_of = np.repeat(np.arange(len(counts)), counts)
    if len(word) < size:
        word = np.concatenate([word, np.zeros(size - len(word), np.uint64)])
        row_of = np.concatenate([row_of, np.full(size - len(row_of), -1)])
    n = len(word) - size + 1
    out = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(BASE, size)):
        out += word[k:k + n] * factor
    whole = (row_of[:n] == row_of[size - 1:]) & (row_of[:n] >= 0)
    out, rows = out[whole], row_of[:n][whole]
    few = np.flatnonzero((counts > 0) & (counts < size))
    if len(few):
        factors = powers(BASE, size)
        short = [np.sum(word[offsets[r]:offsets[r + 1]] * factors[:counts[r]], dtype=np.uint64) for r in few]
        out, rows = np.concatenate([out, np.array(short, np.uint64)]), np.concatenate([rows, few])
        order = np.argsort(rows, kind="stable")
        out, rows = out[order], rows[order]
    return mix(out), rows


def counted(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, key) pairs, sorted, with their counts."""
    if not len(keys):
        return rows, keys, np.zeros(0, np.int64)
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])]))
    return rows[first], keys[first], np.diff(np.concatenate([first, [len(keys)]]))
