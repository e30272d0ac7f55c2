"""Word hashes of Arrow text columns, computed on the UTF-8 bytes with numpy.

A word is a run of bytes other than space and the control characters tab to carriage
return.  Its hash is a polynomial over its bytes modulo 2**64, read from prefix sums,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # text handled at once; one longer text is read in blocks of this size

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive texts: hashes, byte positions within each text, first word of each text."""

    hash: np.ndarray   # uint64
    begin: np.ndarray  # int64
    end: np.ndarray    # int64
    first: np.ndarray  # int64, one more than there are texts


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; at least ``n`` of them."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A pseudo-random 64-bit value for each 64-bit value and seed."""
    x = x + np.uint64((seed * _BASE + _BASE) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices with at most ``size`` bytes of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(lengths), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def hash_words(texts: pa.Array) -> Words:
    """Hash and place every word of every text of a column."""
    raw, at = text_bytes(texts)
    space = _SPACE[raw]
    rows = at[:-1][at[:-1] < at[1:]]  # where texts that aren't empty begin
    before, after = np.ones(len(raw), bool), np.ones(len(raw), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[rows] = True
    after[rows[1:] - 1] = True
    begin, end = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    hashes = np.empty(len(begin), np.uint64)
    k = 0
    while k < len(begin):
        stop = max(k + 1, int(np.searchsorted(end, begin[k] + SLICE_BYTES, "right")))
        lo, hi = begin[k], end[stop - 1]
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((raw[lo:hi].astype(np.uint64) + np.uint64(1)) * _power(_BASE, hi - lo)[:hi - lo], out=sums[1:])
        hashes[k:stop] = (sums[end[k:stop] - lo] - sums[begin[k:stop] - lo]) * _power(_INVERSE, hi - lo)[begin[k:stop] - lo]
        k = stop
    first = np.searchsorted(begin, at)
    row_start = np.repeat(at[:-1], np.diff(first))
    return Words(mixed(hashes), begin - row_start, end - row_start, first)
