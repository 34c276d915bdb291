"""NumPy kernels over the byte buffers of Arrow text columns.

A word is a run of bytes other than space and the control characters 9 to 13, so its borders never
fall inside a UTF-8 character. Whole batches are handled at once: no Python object is made per word.
Texts are walked in slices of a few megabytes, which bounds the working memory; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_rng = np.random.default_rng(20250101)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**i modulo 2**64 for i below ``size``, kept for later calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(1 << (size - 1).bit_length() if size > 1 else 2, base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their bytes end to end, text i at offsets[i]:offsets[i+1]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``max_bytes``; a null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Words of a slice in order: byte ranges, and text i holding words offsets[i]:offsets[i+1]."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


def _runs(inside: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of true bytes, none reaching across a text border."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(inside))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def words(text: TextSlice, word_byte: np.ndarray = WORD_BYTE) -> Words:
    """Maximal runs of the bytes that ``word_byte`` (a flag for each of the 256 values) counts as part of words."""
    return _runs(word_byte[text.data], text.offsets)


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """UTF-8 bytes, text i at offsets[i]:offsets[i+1], as an Arrow column."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def lines(text: TextSlice) -> Words:
    """Non-empty lines, as byte ranges without their line feeds."""
    return _runs(text.data != 10, text.offsets)


def range_hashes(text: TextSlice, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes wherever they stand.

    ``fold_case`` reads the letters A-Z as a-z.
    """
    values = (_FOLDED_VALUE if fold_case else _BYTE_VALUE)[text.data]
    values *= _power_table(_BASE, len(values))[:len(values)]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    hashes = (sums[end] - sums[start]) * _power_table(_INVERSE, len(values) + 1)[start]
    return mix(hashes + (end - start).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` hashes in a row; the result is ``size - 1`` shorter."""
    count = max(len(hashes) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = mix(out + hashes[i:i + count] + np.uint64(i + 1))
    return out
