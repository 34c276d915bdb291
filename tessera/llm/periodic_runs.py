"""Find stretches of text that repeat with a fixed period, and collapse each to one period.

A run with period q holds, for the power of two L with L <= q < 2L, whole aligned blocks of L words that
occur again q words later. At each such scale all blocks are compared with the 2L words behind them
at once: the sum of squared differences of word numbers, for every distance, comes from a number
theoretic transform in exact integer arithmetic, and is zero where the block recurs. Neighbouring
blocks that recur at one distance seed a run, which is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tessera.functions.batches import bound_batches
from tessera.llm.text_arrays import TextSlice, range_hashes, text_array, text_slices, words

#: A prime of the form 15 * 2**27 + 1 with primitive root 31; products of two residues fit in 64 bits.
PRIME, ROOT = 2013265921, 31
FAR = np.iinfo(np.int64).max
#: Values transformed at once; bounds the working memory.
BLOCK_VALUES = 1 << 21

RUNS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))),
    T.StructField("collapsed", T.StringType())])


@cache
def _twiddles(size: int, inverse: bool) -> np.ndarray:
    """The powers 0 to size/2 - 1 of a ``size``-th root of unity."""
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(max(size // 2, 1), np.int64)
    done = 1
    while done < len(powers):
        powers[done:2 * done] = powers[:done] * pow(root, done, PRIME) % PRIME
        done *= 2
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number theoretic transform of each row, its values in bit-reversed order."""
    count, size = rows.shape
    span = size
    while span > 1:
        pairs = rows.reshape(count, size // span, 2, span // 2)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME * _twiddles(span, False) % PRIME], axis=2)
        span //= 2
    return rows.reshape(count, size)


def _invert(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms, in bit-reversed order, are given."""
    count, size = rows.shape
    span = 2
    while span <= size:
        pairs = rows.reshape(count, size // span, 2, span // 2)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _twiddles(span, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME], axis=2)
        span *= 2
    return rows.reshape(count, size) * pow(size, -1, PRIME) % PRIME


def block_recurrences(numbers: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(block, distance) for each of ``starts`` whose ``size`` numbers recur ``size`` to 2 * ``size`` - 1 places later.

    ``size`` is a power of two, and the numbers reach 3 * ``size`` places beyond each start. A sum that
    is only zero modulo the prime can add a pair, but none is missed.
    """
    squares = np.concatenate([[0], np.cumsum(numbers * numbers % PRIME)])
    blocks, distances = [], []
    step = max(1, BLOCK_VALUES // (2 * size))
    for i in range(0, len(starts), step):
        at = starts[i:i + step, None]
        block = np.zeros((len(at), 2 * size), np.int64)
        block[:, :size] = numbers[at + np.arange(size)][:, ::-1]
        behind = numbers[at + size + np.arange(2 * size)]
        products = _invert(_transform(block) * _transform(behind) % PRIME)[:, size - 1:2 * size - 1]
        shifted = at + size + np.arange(size)
        sums = squares[at + size] - squares[at] + squares[shifted + size] - squares[shifted] - 2 * products
        found = np.nonzero(sums % PRIME == 0)
        blocks.append(i + found[0])
        distances.append(size + found[1])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *blocks]), np.concatenate([none, *distances])


def find_runs(numbers: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all maximal runs, by start and then period.

    ``numbers`` are below 2**30, equal for equal words. A run has ``min_repeats`` (4 or more) times its
    smallest period or more, and ``min_length`` words or more.
    """
    count = len(numbers)
    order = np.argsort(numbers, kind="stable")
    recurs = np.full(count, FAR)  # distance to the next equal word
    same = np.flatnonzero(numbers[order[1:]] == numbers[order[:-1]])
    recurs[order[same]] = order[same + 1] - order[same]
    runs, reach = [], np.zeros(count + 1, np.int64)  # reach[i]: the furthest end of a run that starts at i or before
    size = 1
    while size * min_repeats <= count:
        # a block can only recur within 2 * size words if each of its words does
        starts = np.flatnonzero(recurs[:count // size * size].reshape(-1, size).max(axis=1) < 2 * size) * size
        if len(starts):
            # numbers behind the end, all different, match nothing
            padded = np.concatenate([numbers, (1 << 30) + np.arange(3 * size)])
            block, period = block_recurrences(padded, starts, size)
            begin = starts[block]
            order = np.lexsort((begin, period))
            begin, period = begin[order], period[order]
            chain = np.flatnonzero(np.concatenate([[True], (np.diff(begin) != size) | (np.diff(period) != 0)])) \
                if len(begin) else np.zeros(0, np.int64)
            length = np.diff(np.concatenate([chain, [len(begin)]]))
            # where a run of a smaller scale covers a block and its copy, the smallest period is that run's
            covered = reach[begin] >= begin + size + period
            inner = np.logical_or.reduceat(covered, chain) if len(chain) else np.zeros(0, bool)
            # how many words must equal the one a period later
            needed = np.maximum(min_length - period[chain], (min_repeats - 1) * period[chain])
            seeds = np.flatnonzero(~inner & (length >= (needed - size + 1) // size))
            found = []
            for first, blocks, q in zip(begin[chain[seeds]], length[seeds], period[chain[seeds]]):
                low, high = max(first - size, 0), min(first + (blocks + 1) * size, count - q)
                equal = numbers[low:high] == numbers[low + q:high + q]
                change = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8)))
                found += [(low + a, b - a + q, q) for a, b in change.reshape(-1, 2)
                          if b - a + q >= max(min_length, min_repeats * q)]
            if found:
                runs += found
                for start, length, _ in found:
                    reach[start] = max(reach[start], start + length)
                reach = np.maximum.accumulate(reach)
        size *= 2
    found = np.unique(np.array(runs, np.int64).reshape(-1, 3), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(text: TextSlice, min_length: int, min_repeats: int) -> pa.StructArray:
    """The RUNS struct of each text of a slice."""
    count = len(text.offsets) - 1
    found = words(text)
    # one number per distinct word; a number of its own between texts, so that no run crosses a border
    _, numbers = np.unique(range_hashes(text, found.start, found.end), return_inverse=True)
    borders = len(numbers) + np.arange(count)
    joined = np.insert(numbers.astype(np.int64), found.offsets[1:], borders)
    runs = find_runs(joined, min_length, min_repeats)
    begins = found.offsets[:-1] + np.arange(count)  # of each text in ``joined``
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1

    edges = np.zeros(len(joined) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.delete(np.cumsum(edges)[:-1] == 0, found.offsets[1:] + np.arange(count))
    # the kept words, and behind each but the last of a text the byte that follows it
    shown = np.zeros(len(text.data) + 1, np.int8)
    shown[found.start[kept]] = 1
    shown[found.end[kept]] -= 1
    shown = np.cumsum(shown[:-1]) > 0
    owners = np.repeat(np.arange(count), np.diff(found.offsets))[kept]
    spaces = found.end[kept][:-1][owners[1:] == owners[:-1]]
    shown[spaces] = True
    data = text.data.copy()
    data[spaces] = 32
    collapsed = text_array(data[shown], np.concatenate([[0], np.cumsum(shown)])[text.offsets])
    columns = [pa.array(x, pa.int64()) for x in (runs[:, 0] - begins[owner], runs[:, 1], runs[:, 2])]
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)), pa.int32()),
                                      pa.StructArray.from_arrays(columns, names=["start", "length", "period"]))
    return pa.StructArray.from_arrays([pa.array(np.diff(found.offsets), pa.int64()), listed, collapsed], names=RUNS.names)


def periodic_runs(docs: DataFrame, text: str = "text", min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Two columns for every row of ``docs``: ``doc``, the row itself, and ``repeats``.

    ``repeats`` holds n_words; ``runs``, every maximal stretch of words with a smallest period that fits
    in it ``min_repeats`` times or more (start counted in words from 0, length, period), by start and
    period; and ``collapsed``, the words left when each run keeps its first period only, one space
    between them. Texts are handled whole; a null, empty or blank one has no words and no runs.
    """
    if min_repeats < 4:
        raise ValueError("min_repeats must be 4 or more")
    bound_batches(docs.sparkSession)

    def add_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("doc").field(text)):
                rows = batch.slice(part.first, part.last - part.first)
                yield rows.append_column("repeats", _collapse(part, min_length, min_repeats))

    rows = docs.select(F.struct(docs["*"]).alias("doc"))
    return rows.mapInArrow(add_runs, T.StructType([*rows.schema, T.StructField("repeats", RUNS)]))
