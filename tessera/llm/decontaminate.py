"""Find and remove passages of benchmark items in training texts.

The word windows of all items, normalised, become a set of hashes that every worker holds. Each text is
scanned once against it, and a window whose hash is in the set is compared with the item's words, so
a chance collision never marks anything. A set too large to hold is split into parts of a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tessera.functions.batches import bound_batches
from tessera.llm.native import let
from tessera.llm.text_arrays import TextSlice, range_hashes, text_array, text_slices, window_hashes, words
from tessera.session import cut_lineage

#: Letters, digits and every character beyond ASCII make up words.
LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
for _first, _last in ("09", "AZ", "az"):
    LETTER_OR_DIGIT[ord(_first):ord(_last) + 1] = True
LETTER_OR_DIGIT[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

LEAK = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())), T.StructField("spans", T.ArrayType(T.LongType())),
    T.StructField("rest", T.StringType())])


class Windows(NamedTuple):
    """Item windows of one length in order of their hashes: bytes at offsets, items at item_offsets."""

    hashes: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray


def item_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """(window, n, item): each distinct run of ``size`` words of an item, or all its words if they are fewer."""
    lowered = F.translate(F.coalesce(items[text], F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(lowered, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1)))
    runs = let(found, lambda w: F.when(F.size(w) > 0, F.transform(starts(w), lambda i: F.struct(
        F.array_join(F.slice(w, i, F.lit(size)), " ").alias("window"), F.least(F.size(w), F.lit(size)).alias("n")))))
    return (items.select(items[item_id].cast("string").alias("item"), F.explode(runs).alias("run"))
            .select("run.window", "run.n", "item").distinct())


def _window_sets(part: pa.Table) -> dict[int, Windows]:
    """Look-up arrays by window length; ``part`` has the columns window, n and items."""
    sets = {}
    for n in part["n"].unique().to_pylist():
        rows = part.filter(pc.equal(part["n"], n)).combine_chunks()
        grams = rows["window"].combine_chunks()
        text = next(text_slices(grams, 1 << 62))
        found = words(text, LETTER_OR_DIGIT)
        hashes = window_hashes(range_hashes(text, found.start, found.end), n)[found.offsets[:-1]]
        order = np.argsort(hashes)
        sorted_text = next(text_slices(grams.take(pa.array(order)), 1 << 62))
        items = rows["items"].combine_chunks().take(pa.array(order))
        sets[n] = Windows(hashes[order], sorted_text.data, sorted_text.offsets,
                          items.flatten().to_numpy(zero_copy_only=False), items.offsets.to_numpy() - items.offsets[0].as_py())
    return sets


def _equal_ranges(a: np.ndarray, a_start: np.ndarray, b: np.ndarray, b_start: np.ndarray, size: np.ndarray,
                  step: int = 1 << 14) -> np.ndarray:
    """For each i, whether ``size[i]`` bytes (never 0) from a_start[i] equal those from b_start[i]."""
    out = np.zeros(len(size), dtype=bool)
    for i in range(0, len(size), step):
        n = size[i:i + step]
        ends = np.cumsum(n)
        within = np.arange(ends[-1]) - np.repeat(ends - n, n)
        same = a[np.repeat(a_start[i:i + step], n) + within] == b[np.repeat(b_start[i:i + step], n) + within]
        out[i:i + step] = np.logical_and.reduceat(same, ends - n)
    return out


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[i], start[i]+1, ... (size[i] numbers) for every i, end to end."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _scan(text: TextSlice, sets: dict[int, Windows], known_items: list, known_spans: list) -> pa.StructArray:
    """The LEAK struct of each text of a slice, with what earlier parts found."""
    count = len(text.offsets) - 1
    found = words(text, LETTER_OR_DIGIT)
    hashes = range_hashes(text, found.start, found.end, fold_case=True)
    owner = np.repeat(np.arange(count), np.diff(found.offsets))
    # the words of the slice in lower case, one space behind each
    shown = LETTER_OR_DIGIT[text.data]
    shown[found.end[found.end < len(shown)]] = True
    place = np.concatenate([[0], np.cumsum(shown)])
    plain = np.where(LETTER_OR_DIGIT[text.data], LOWER[text.data], 32)[shown]

    edges = np.zeros(len(owner) + 1, np.int64)
    for i, spans in enumerate(known_spans):
        np.add.at(edges, found.offsets[i] + np.array(spans[0::2], np.int64), 1)
        np.add.at(edges, found.offsets[i] + np.array(spans[1::2], np.int64), -1)
    items = [set(names) for names in known_items]
    for n, known in sets.items():
        own = window_hashes(hashes, n)
        at = np.minimum(np.searchsorted(known.hashes, own), len(known.hashes) - 1)
        first = np.flatnonzero((known.hashes[at] == own) & (owner[:len(own)] == owner[n - 1:]))
        at = at[first]
        begin = place[found.start[first]]
        size = place[found.end[first + n - 1]] - begin
        same = size == np.diff(known.offsets)[at]
        same[same] = _equal_ranges(plain, begin[same], known.data, known.offsets[:-1][at[same]], size[same])
        first, at = first[same], at[same]
        np.add.at(edges, first, 1)
        np.add.at(edges, first + n, -1)
        for pair in np.unique(owner[first] * len(known.hashes) + at):
            i, w = divmod(int(pair), len(known.hashes))
            items[i].update(known.items[known.item_offsets[w]:known.item_offsets[w + 1]])

    # a span of one text may touch the first word of the next one, so spans are cut at text borders
    hit = np.cumsum(edges)[:-1] > 0
    before, after = np.zeros(len(hit), bool), np.zeros(len(hit), bool)
    before[1:] = hit[:-1] & (owner[1:] == owner[:-1])
    after[:-1] = hit[1:] & (owner[1:] == owner[:-1])
    first, last = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
    keep = np.ones(len(text.data), dtype=bool)
    keep[_ranges(found.start[first], found.end[last] - found.start[first])] = False
    rest = text_array(text.data[keep], np.concatenate([[0], np.cumsum(keep)])[text.offsets])
    n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[found.offsets])
    spans = np.stack([first, last + 1], axis=1) - found.offsets[owner[first]][:, None]
    span_offsets = 2 * np.searchsorted(owner[first], np.arange(count + 1))
    unhit = pa.scalar(None, pa.string())
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(found.offsets), pa.int64()), pa.array(n_hit, pa.int64()),
         pa.array([sorted(x) for x in items], pa.list_(pa.string())),
         pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), pa.array(spans.reshape(-1), pa.int64())),
         pc.if_else(pa.array(n_hit > 0), rest, unhit)], names=LEAK.names)


def _scanner(shared, text: str):
    """A function over batches that adds what the shared windows hit to what the column ``leak`` holds already."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("leak")
            for part in text_slices(batch.column("doc").field(text)):
                items, spans = (known.field(name)[part.first:part.last].to_pylist() for name in ("items", "spans"))
                docs = batch.column("doc")[part.first:part.last]
                yield pa.RecordBatch.from_arrays([docs, _scan(part, shared.value, items, spans)], names=["doc", "leak"])

    return scan


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               size: int = 10, part_rows: int = 1 << 20) -> DataFrame:
    """Two columns for every row of ``docs``: ``doc``, the row itself, and ``leak``.

    ``leak`` holds n_words; n_hit, the words inside an occurrence of ``size`` consecutive item words (or
    of a shorter item's all words); ``items``, the ids of those items as sorted strings; ``spans``, the
    hit stretches as word numbers (start, end, start, end, ...); and ``rest``, the text without them,
    null where nothing is hit. A null or empty text has no words. An item without an id hits words but is
    not listed; repeated items count once. Workers hold up to ``part_rows`` windows at a time; a larger
    benchmark takes one pass over the texts for each such part.
    """
    bound_batches(docs.sparkSession)
    windows = cut_lineage(item_windows(items, item_id, item_text, size), "windows")
    parts = max(1, -(-windows.count() // part_rows))
    # split by window and item, so that a window that very many items share is split as well
    part = F.pmod(F.xxhash64("window", "item"), F.lit(parts))
    found = docs.select(F.struct(docs["*"]).alias("doc"), F.struct(
        F.array().cast("array<string>").alias("items"), F.array().cast("array<bigint>").alias("spans")).alias("leak"))
    for i in range(parts):
        held = windows.where(part == i).groupBy("window", "n").agg(F.collect_set("item").alias("items")).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(_window_sets(held))
        found = found.mapInArrow(_scanner(shared, text), T.StructType([found.schema["doc"], T.StructField("leak", LEAK)]))
        if i + 1 < parts:
            found = cut_lineage(found, "leaks")
    return found


def remove_leaks(docs: DataFrame, items: DataFrame, text: str = "text", whole_documents: bool = False, **options) -> DataFrame:
    """``docs`` without benchmark passages, or without the documents that hold any; all columns stay."""
    found = find_leaks(docs, items, text, **options)
    if whole_documents:
        return found.where("leak.n_hit = 0").select("doc.*")
    cut: Column = F.coalesce("leak.rest", F.col("doc")[text])
    return found.select(F.col("doc").withField(f"`{text}`", cut).alias("doc")).select("doc.*")
