"""Remove byte strings that an earlier document already has, found in a sparse suffix array.

Every string of ``length`` bytes holds an anchor: the position of its smallest 24-byte hash. Equal
strings have it at the same place, so it is enough to sort the suffixes that start at anchors, one in
fourteen. A first pass finds the anchors that occur in two documents; only those move, each with the
bytes around it that a string of that length can reach.

In each group the suffixes are sorted, and a stack turns their common prefixes into a tree of intervals: the
suffixes of one interval agree on its depth in bytes. The bytes before them, sorted and scanned the same way, split
an interval wherever its members extend differently to the left. What is left are the maximal repeats, each with
all of its occurrences, not only with neighbours in the array. All but those in the first document are cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tessera.functions.batches import bound_batches
from tessera.llm.bitmaps import collect_bitmap, filter_batch, may_contain
from tessera.llm.text_arrays import TextSlice, range_hashes, text_slices
from tessera.session import cut_lineage

GRAM = 24
SLICE_BYTES, SLICES = 1 << 18, 8  # text is read in slices, and a few of them are sorted together


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` values in a row; the result is ``width - 1`` shorter."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def anchors(text: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all strings of ``length`` bytes within one text."""
    size, width = len(text.data), length - GRAM + 1
    if size < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(size - GRAM + 1)
    hashes = range_hashes(text, starts, starts + GRAM) | np.uint64(1)
    lowest = _sliding(hashes, width, np.minimum)
    ends = np.repeat(text.offsets[1:], np.diff(text.offsets))[:len(lowest)]
    lowest[starts[:len(lowest)] + length > ends] = 0
    padded = np.zeros(len(lowest) + 2 * (width - 1), np.uint64)
    padded[width - 1:width - 1 + len(lowest)] = lowest
    found = np.flatnonzero(_sliding(padded, width, np.maximum) == hashes)
    return found, hashes[found]


def _by_bucket(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Indices of sorted ``hashes`` by their first ``bits`` bits."""
    edges = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
    for bucket in np.flatnonzero(np.diff(edges)):
        yield int(bucket), slice(edges[bucket], edges[bucket + 1])


def _middle(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits after the bucket's."""
    return ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def _anchor_hashes(length: int, bits: int, firsts):
    """(bucket, hashes): anchor hashes of a few slices; twice where two of their documents have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (filter_batch(batch, firsts.value, "mark") for batch in batches)
        for texts in (some for batch in batches for some in batched(text_slices(batch.column("text"), SLICE_BYTES), SLICES)):
            hashes, docs = [], []
            for text in texts:
                position, found = anchors(text, length)
                hashes.append(found)
                docs.append(np.searchsorted(text.offsets, position, side="right") + text.first)
            if not sum(map(len, hashes)):
                continue
            hashes, docs = np.concatenate(hashes), np.concatenate(docs)
            order = np.argsort(hashes)
            hashes, docs = hashes[order], docs[order]
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            shared = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
            hashes = np.repeat(hashes[first], 1 + shared)
            parts = [(b, _middle(hashes[s], bits).tobytes()) for b, s in _by_bucket(hashes, bits)]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()),
                                              pa.array([p[1] for p in parts], pa.binary())], ["bucket", "hashes"])
    return run


def _repeated_bits(filter_bits: int):
    """The part of the filter for one bucket: bits of hashes that came more than once."""
    def run(table: pa.Table) -> pa.Table:
        values = np.sort(np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint32))
        bits = np.zeros(1 << filter_bits, bool)
        bits[values[1:][values[1:] == values[:-1]] >> np.uint32(32 - filter_bits)] = True
        return pa.table({"bucket": table.column("bucket").slice(0, 1), "bits": pa.array([np.packbits(bits).tobytes()])})
    return run


FIELDS = {"hash": np.uint64, "id": np.int64, "tag": np.int64, "position": np.uint32, "before": np.uint8, "after": np.uint8}


def _packed(rows: dict[str, np.ndarray]) -> bytes:
    return pa.compress(b"".join(np.ascontiguousarray(rows[n]).astype(k).tobytes() for n, k in [*FIELDS.items(), ("bytes", np.uint8)]),
                       codec="zstd", asbytes=True)


def _unpacked(data: list[bytes], counts: list[int], reach: int) -> dict[str, np.ndarray]:
    """The rows of several packed parts together."""
    widths = {**{n: np.dtype(k).itemsize for n, k in FIELDS.items()}, "bytes": 2 * reach}
    edges = np.cumsum([0, *widths.values()])
    parts = [memoryview(pa.decompress(d, n * int(edges[-1]), codec="zstd", asbytes=True)) for d, n in zip(data, counts)]
    joined = {name: b"".join(p[n * low:n * high] for p, n in zip(parts, counts)) for name, low, high in zip(widths, edges, edges[1:])}
    rows = {name: np.frombuffer(joined[name], kind) for name, kind in FIELDS.items()}
    return rows | {"bytes": np.frombuffer(joined["bytes"], np.uint8).reshape(-1, 2 * reach)}


def _surroundings(text: TextSlice, position: np.ndarray, before: np.ndarray, after: np.ndarray, reach: int) -> np.ndarray:
    """The ``reach`` bytes before each anchor, nearest first, and those behind it; zero beyond the text."""
    padded = np.concatenate([np.zeros(reach, np.uint8), text.data, np.zeros(GRAM + reach, np.uint8)])
    stretch = np.lib.stride_tricks.sliding_window_view(padded, reach)
    column = np.arange(reach)
    left = np.where(column < before[:, None], stretch[position][:, ::-1], 0)
    right = np.where(column < after[:, None] - GRAM, stretch[position + reach + GRAM], 0)
    return np.concatenate([left, right], axis=1).astype(np.uint8)


def _contexts(length: int, bits: int, wanted, firsts):
    """Per bucket, the anchors that may repeat with the bytes around them, as packed arrays.

    Of equal surroundings in a few slices only the first document's travel. The others are wholly repeated;
    they go along as finished spans.
    """
    reach = length - GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_ = wanted.value
        size = int(np.log2(len(filter_) * 8 >> bits))
        batches = (filter_batch(batch, firsts.value, "mark") for batch in batches)
        for batch, texts in ((batch, some) for batch in batches for some in batched(text_slices(batch.column("text"), SLICE_BYTES), SLICES)):
            rows: dict[str, list] = {name: [] for name in [*FIELDS, "bytes", "same"]}
            ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
            for text in texts:
                position, hashes = anchors(text, length)
                bit = ((hashes >> np.uint64(64 - bits)).astype(np.int64) << size) + (_middle(hashes, bits) >> np.uint32(32 - size))
                maybe = (filter_[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
                position, hashes = position[maybe], hashes[maybe]
                doc = np.searchsorted(text.offsets, position, side="right") - 1
                before = np.minimum(position - text.offsets[doc], reach)
                after = np.minimum(text.offsets[doc + 1] - position, length)
                same = range_hashes(text, position - before, position + after)
                for name, value in zip(rows, (hashes, ids[doc + text.first], tags[doc + text.first], position - text.offsets[doc], before,
                                              after, _surroundings(text, position, before, after, reach), same + before.astype(np.uint64))):
                    rows[name].append(value)
            # one column at a time is joined and sorted, so that the rows are in memory about once
            all_ = {name: np.concatenate(parts) for name in list(rows) if (parts := rows.pop(name))}
            parts = None
            if not all_ or not len(all_["hash"]):
                continue
            order = np.lexsort((all_["id"], all_["same"], all_["hash"]))
            for name in all_:
                all_[name] = all_[name][order]
            fresh = np.concatenate([[True], (all_["hash"][1:] != all_["hash"][:-1]) | (all_["same"][1:] != all_["same"][:-1])])
            later = all_["id"] > all_["id"][np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
            out: dict[str, list] = {name: [] for name in ["bucket", "n", "anchors", "done"]}
            for bucket, part in _by_bucket(all_["hash"], bits):
                done = {name: values[part][later[part]] for name, values in all_.items()}
                span = (done["position"] - done["before"]) << 8 | (done["before"] + done["after"])
                out["bucket"].append(bucket)
                out["n"].append(int((~later[part]).sum()))
                out["anchors"].append(_packed({name: values[part][~later[part]] for name, values in all_.items()}))
                out["done"].append(np.stack([done["id"], done["tag"], span]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(out["bucket"], pa.int32()), pa.array(out["n"], pa.int32()),
                                              pa.array(out["anchors"], pa.binary()), pa.array(out["done"], pa.binary())], list(out))
            all_ = out = order = fresh = later = done = None
            pa.default_memory_pool().release_unused()
    return run


def _order(data: np.ndarray, limit: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Rows sorted by ``keys``, then by their first ``limit`` bytes; an end comes before any byte."""
    padded = np.zeros((len(data), -(-data.shape[1] // 8) * 8), np.uint8)
    padded[:, :data.shape[1]] = data
    return np.lexsort([limit, *padded.view(">u8").astype(np.uint64).T[::-1], *keys])


def _common(data: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the one before, within the limits of both; -1 for the first."""
    differs = np.ones((len(data), data.shape[1] + 1), bool)
    differs[1:, :-1] = data[1:] != data[:-1]
    common = differs.argmax(axis=1)
    common[1:] = np.minimum(common[1:], np.minimum(limit[1:], limit[:-1]))
    common[:1] = -1
    return common


def intervals(common: np.ndarray, least: int) -> np.ndarray:
    """(depth, begin, end) of each maximal stretch of sorted rows that share ``depth`` bytes, ``least`` or more.

    ``common`` is what each row shares with the one before. Open intervals wait on a stack; one closes where
    the common prefix gets shorter than it.
    """
    deep = common >= least
    places = np.flatnonzero(deep | np.concatenate([[False], deep[:-1]]))
    found, stack = [], []
    for place, depth in zip([*places.tolist(), len(common)], [*common[places].tolist(), -1]):
        begin = place - 1
        while stack and stack[-1][0] > depth:
            above, begin = stack.pop()
            found.append((above, begin, place))
        if depth >= least and not (stack and stack[-1][0] == depth):
            stack.append((depth, begin))
    return np.array(found, np.int64).reshape(-1, 3)


def _by_depth(common: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(depth, interval, place) of all rows in intervals, one depth at a time; there they do not overlap."""
    found = intervals(common, least)
    for depth in np.unique(found[:, 0]):
        _, begin, end = found[found[:, 0] == depth].T
        size = end - begin
        yield int(depth), np.repeat(np.arange(len(size)), size), np.arange(size.sum()) + np.repeat(end - np.cumsum(size), size)


def _starts(group: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[:len(group)])


def maximal_repeats(rows: dict[str, np.ndarray], length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(back, ahead, group, row): strings of ``length`` bytes or more around equal anchors, with all occurrences.

    A string reaches from ``back`` bytes before the anchor to ``ahead`` bytes from its start on. Its occurrences
    are the rows of one group; they are neither all preceded nor all followed by the same byte, as far as
    the surroundings reach.
    """
    reach = length - GRAM
    left, right = rows["bytes"][:, :reach], rows["bytes"][:, reach:]
    before, after = rows["before"].astype(np.int64), rows["after"].astype(np.int64)
    suffixes = _order(right, after, rows["hash"])
    common = _common(right[suffixes], after[suffixes] - GRAM) + GRAM
    common[_starts(rows["hash"][suffixes])] = -1
    rank = np.empty(len(before), np.int64)
    rank[_order(left, before)] = np.arange(len(before))
    for ahead, interval, place in _by_depth(common, GRAM):
        own, branch = suffixes[place], np.cumsum(common <= ahead)[place]
        order = np.argsort(interval * len(rank) + rank[own])
        own, branch, interval = own[order], branch[order], interval[order]
        extension = _common(left[own], before[own])
        extension[_starts(interval)] = -1
        for back, group, member in _by_depth(extension, length - ahead):
            start = _starts(group)
            diverse = np.minimum.reduceat(branch[member], start) != np.maximum.reduceat(branch[member], start)
            yield back, ahead, group[diverse[group]], own[member[diverse[group]]]


def _repeats(length: int):
    """(id, tag, span) of each repeated stretch around the anchors of one bucket; span is start * 256 + size."""
    def run(table: pa.Table) -> pa.Table:
        rows = _unpacked(table.column("anchors").to_pylist(), table.column("n").to_pylist(), length - GRAM)
        ids, back, ahead = rows["id"], np.zeros(len(rows["id"]), np.int64), np.zeros(len(rows["id"]), np.int64)
        for before, after, group, own in maximal_repeats(rows, length):
            if len(own):
                start = _starts(group)
                first = np.repeat(np.minimum.reduceat(ids[own], start), np.diff(start, append=len(own)))
                later = own[ids[own] > first]
                back[later], ahead[later] = np.maximum(back[later], before), np.maximum(ahead[later], after)
        cut = ahead > 0
        spans = (rows["position"][cut].astype(np.int64) - back[cut]) << 8 | (back[cut] + ahead[cut])
        done = [np.frombuffer(b, np.int64).reshape(3, -1) for b in table.column("done").to_pylist()]
        return pa.table([np.concatenate([own, *[d[i] for d in done]]) for i, own in enumerate((ids[cut], rows["tag"][cut], spans))],
                        names=["id", "tag", "span"])
    return run


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))
def merged_spans(spans: pa.Array) -> pa.Array:
    """Overlapping and touching stretches joined, in order."""
    out = []
    for values in spans:
        packed = np.sort(values.values.to_numpy()) if values.is_valid else np.zeros(0, np.int64)
        start, end = packed >> 8, np.maximum.accumulate((packed >> 8) + (packed & 255)) if len(packed) else packed
        cut = np.flatnonzero(start[1:] > end[:-1]) + 1
        edges = zip(start[np.concatenate([[0], cut])].tolist(), end[np.concatenate([cut - 1, [-1]])].tolist()) if len(packed) else ()
        out.append([{"start": a, "end": b} for a, b in edges])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


@F.arrow_udf(T.BinaryType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The UTF-8 bytes of each text outside its spans."""
    out = []
    for text, gone in zip(texts.cast(pa.binary()), spans):
        data, at, kept = text.as_py() or b"", 0, []
        for span in gone.as_py():
            kept.append(data[at:span["start"]])
            at = span["end"]
        out.append(b"".join([*kept, data[at:]]))
    return pa.array(out, pa.binary())


def _fate(firsts, cut):
    """Whether a document is ``whole``, a later copy of an equal text (``copy``), or has spans to look up (``cut``)."""
    @F.arrow_udf(T.StringType())
    def fate(marks: pa.Array) -> pa.Array:
        marks = marks.to_numpy(zero_copy_only=False)
        return pa.array(np.where(~may_contain(firsts.value, marks), "copy", np.where(may_contain(cut.value, marks), "cut", "whole")))
    return fate


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50,
                   filter_bits: int = 28) -> DataFrame:
    """(doc, removed, kept): each input row as a struct, the byte ranges cut, and the remaining bytes.

    A byte goes when a string of ``length`` bytes around it also starts in a document with a smaller
    ``key`` (an integer). Strings are judged on the input. Null texts are empty. Rows that share a key
    do not affect each other; rows without a key come after all others. Columns of any name may be there.

    Later copies of a whole text are settled by its hash and take no further part. Only texts that lose a
    part are shuffled; the others stay where they are. The filter of repeated anchors
    has ``2 ** filter_bits`` bits at every input size: when it fills up, more anchors travel, and the
    result stays the same. A group holds each distinct surrounding of one anchor once per 2 MB of input.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(4, min((parts - 1).bit_length() + 4, filter_bits - 15))  # sixteen groups a partition or more: a group is sorted in memory
    content = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), content.alias("text"), F.xxhash64(content).alias("tag"),
                       F.coalesce(docs[key].cast("long"), F.lit((1 << 63) - 1)).alias("id")).withColumn("mark", F.xxhash64("id", "tag"))
    originals = rows.groupBy("tag", F.octet_length("text").alias("size")).agg(F.min("id").alias("id"))
    firsts = spark.sparkContext.broadcast(collect_bitmap(originals, F.xxhash64("id", "tag"), 1 << 27))
    texts = rows.select("id", "tag", "mark", "text")
    hashes = texts.mapInArrow(_anchor_hashes(length, bits, firsts), "bucket int, hashes binary")
    filter_ = np.zeros((1 << bits, 1 << filter_bits - bits - 3), np.uint8)
    for part in hashes.groupBy("bucket").applyInArrow(_repeated_bits(filter_bits - bits), "bucket int, bits binary").toLocalIterator():
        filter_[part["bucket"]] = np.frombuffer(part["bits"], np.uint8)
    wanted = spark.sparkContext.broadcast(filter_.reshape(-1))
    found = (texts.mapInArrow(_contexts(length, bits, wanted, firsts), "bucket int, n int, anchors binary, done binary")
             .groupBy("bucket").applyInArrow(_repeats(length), "id long, tag long, span long"))
    spans = cut_lineage(found.groupBy("id", "tag").agg(F.collect_list("span").alias("spans"))
                        .select("id", "tag", merged_spans("spans").alias("removed")), "spans")
    cut = spark.sparkContext.broadcast(collect_bitmap(spans, F.xxhash64("id", "tag"), 1 << 27))
    judged = rows.withColumn("fate", _fate(firsts, cut)("mark"))
    size, none = F.octet_length("text").cast("long"), F.array().cast(spans.schema["removed"].dataType)
    settled = judged.where("fate != 'cut'").select("doc", "text", F.when(
        (F.col("fate") == "copy") & (size >= length), F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end"))))
        .otherwise(none).alias("removed"))
    looked_up = (judged.where("fate = 'cut'").join(spans, ["id", "tag"], "left")
                 .select("doc", "text", F.coalesce("removed", none).alias("removed")))
    return settled.union(looked_up).select("doc", "removed", without_spans("text", "removed").alias("kept"))
