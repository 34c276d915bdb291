"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes gives two signature values, its minimum and its maximum, so a
signature of 160 values costs 80 permutations. Documents that agree on one of 32 bands of five values
are candidates; a pair with a similarity of 0.8 is missed with a chance of about 3 in a million.

Links are confirmed on the full shingle sets. Documents with equal sets stand for each other. In each
bucket all are first compared with one of them; what is then in one component needs no further
comparison. Documents of buckets that still hold several components are compared across components
where they share one of their rare shingles, which all similar ones do: first with one document per
shingle, then, where components still differ, with all. A group of many copies thus
costs a few comparisons per copy, and so does one of many texts that are related but not similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.batches import bound_batches
from tessera.llm.bitmaps import collect_bitmap, filter_batch
from tessera.llm.components import connected_components
from tessera.llm.text_arrays import mix, range_hashes, text_slices, window_hashes, words
from tessera.session import cut_lineage

BANDS, ROWS = 32, 5
_rng = np.random.default_rng(8)
_FACTORS = _rng.integers(1, 1 << 63, BANDS * ROWS // 2, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts: distinct shingle hashes end to end, and where each text's begin.

    A text with fewer words than ``size`` has its whole word sequence as one shingle.
    """
    for text in text_slices(texts):
        found = words(text)
        hashes = range_hashes(text, found.start, found.end, fold_case=True)
        counts = np.diff(found.offsets)
        full = window_hashes(hashes, size)
        short = {n: window_hashes(hashes, n) for n in range(1, size)}
        sets = []
        for first, n in zip(found.offsets.tolist(), counts.tolist()):
            one = np.sort(full[first:first + n - size + 1] if n >= size else short[n][first:first + 1] if n else full[:0])
            sets.append(one[np.concatenate([one[:1] == one[:1], one[1:] != one[:-1]])])
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _per_set(values: np.ndarray, offsets: np.ndarray, reduce: np.ufunc) -> np.ndarray:
    out = np.zeros(len(offsets) - 1, np.uint64)
    filled = np.diff(offsets) > 0
    if filled.any():
        out[filled] = reduce.reduceat(values, offsets[:-1][filled])
    return out


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, tags, bands = [], [], []
            for values, offsets in shingle_sets(batch.column("text"), size):
                lows, highs = [], []
                for factor in _FACTORS:
                    permuted = values * factor
                    lows.append(_per_set(permuted, offsets, np.minimum))
                    highs.append(_per_set(permuted, offsets, np.maximum))
                rows = np.stack(lows + highs, axis=1).reshape(-1, BANDS, ROWS)
                key = np.zeros(rows.shape[:2], np.uint64)
                for i in range(ROWS):
                    key = mix(key + rows[:, :, i] + np.uint64(i + 1))
                counts.append(np.diff(offsets))
                tags.append([_per_set(mix(values + np.uint64(seed)), offsets, np.add) for seed in (1, 2)])
                bands.append(key)
            if not counts:
                continue
            keys = np.concatenate(bands).view(np.int64)
            spans = np.arange(len(keys) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.concatenate(counts)),
                *[pa.array(np.concatenate([t[i] for t in tags]).view(np.int64)) for i in range(2)],
                pa.ListArray.from_arrays(pa.array(spans), pa.array(keys.reshape(-1)))],
                ["id", "n_shingles", "tag", "tag2", "bands"])
    return run


def _sets(size: int, wanted):
    """(id, tag, shingles) of the documents whose id may be wanted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = filter_batch(batch, wanted.value, "hash")
            row = 0
            for values, offsets in shingle_sets(batch.column("text"), size):
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(row, n),
                    pa.array(_per_set(mix(values + np.uint64(1)), offsets, np.add).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))],
                    ["id", "tag", "shingles"])
                row += n
    return run


def _node(id_: str | Column = "id", tag: str | Column = "tag") -> Column:
    """One set of shingles: the smallest document id that has it, and a tag for rows that share an id."""
    return F.struct(F.col(id_).alias("id") if isinstance(id_, str) else id_, F.col(tag).alias("tag"))


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of which any two similar ``sets`` (node, shingles) have one in common.

    Of n shingles, similar sets share ``percent`` in a hundred, so both have a shingle in common among
    the rarest of each, as many as may be missing and one more. Where the first such shingle stands
    also bounds how many can follow. No similar pair is left out.
    """
    terms = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = terms.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    ranked = (terms.join(shared, "shingle").groupBy("node", "n")
              .agg(F.array_sort(F.collect_list(F.struct("times", "shingle"))).alias("shared"))
              .withColumn("alone", F.col("n") - F.size("shared"))
              .withColumn("reach", F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.col("alone")).where("reach > 0"))
    place = lambda x, i: F.struct(
        x["shingle"].alias("shingle"), (F.col("n") - F.col("alone") - i).alias("ahead"),
        F.slice("shared", F.greatest(i - 7, F.lit(1)), F.least(i, F.lit(8)))["shingle"].alias("before"))
    return ranked.select("node", "n", F.inline(F.transform(F.slice("shared", 1, F.col("reach").cast("int")), place)))


def rare_shingle_pairs(rare: DataFrame, roots: DataFrame, percent: int, one_each: bool = False) -> DataFrame:
    """Pairs (a, b) that share a rare shingle, can be similar enough and have different ``roots`` (node, root).

    With ``one_each``, all that have a shingle are compared with a single one of them, another for each shingle.
    """
    a = rare.join(roots, "node")
    b = a
    if one_each:
        row = F.struct(F.xxhash64("shingle", "node").alias("order"), "node", "root", "n", "ahead", "before")
        b = a.groupBy("shingle").agg(F.min(row).alias("r")).select("shingle", "r.node", "r.root", "r.n", "r.ahead", "r.before")
    a, b = a.alias("a"), b.alias("b")
    enough = F.least("a.ahead", "b.ahead") * (100 + percent) >= percent * (F.col("a.n") + F.col("b.n"))
    # a pair that shares one of the eight shingles before this one is found there
    once = F.lit(True) if one_each else (F.col("a.node") < F.col("b.node")) & ~F.arrays_overlap("a.before", "b.before")
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root")) & once & enough)
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, percent: int = 80,
                    filter_bits: int = 1 << 25) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when 100 * |intersection| >= ``percent`` * |union| of their sets of
    ``shingle``-word runs; component_id is the smallest key reachable over links. Texts that are null
    or have no word link with nothing. Repeated rows link with each other like other copies. A row
    without a key takes part but gives no component its name.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    kind = docs.select(docs[key]).schema[0].dataType.simpleString()
    source = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    signed = cut_lineage(source.mapInArrow(_signatures(shingle), f"id {kind}, n_shingles long, tag long, tag2 long, "
                                           "bands array<long>"), "signatures")
    sets = cut_lineage(signed.where("n_shingles > 0").groupBy("tag", "tag2", "n_shingles")
                       .agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "sets")

    members = sets.select(_node().alias("node"), "n_shingles", F.explode("bands").alias("band"))
    by_hash = F.struct(F.xxhash64("node").alias("order"), "node", "n_shingles")
    buckets = members.groupBy("band").agg(F.min(by_hash).alias("centre"), F.count("*").alias("n")).where("n > 1")
    similar_size = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    in_buckets = cut_lineage(members.join(buckets.select("band", "centre"), "band"), "buckets")
    first = (in_buckets.where("node != centre.node").where(similar_size(F.col("n_shingles"), F.col("centre.n_shingles")))
             .select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct())

    wanted = collect_bitmap(in_buckets, F.xxhash64("node.id"), filter_bits)
    shared = spark.sparkContext.broadcast(wanted)
    full = (source.withColumn("hash", F.xxhash64("id"))
            .mapInArrow(_sets(shingle, shared), f"id {kind}, tag long, shingles array<long>"))
    full = cut_lineage(full.select(_node().alias("node"), "shingles")
                       .join(in_buckets.select("node").distinct(), "node", "left_semi"), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        a = full.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
        b = full.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
        both = pairs.join(a, "a").join(b, "b").withColumn("common", F.size(F.array_intersect("x", "y")))
        return both.where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b")

    links = cut_lineage(confirmed(first), "links")

    def roots_of(nodes: DataFrame) -> DataFrame:
        found = connected_components(links, "a", "b")
        return cut_lineage(nodes.join(found, "node", "left").withColumn("root", F.coalesce("root", "node")), "roots")

    labelled = roots_of(in_buckets.select("band", "node"))
    split = labelled.groupBy("band").agg(F.min("root").alias("main"), F.max("root").alias("other")).where("main != other")
    unsettled = cut_lineage(labelled.join(split.select("band"), "band", "left_semi").select("node", "root").distinct(), "unsettled")
    rare = cut_lineage(rare_shingles(full.join(unsettled.select("node"), "node"), percent), "rare")
    links = cut_lineage(links.union(confirmed(rare_shingle_pairs(rare, unsettled, percent, one_each=True))), "links")
    unsettled = roots_of(unsettled.select("node"))
    links = cut_lineage(links.union(confirmed(rare_shingle_pairs(rare, unsettled, percent))), "links")
    found = connected_components(links, "a", "b")

    named = (sets.join(found, _node() == found["node"], "left")
             .select("tag", "tag2", F.coalesce("root.id", "id").alias("component_id")))
    out = signed.join(named, ["tag", "tag2"], "left").select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    return out.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
