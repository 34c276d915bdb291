"""Score texts with a bigram model whose counts live in a log-frequency Bloom filter.

Counts are rounded to powers of two. A word or word pair with a count of 2**k is entered k + 1 times,
each time with another salt, so its level is found by probing until one probe fails. Single occurrences
have level 1, which tells them from unseen ones. What is left per entry is a few bits, whatever its length.

The filter is built in parts on the cluster and sent to every worker. It grows with the number of
distinct entries, at ``bits_per_entry`` for each of their levels. Exact word counts never leave the shuffle: the
plain word score of a text is the sum over its words of terms computed where the counts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.batches import bound_batches
from tessera.llm.text_arrays import TextSlice, mix, range_hashes, text_slices, words
from tessera.session import cut_lineage

END = np.uint64(0x5EED0FE4D0F7E87)
PROBES = 2
#: How often an unseen word counts as seen, as in the smoothed word score.
UNSEEN = 0.5


def tokens(text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of a slice and where each text's begin: its words, A-Z lower-cased, then one end."""
    found = words(text)
    hashes = range_hashes(text, found.start, found.end, fold_case=True)
    offsets = found.offsets + np.arange(len(found.offsets))
    out = np.full(offsets[-1], END, np.uint64)
    is_word = np.ones(len(out), bool)
    is_word[offsets[1:] - 1] = False
    out[is_word] = hashes
    return out, offsets


def pairs(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each token joined with the one before it; a text starts after an end."""
    before = np.concatenate([[END], hashes[:-1]])
    before[offsets[:-1]] = END
    return mix(before * np.uint64(3) + hashes)


def _counts(buckets: int):
    """Packed counts of a few slices: words by text (pair = false) and pairs of training texts (pair = true)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in ((b, some) for b in batches for some in batched(text_slices(b.column("text")), 4)):
            row, train = batch.column("row").to_numpy(), batch.column("train").to_numpy(zero_copy_only=False)
            word, owner, pair = [], [], []
            for text in texts:
                hashes, offsets = tokens(text)
                doc = np.repeat(np.arange(text.first, text.last), np.diff(offsets))
                word.append(hashes)
                owner.append(doc)
                pair.append(pairs(hashes, offsets)[train[doc]])
            word, owner, pair = (np.concatenate(x) for x in (word, owner, pair))
            order = np.argsort(word)
            word, owner = word[order], row[owner[order]] * 2 + train[owner[order]]
            part = (word >> np.uint64(32)).astype(np.int64) * buckets >> 32
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(word)))
            edge = np.searchsorted(part[starts], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(edge)):
                low, high = edge[b], edge[b + 1]
                own = slice(starts[low], starts[high] if high < len(starts) else None)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([b], pa.int32()), "pair": [False], "hashes": [word[starts[low:high]].tobytes()],
                    "counts": [sizes[low:high].astype(np.uint32).tobytes()], "rows": [owner[own].tobytes()]})
            pair, n = np.unique(pair, return_counts=True)
            edge = np.searchsorted((pair >> np.uint64(32)).astype(np.int64) * buckets >> 32, np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(edge)):
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([b], pa.int32()), "pair": [True], "hashes": [pair[edge[b]:edge[b + 1]].tobytes()],
                    "counts": [n[edge[b]:edge[b + 1]].astype(np.uint32).tobytes()], "rows": [b""]})
    return run


def _positions(hashes: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    for probe in range(PROBES):
        yield (mix(hashes + np.uint64(PROBES * level + probe + 1)) % np.uint64(bits)).astype(np.int64)


TERMS = {"row": np.int64, "n": np.int64, "n_known": np.int64, "log_counts": np.float64}


def _filter_part(bits_per_entry: float, groups: int):
    """For one bucket: its filter and its totals by level, and each text's share of the plain word score.

    The shares come packed, one row per group of texts, to be summed by ``_summed_terms``.
    """
    def run(key: tuple, table: pa.Table) -> pa.Table:
        is_pair = key[1].as_py()
        read = lambda name, kind: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
        hashes, counts = read("hashes", np.uint64), read("counts", np.uint32)
        known, at = np.unique(np.concatenate(hashes), return_inverse=True)
        if is_pair:
            total = np.bincount(at, np.concatenate(counts)).astype(np.int64)
            terms = None
        else:
            owner, word = np.concatenate(read("rows", np.int64)), np.repeat(at, np.concatenate(counts))
            total = np.bincount(word, owner & 1, len(known)).astype(np.int64)
            row, place = np.unique(owner >> 1, return_inverse=True)
            order = np.argsort(row % groups, kind="stable")
            terms = {"row": row, "n": np.bincount(place), "n_known": np.bincount(place, total[word] > 0),
                     "log_counts": np.bincount(place, np.log10(total[word] + 0.5))}
            terms = {name: terms[name][order].astype(kind) for name, kind in TERMS.items()}
        level = np.frexp(total)[1]
        bits = max(64, int(level.sum() * bits_per_entry) // 8 * 8 + 8)
        filled = np.zeros(bits, bool)
        for step in range(int(level.max(initial=0))):
            for position in _positions(known[level > step], step, bits):
                filled[position] = True
        types = np.bincount(level[total > 0], minlength=64)
        sums = np.bincount(level, total, minlength=64).astype(np.int64)
        out = [{"bucket": key[0].as_py(), "pair": is_pair, "filter": np.packbits(filled, bitorder="little").tobytes(),
                "types": types.tolist(), "sums": sums.tolist()}]
        if terms:
            edges = np.searchsorted(terms["row"] % groups, np.arange(groups + 1))
            out += [{"group": int(g), **{name: terms[name][edges[g]:edges[g + 1]].tobytes() for name in TERMS}}
                    for g in np.flatnonzero(np.diff(edges))]
        return pa.Table.from_pylist(out, schema=pa.schema([
            ("bucket", pa.int32()), ("pair", pa.bool_()), ("filter", pa.binary()), ("types", pa.list_(pa.int64())),
            ("sums", pa.list_(pa.int64())), ("group", pa.int32()), *[(name, pa.binary()) for name in TERMS]]))
    return run


def _summed_terms(table: pa.Table) -> pa.Table:
    """One row per text from the packed shares of all buckets."""
    row, *terms = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in TERMS.items())
    row, place = np.unique(row, return_inverse=True)
    return pa.table([row, *[np.bincount(place, term).astype(term.dtype) for term in terms]], names=list(TERMS))


class CountFilter:
    """Rounded counts of hashed entries, kept in one bit array cut into parts."""

    def __init__(self, parts: list[tuple[int, bytes]], types: np.ndarray, sums: np.ndarray, buckets: int):
        sizes = np.full(buckets, 8, np.int64)
        for bucket, data in parts:
            sizes[bucket] = len(data) * 8
        self.sizes, self.starts = sizes, np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self.data = np.zeros(sizes.sum() // 8, np.uint8)
        for bucket, data in parts:
            start = self.starts[bucket] // 8
            self.data[start:start + len(data)] = np.frombuffer(data, np.uint8)
        #: What an entry of each level occurred on average; level 0 holds unseen entries.
        self.means = np.where(types > 0, sums / np.maximum(types, 1), 0.0)
        #: A false hit can lead to a level that no entry has; it counts as the next lower one that has some.
        self.nearest = np.maximum.accumulate(np.where(types > 0, np.arange(len(types)), 0))

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        bucket = (hashes >> np.uint64(32)).astype(np.int64) * len(self.sizes) >> 32
        level, left = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        for step in range(63):
            own, inside = bucket[left], np.ones(len(left), bool)
            for probe in range(PROBES):
                salted = mix(hashes[left] + np.uint64(PROBES * step + probe + 1))
                bit = self.starts[own] + (salted % self.sizes[own].astype(np.uint64)).astype(np.int64)
                inside &= (self.data[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
            left = left[inside]
            if not len(left):
                break
            level[left] += 1
        return self.nearest[level]


def _scores(model, weight: float):
    """(row, score): log10 probability of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, double, n_tokens = model.value
        for batch in batches:
            scores = []
            for text in text_slices(batch.column("text")):
                hashes, offsets = tokens(text)
                level = single.levels(hashes)
                word = np.where(level > 0, single.means[level], UNSEEN) / n_tokens
                before = np.concatenate([[0], level[:-1]])
                before[offsets[:-1]] = single.levels(np.array([END]))[0]
                seen = double.levels(pairs(hashes, offsets))
                base = single.means[before]
                after = np.where((seen > 0) & (before > 0), double.means[seen] / np.maximum(base, 1), 0.0)
                share = np.where(before > 0, weight, 0.0)
                chance = share * np.minimum(after, 1.0) + (1 - share) * word
                scores.append(np.add.reduceat(np.log10(chance), offsets[:-1]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.concatenate(scores or [np.zeros(0)]))],
                                             ["row", "score"])
    return run


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text", pair_weight: float = 0.3,
                bits_per_entry: float = 8.0) -> DataFrame:
    """(key, trained, n_tokens, n_known, train_tokens, base_score, score) for every row.

    The model learns from the rows where ``train`` is true. ``score`` mixes the chance of a word after
    the one before it with its overall chance; ``base_score`` uses smoothed exact word counts alone.
    Both are log10 probabilities of the whole text with its end. A null or empty text is only an end.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    rows = rows.withColumn("row", F.shiftrightunsigned(F.xxhash64("key", "text"), 2))
    counted = rows.select("row", "train", "text").mapInArrow(
        _counts(buckets), "bucket int, pair boolean, hashes binary, counts binary, rows binary")
    parts = cut_lineage(counted.groupBy("bucket", "pair").applyInArrow(
        _filter_part(bits_per_entry, buckets),
        "bucket int, pair boolean, filter binary, types array<long>, sums array<long>, group int, "
        "row binary, n binary, n_known binary, log_counts binary"), "counts")
    filters, totals = {}, {}
    for pair in (False, True):
        found = parts.where(F.col("pair") == pair).select("bucket", "filter", "types", "sums").collect()
        types, sums = (np.sum([r[c] for r in found] or [[0] * 64], axis=0) for c in ("types", "sums"))
        filters[pair] = CountFilter([(r["bucket"], bytes(r["filter"])) for r in found], types, sums, buckets)
        totals[pair] = int(types.sum()), int(sums.sum())
    n_types, n_tokens = totals[False]
    model = spark.sparkContext.broadcast((filters[False], filters[True], max(n_tokens, 1)))
    scored = rows.select("row", "text").mapInArrow(_scores(model, pair_weight), "row long, score double")
    scored = scored.groupBy("row").agg(F.first("score").alias("score"), F.count("*").alias("same"))
    terms = (parts.where("group is not null").select("group", *TERMS).groupBy("group")
             .applyInArrow(_summed_terms, "row long, n long, n_known long, log_counts double"))
    each = F.log10(F.lit(n_tokens + 0.5 * (n_types + 1)))
    out = rows.select("key", "train", "row").join(scored, "row").join(terms, "row")
    n = (F.col("n") / F.col("same")).cast("long")
    return out.select(F.col("key").alias(key), F.col("train").alias("trained"), n.alias("n_tokens"),
                      (F.col("n_known") / F.col("same")).cast("long").alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
                      (F.col("log_counts") / F.col("same") - n * each).alias("base_score"), "score")
