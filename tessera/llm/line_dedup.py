"""Delete passages of whole lines that an earlier document, or an earlier place in it, already has.

The documents are read as one sequence of line identities, and the suffixes of that sequence are ranked
by prefix doubling: ranks for runs of one line are joined pairwise into ranks for two, four, eight lines
and so on, each time by a distributed sort of the distinct pairs. Suffixes of equal rank form an interval
of the suffix array with a common prefix of that many lines. Only runs that occur twice stay in play, so
each step handles fewer rows.

A passage counts from ``min_words`` words on. Every line is given the shortest runs with that many words
that start and that end there; these cover every longer repeated run. Two overlapping blocks of the next lower power of two identify a run. All copies of a run but the
first are deleted, and overlapping deletions join into the longest repeated runs.

Without a least number of words, ranks double until no run repeats any more, and the intervals of all lengths
tell the longest earlier copy of every suffix (``maximal_runs``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from tessera.functions.batches import bound_batches
from tessera.llm.text_arrays import lines, range_hashes, text_slices, words
from tessera.session import cut_lineage


def _line_rows(min_words: int):
    """(id, tag, line, hash, size, need, back): one row per line with a word.

    ``need`` is the number of lines from here on, and ``back`` that up to here, which hold ``min_words``
    words; null if the text has too few.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_slices(batch.column("text")):
                found, line = words(text), lines(text)
                first = np.searchsorted(found.start, line.start)
                last = np.searchsorted(found.start, line.end)
                full = last > first
                owner = np.repeat(np.arange(len(text.offsets) - 1), np.diff(line.offsets))[full]
                first, last = first[full], last[full]
                if not len(first):
                    continue
                start, end = found.start[first], found.end[last - 1]
                until = np.searchsorted(last, first + min_words)
                known = until < len(last)
                known[known] = owner[until[known]] == owner[known]
                since = np.searchsorted(first, last - min_words, side="right") - 1
                enough = (since >= 0) & (owner[since] == owner)
                begins = np.searchsorted(owner, np.arange(len(text.offsets)))
                index = np.arange(len(owner))
                tag = range_hashes(text, text.offsets[:-1], text.offsets[1:])
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(owner + text.first)), pa.array(tag[owner].view(np.int64)),
                    pa.array(index - begins[owner]), pa.array(range_hashes(text, start, end).view(np.int64)),
                    pa.array(end - start), pa.array(until - index + 1, pa.int64(), mask=~known),
                    pa.array(index - since + 1, pa.int64(), mask=~enough)],
                    ["id", "tag", "line", "hash", "size", "need", "back"])
    return run


def _ranked(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Replace ``keys`` by the rank of their values in sorted order; rows with unique values are dropped."""
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys)
    ranks = cut_lineage(repeated.repartitionByRange(*keys).sortWithinPartitions(*keys)
                        .withColumn("position", F.monotonically_increasing_id()), name)
    return rows.join(ranks, keys).drop(*keys).withColumnRenamed("position", "rank")


def _lines_of(docs: DataFrame, key: str, text: str, min_words: int) -> DataFrame:
    """The rows of ``_line_rows``, written once, with (id, tag) as ``id``; equal documents count once."""
    kind = docs.select(docs[key]).schema[0].dataType.simpleString()
    bound_batches(docs.sparkSession)
    rows = docs.select(docs[key].alias("id"), docs[text].alias("text")).mapInArrow(
        _line_rows(min_words), f"id {kind}, tag long, line long, hash long, size long, need long, back long")
    return cut_lineage(rows.withColumn("id", F.struct("id", "tag")).drop("tag").dropDuplicates(["id", "line"]), "lines")


def _later(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that have an equal one at an earlier place (id, line)."""
    first = rows.groupBy(*keys).agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n"))
    return (rows.join(first.where("n > 1"), keys)
            .where((F.col("id") != F.col("first.id")) | (F.col("line") != F.col("first.line"))).drop("first", "n"))


def maximal_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, tag, line, n_lines): the runs of lines that also start at an earlier place, as long as they get.

    No run lies within another one of its document, but two may overlap. Lines and tags are those of
    ``repeated_runs``.

    A run of ``n`` lines is known by the ranks of its first and last ``size`` lines, where ``size`` is the power of
    two up to ``n``. The greatest power with an earlier copy is found first, then the lines beyond it by bisection.
    A whole text that an earlier document has is one run, and the earlier one stands for it from then on.
    """
    rows = _lines_of(docs, key, text, 1)
    sizes = rows.groupBy("id").agg((F.max("line") + 1).alias("n_lines"))
    originals = sizes.groupBy("id.tag").agg(F.min("id").alias("first"))
    copies = cut_lineage(sizes.join(originals, F.col("id.tag") == F.col("tag")).where("id != first").select("id", "n_lines"), "whole-copies")
    rows = rows.join(copies, "id", "left_anti")
    state = cut_lineage(_ranked(rows.select("id", "line", F.col("hash").alias("a"), F.col("size").alias("b")), ["a", "b"], "ranks"), "runs")
    size, blocks = 1, state.withColumn("size", F.lit(1).cast("long"))
    while not state.isEmpty():
        follows = state.select("id", (F.col("line") - size).alias("line"), F.col("rank").alias("rank2"))
        state = cut_lineage(_ranked(state.join(follows, ["id", "line"]), ["rank", "rank2"], "ranks"), "runs")
        size *= 2
        blocks = blocks.union(state.withColumn("size", F.lit(size).cast("long")).select(blocks.columns))
    found = cut_lineage(_later(blocks, ["size", "rank"]).groupBy("id", "line").agg(F.max_by(F.struct("size", "rank"), "size").alias("block"))
                        .select("id", "line", "block.*", F.col("block.size").alias("n_lines")), "copies")
    part = 2
    while part < size:
        asked = found.where(F.col("size") >= part).withColumn("tried", F.col("n_lines") + F.expr(f"size div {part}"))
        last = blocks.select("size", "id", F.col("line").alias("at"), F.col("rank").alias("rank2"))
        tried = (blocks.join(asked.select("size", "rank", "tried").distinct(), ["size", "rank"])
                 .withColumn("at", F.col("line") + F.col("tried") - F.col("size")).join(last, ["size", "id", "at"]))
        longer = _later(tried, ["size", "rank", "tried", "rank2"]).select("id", "line", "size", "tried")
        longer = asked.join(longer, ["id", "line", "size", "tried"]).select("id", "line", "tried")
        found = cut_lineage(found.join(longer, ["id", "line"], "left").withColumn("n_lines", F.coalesce("tried", "n_lines")).drop("tried"), "copies")
        part *= 2
    end = F.col("line") + F.col("n_lines")
    before = F.lag(end).over(Window.partitionBy("id").orderBy("line"))
    runs = found.withColumn("before", before).where(F.col("before").isNull() | (end > F.col("before")))
    return (runs.select("id", "line", "n_lines").union(copies.select("id", F.lit(0).cast("long"), "n_lines"))
            .select("id.id", "id.tag", "line", "n_lines"))


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """(id, tag, line, n_lines): runs of lines to delete, as later copies. They may overlap.

    Lines without a word are not counted. ``tag`` is a hash of the whole text, which tells rows apart
    that share an id; rows equal in both are one document here.
    """
    rows = _lines_of(docs, key, text, min_words)
    ends_here = rows.select("id", (F.col("line") - F.col("back") + 1).alias("line"), F.col("back").alias("need"))
    passages = rows.select("id", "line", "need").union(ends_here).where("need is not null").distinct()
    state = cut_lineage(_ranked(rows.select("id", "line", "hash", "size"), ["hash", "size"], "ranks"), "runs")
    found, length = None, 1
    while not state.isEmpty():
        other = state.select("id", F.col("line").alias("next"), F.col("rank").alias("rank2"))

        def joined(runs: DataFrame, shift) -> DataFrame:
            return (runs.withColumn("next", F.col("line") + shift).join(other, ["id", "next"]).drop("next"))

        now = passages.where((F.col("need") >= length) & (F.col("need") < 2 * length))
        ready = joined(now.join(state, ["id", "line"]), F.col("need") - length)
        later = cut_lineage(_later(ready, ["need", "rank", "rank2"]).select("id", "line", F.col("need").alias("n_lines")), "copies")
        found = later if found is None else found.union(later)
        if 2 * length > min_words:
            break
        state = cut_lineage(_ranked(joined(state, F.lit(length)), ["rank", "rank2"], "ranks"), "runs")
        length *= 2
    if found is None:
        found = rows.select("id", "line", F.col("need").alias("n_lines")).limit(0)
    return found.select("id.id", "id.tag", "line", "n_lines")


@F.arrow_udf(T.LongType())
def text_tag(texts: pa.Array) -> pa.Array:
    """The hash of each whole text; null and empty texts are equal."""
    tags = [range_hashes(s, s.offsets[:-1], s.offsets[1:]) for s in text_slices(texts)]
    return pa.array(np.concatenate(tags or [np.zeros(0, np.uint64)]).view(np.int64))


@F.arrow_udf(T.StringType())
def without_lines(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Each text without the lines of its runs, given as (line, n_lines) and counting lines with a word."""
    out = []
    for text, spans in zip(texts.to_pylist(), runs.to_pylist()):
        if text is not None and spans:
            gone = {i for s in spans for i in range(s["line"], s["line"] + s["n_lines"])}
            kept, index = [], 0
            for line in text.split("\n"):
                is_line = bool(line.encode().split())
                if not (is_line and index in gone):
                    kept.append(line)
                index += is_line
            text = "\n".join(kept)
        out.append(text)
    return pa.array(out, pa.string())


def cut_runs(docs: DataFrame, runs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, removed_runs): each row as a struct, with ``runs`` (id, tag, line, n_lines) cut out of its text.

    ``removed_runs`` lists the runs cut as (line, n_lines); it is null where nothing was.
    Every row stays, also one of which nothing is left; texts that are null or unique stay as they are.
    Columns of any name may be there.
    """
    runs = (runs.groupBy("id", "tag")
            .agg(F.sort_array(F.collect_set(F.struct("line", "n_lines"))).alias("removed_runs")))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[key].alias("own_id"), text_tag(docs[text]).alias("own_tag"))
    joined = rows.join(runs, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_tag") == F.col("tag")), "left")
    whole = F.col("doc")[text]
    kept = F.when(F.col("removed_runs").isNull(), whole).otherwise(without_lines(whole, "removed_runs"))
    return joined.select(F.col("doc").withField(text, kept).alias("doc"), "removed_runs")


def cut_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """The rows of ``cut_runs``, without later copies of repeated passages of ``min_words`` words or more."""
    return cut_runs(docs, repeated_runs(docs, key, text, min_words), key, text)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """The rows of ``cut_repeated_lines`` as columns; ``removed_runs`` takes the place of an input column of that name."""
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c != "removed_runs"]
    return cut_repeated_lines(docs, key, text, min_words).select(*columns, "removed_runs")
