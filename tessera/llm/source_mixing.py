"""Mix document sources to target weights without sorting the documents.

Every document has a fixed hash. A source's share is taken by keeping the hashes below a threshold,
and the threshold is found from histograms: words are summed by source and hash bucket, the bucket in
which the budget runs out is cut into finer buckets, and so on down to single hashes. Each level only
reads the boundary bucket of the level before. The same input always gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.llm.word_counts import word_count
from tessera.session import cut_lineage

LEVELS, LEVEL_BITS = 4, 15


def _hash(key: Column) -> Column:
    """A hash of LEVELS * LEVEL_BITS bits, not negative."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), key), 64 - LEVELS * LEVEL_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """(source, source_size, target): all words shared out by weight, at most ``max_repeats`` sizes each.

    Sources take the weights in turn, by code point with null last. What a full source cannot take
    goes to the others by weight, so the target is least(cap, level * weight) with one level for all;
    it follows from the sources in order of cap / weight. One row per source is all that is sorted.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(everything) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    levels = (sources.withColumn("cap", F.col("source_size") * max_repeats)
              .withColumn("level", left / F.sum("weight").over(rest))
              .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
                          .over(whole)))
    return levels.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"))


def mixing_plan(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per source: its size and target, how often all of it is taken, and the hash threshold
    below which a document is taken once more."""
    sizes = cut_lineage(docs.select(docs[source].alias("source"), _hash(docs[key]).alias("hash"),
                                    word_count(docs[text]).alias("size")), "sizes")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (source_targets(sizes, weights, max_repeats).withColumn("repeats", whole.cast("long"))
            .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
            .withColumn("threshold", F.lit(0).cast("long")))
    plan = cut_lineage(plan, "targets")
    for level in range(LEVELS):
        shift = (LEVELS - 1 - level) * LEVEL_BITS
        state = plan.select(F.col("source").alias("of"), "threshold", "budget")
        buckets = (sizes.join(state, sizes["source"].eqNullSafe(state["of"]))
                   .where(F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("threshold", shift + LEVEL_BITS))
                   .groupBy("of", F.shiftright("hash", shift).alias("bucket"))
                   .agg(F.sum("size").alias("size"), F.first("budget").alias("budget")))
        order = Window.partitionBy("of").orderBy("bucket")
        boundary = (buckets.withColumn("upto", F.sum("size").over(order))
                    .where("upto - size < budget and upto >= budget and size > 0")
                    .select("of", F.shiftleft("bucket", shift).alias("next"),
                            (F.col("budget") - F.col("upto") + F.col("size")).alias("left"), "size"))
        plan = cut_lineage(
            plan.join(boundary, plan["source"].eqNullSafe(boundary["of"]), "left")
            .select("source", "source_size", "target", "repeats", F.coalesce("left", F.lit(0.0)).alias("budget"),
                    F.coalesce("next", "threshold").alias("threshold"),
                    F.coalesce(2 * F.col("left") >= F.col("size"), F.lit(False)).alias("last_one")), "thresholds")
    return plan.select("source", "source_size", "target", "repeats",
                       (F.col("threshold") + F.col("last_one").cast("long")).alias("threshold"))


def with_copies(docs: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """(doc, mix): every input row as a struct, and its source's plan with the number of ``copies`` taken.

    A source's words come within one document of its target. Rows that share a key are taken
    together. Documents without words weigh nothing and follow their hash like all others.
    Columns of any name may be there.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[source].alias("of"), _hash(docs[key]).alias("hash"))
    terms = plan.select(plan["source"].alias("planned"), F.struct(*[plan[c] for c in plan.columns]).alias("mix"))
    copies = F.col("mix.repeats") + (F.col("hash") < F.col("mix.threshold")).cast("long")
    return (rows.join(terms, rows["of"].eqNullSafe(terms["planned"]), "left")
            .select("doc", F.col("mix").withField("copies", copies).alias("mix")))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged, whatever their names."""
    mixed = with_copies(docs, mixing_plan(docs, key, source, text, **options), key, source)
    return (mixed.where("mix.copies > 0")
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))).select("doc.*"))
