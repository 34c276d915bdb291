"""Connected components of a link table, found on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.session import cut_lineage


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, root): the smallest node that each linked node can reach.

    ``left`` and ``right`` may be of any orderable type, structs included. Each step links every
    node's neighbours to the smallest of them, first the larger neighbours and then the smaller
    ones, until all links point at a root. The number of links never grows, a step is two
    aggregates and two joins, and its result is written to the shared work folder. Self-links are
    kept as nodes of their own; links with a null end are left out.
    """
    pairs = (edges.select(F.col(left).alias("u"), F.col(right).alias("v"))
             .where("u is not null and v is not null"))
    nodes = pairs.select("u").union(pairs.select(F.col("v").alias("u"))).distinct()
    links = cut_lineage(pairs.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        links = (both.where("v > u").join(smallest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lower = links.groupBy("u").agg(F.min("v").alias("m"))
        links = cut_lineage(
            links.join(lower, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                          F.col("m").alias("v")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(links, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("root"))
