"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least c lie within a squared distance of 2 - 2c. After a fixed
rotation the coordinates are cut into blocks of a few dimensions; the squared distances of the blocks
add up to the whole, so at least one block holds no more than its proportional part. Each block is
therefore joined by range on a grid, and every pair found is verified on the full vectors.

A pair counts in the first block that meets its budget, so links are counted, never listed. Vectors
with equal components are joined once, for all copies. Large grid cells are cut into tiles that are
compared pairwise, which bounds a task's memory whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.components import connected_components
from tessera.session import cut_lineage

BLOCK_DIMS, GRID_DIMS, TILE = 8, 3, 2048


def _rotation(dims: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def _blocks(dims: int) -> list[slice]:
    edges = np.linspace(0, dims, max(dims // BLOCK_DIMS, 1) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _matrix(values: pa.Array) -> np.ndarray:
    """Equally long number lists as unit vectors in double precision."""
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt(np.einsum("ij,ij->i", flat, flat))[:, None]


def _cells(budget: float):
    """Every vector once for each block and grid cell that its budget's ball touches there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("dims").to_numpy()
            for dims in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dims))
                turned = _matrix(part.column("vector")) @ _rotation(int(dims))
                blocks = _blocks(int(dims))
                radius = np.sqrt(budget / len(blocks)) * (1 + 1e-9)
                for b, block in enumerate(blocks):
                    coords = turned[:, block][:, :GRID_DIMS]
                    home = np.floor(coords / (4 * radius)).astype(np.int64)
                    low = np.floor((coords - radius) / (4 * radius)).astype(np.int64)
                    high = np.floor((coords + radius) / (4 * radius)).astype(np.int64)
                    for corner in np.ndindex(*(2,) * coords.shape[1]):
                        pick = np.array(corner, bool)
                        real = np.all(~pick | (high > low), axis=1)
                        cell = np.where(pick, high, low)[real]
                        code = np.zeros(len(cell), np.int64)
                        for axis in range(cell.shape[1]):
                            code = code * 4096 + cell[:, axis] + 2048
                        rows = part.filter(pa.array(real)).select(["label", "node", "copies", "vector"])
                        yield pa.RecordBatch.from_arrays(
                            [*rows.columns, pa.array(np.full(len(cell), dims, np.int32)),
                             pa.array(np.full(len(cell), b, np.int32)), pa.array(code),
                             pa.array(np.all(cell == home[real], axis=1))],
                            ["label", "node", "copies", "vector", "dims", "block", "cell", "home"])
    return run


def _link_tile(cosine: float, budget: float):
    """Links between the home vectors of one tile and the vectors of another, as counts and a root per vector."""
    def run(table: pa.Table) -> pa.Table:
        unit = _matrix(table.column("vector").combine_chunks())
        turned = np.einsum("ij,jk->ik", unit, _rotation(unit.shape[1]))
        blocks, own = _blocks(unit.shape[1]), int(table.column("block")[0].as_py())
        share = budget / len(blocks) * (1 + 1e-12)
        ids, copies = (table.column(c).to_numpy() for c in ("order", "copies"))
        left = np.flatnonzero(table.column("is_left").to_numpy())
        right = np.flatnonzero(table.column("is_right").to_numpy())
        n, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        links = []
        for start in range(0, len(left), 256):
            some = left[start:start + 256]
            a, b = np.nonzero(unit[some] @ unit[right].T >= cosine - 1e-9)
            a, b = some[a], right[b]
            a, b = a[ids[a] < ids[b]], b[ids[a] < ids[b]]
            real = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
            gap = (turned[a] - turned[b]) ** 2
            for i in range(own + 1):
                within = gap[:, blocks[i]].sum(axis=1) <= share
                real &= within if i == own else ~within
            a, b = a[real], b[real]
            np.add.at(n, a, copies[b])
            np.add.at(n, b, copies[a])
            links.append((a, b))
        a, b = (np.concatenate(x) for x in zip(*links)) if links else (left[:0], left[:0])
        while len(a):
            low = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            root = root[root]
            if np.array_equal(before, root):
                break
        hit = np.flatnonzero(n)
        node = table.column("node").combine_chunks()
        return pa.table({"node": node.take(pa.array(hit)), "links": pa.array(n[hit]), "root": node.take(pa.array(root[hit]))})
    return run


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   cosine: float = 0.98) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    Rows are linked when their labels are equal and not null, their vectors are equally long and the
    cosine is at least ``cosine``. Vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing. Repeated rows are vectors of their own and link with each other.
    """
    budget = 2 - 2 * cosine
    value = F.col("vector")
    usable = (F.col("label").isNotNull() & F.exists(value, lambda x: x != 0)
              & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select(vectors[key].alias("id"), vectors[label].alias("label"), vectors[vector].alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    groups = cut_lineage(rows.where("usable").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                         .withColumn("dims", F.size("vector"))
                         .withColumn("node", F.struct("id", F.xxhash64("label", "vector").alias("tag"))), "vectors")
    kinds = {f.name: f.dataType.simpleString() for f in groups.schema}
    cells = groups.select("label", "node", "copies", "vector", "dims").mapInArrow(
        _cells(budget), f"label {kinds['label']}, node {kinds['node']}, copies long, vector {kinds['vector']}, "
                        "dims int, block int, cell long, home boolean")
    cells = cut_lineage(cells, "cells")
    where = ["label", "dims", "block", "cell"]
    tiles = (cells.groupBy(*where).agg(F.count("*").alias("n"), F.count(F.when(F.col("home"), 1)).alias("homes"))
             .where("n > 1 and homes > 0").select(*where, F.ceil(F.col("n") / TILE).cast("int").alias("tiles")))
    tile = F.pmod(F.col("node.tag"), F.col("tiles")).cast("int")
    dealt = (cells.join(tiles, where).withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("side", F.explode(F.when(F.col("home") & (F.col("other") != F.col("tile")), F.array(F.lit(0), F.lit(1)))
                                           .when(F.col("home"), F.array(F.lit(2))).otherwise(F.array(F.lit(1))))))
    dealt = dealt.select(
        *where, F.when(F.col("side") == 1, F.col("other")).otherwise(F.col("tile")).alias("of"),
        F.when(F.col("side") == 1, F.col("tile")).otherwise(F.col("other")).alias("with"),
        (F.col("side") != 1).alias("is_left"), (F.col("side") != 0).alias("is_right"),
        "node", F.col("node.tag").alias("order"), "copies", "vector")
    found = cut_lineage(dealt.groupBy(*where, "of", "with").applyInArrow(
        _link_tile(cosine, budget), f"node {kinds['node']}, links long, root {kinds['node']}"), "links")
    roots = connected_components(found, "node", "root").withColumnRenamed("root", "top")
    names = cut_lineage(roots, "roots")
    names = names.join(names.groupBy("top").agg(F.min("node.id").alias("component")), "top").select("node", "component")
    counted = (groups.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(names, "node", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "id").alias("component")))
    counted = counted.select(*[F.col(c).alias("_" + c) for c in counted.columns])
    out = rows.join(counted, F.col("usable") & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left")
    return out.select(F.col("id").alias(key), F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
                      F.when(F.col("_links").isNull(), F.col("id")).otherwise(F.col("_component")).alias("component_id")
                      ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
