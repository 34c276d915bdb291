"""Approximate search: the index in cells of nearby vectors, of which a question visits the nearest few.

The number of cells follows the size of the index (its square root), and so does the work of a question.
Cells are found in two levels, so that neither fitting nor assigning a chunk compares it with all of
them. A large cell is cut into parts of a fixed size, and so are the questions that visit one cell;
each task scores one part of both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.vectors import arrow_list_to_matrix, squared_l2_matrix
from tessera.operators.nearest import RunningHits, hit_schema, nearest_chunks, ranked, with_payload
from tessera.session import cut_lineage

#: Chunks, and questions, that one task scores against each other at most.
CHUNK_ROWS, QUESTION_ROWS = 20_000, 10_000
#: Vectors per cell that the centroids are fitted on.
FIT_ROWS = 50


def _kmeans(vectors: DataFrame, cvec: str, cells: int, seed: int) -> np.ndarray:
    features = vectors.select(array_to_vector(cvec).alias("features"))
    if cells == 1:
        return features.select(Summarizer.mean(F.col("features")).alias("m")).first()["m"].toArray()[None, :]
    return np.array(KMeans(k=cells, seed=seed, maxIter=50, tol=1e-9).fit(features).clusterCenters())


def _cell_means(vectors: DataFrame, cvec: str, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cells that have members, mean of the members of each), every vector in the cell of its nearest centre."""
    shared = vectors.sparkSession.sparkContext.broadcast(centers)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shared.value.shape), np.zeros(len(shared.value), np.int64)
        for batch in batches:
            own = arrow_list_to_matrix(batch.column(0), sums.shape[1])
            cell = np.argmin(squared_l2_matrix(own, shared.value), axis=1)
            np.add.at(sums, cell, own)
            counts += np.bincount(cell, minlength=len(counts))
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled]), pa.array(list(sums[filled]), pa.list_(pa.float64()))],
                                         names=["cell", "n", "total"])

    parts = vectors.select(cvec).mapInArrow(add_up, "cell long, n long, total array<double>")
    rows = (parts.groupBy("cell").agg(F.sum("n").alias("n"), Summarizer.sum(array_to_vector("total")).alias("total"))
            .orderBy("cell").collect())
    return np.array([r["cell"] for r in rows]), np.array([r["total"].toArray() / r["n"] for r in rows])


def _assigned(vectors: DataFrame, cid: str, cvec: str, centers: np.ndarray, parents: np.ndarray | None = None) -> DataFrame:
    """(cid, cell, centroid): every vector with its nearest centre.

    With ``parents`` (one vector per group of centres, the groups in order) only the centres of the
    nearest parent are compared; ``centers`` then has one more axis, padded with infinity.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((centers, parents))
    kind = vectors.schema[cid].dataType

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centers, parents = shared.value
        for batch in batches:
            own = arrow_list_to_matrix(batch.column(cvec), centers.shape[-1])
            if parents is None:
                cell = np.argmin(squared_l2_matrix(own, centers), axis=1)
            else:
                parent = np.argmin(squared_l2_matrix(own, parents), axis=1)
                cell = np.zeros(len(own), np.int64)
                for p in np.unique(parent):
                    cell[parent == p] = p * centers.shape[1] + np.argmin(squared_l2_matrix(own[parent == p], centers[p]), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(cid), pa.array(cell, pa.int32())], names=[cid, "cell"])

    cells = vectors.select(cid, cvec).mapInArrow(assign, T.StructType([T.StructField(cid, kind), T.StructField("cell", T.IntegerType())]))
    flat = centers.reshape(-1, centers.shape[-1])
    rows = [(i, c.tolist()) for i, c in enumerate(flat) if np.isfinite(c[0])]
    return cells.join(F.broadcast(vectors.sparkSession.createDataFrame(rows, "cell int, centroid array<double>")), "cell").select(cid, "cell", "centroid")


def build_ann_cells(index: DataFrame, cells: int = 64, seed: int = 42, *, cid: str = "chunk_id", cvec: str = "embedding") -> DataFrame:
    """(cid, cell, centroid): a given number of cells, refined until nothing moves.

    Every chunk is in the cell of its nearest centroid (ties: the lower cell), and every centroid is the
    mean of its members to 1e-6. Each step lowers the distances within cells, so the steps come to an
    end by themselves. There are fewer cells when there are fewer distinct vectors; none is empty.
    """
    vectors = cut_lineage(index.select(cid, cvec), "vectors")
    distinct = vectors.select(F.xxhash64(cvec)).distinct().limit(cells).count()
    centers = _kmeans(vectors, cvec, max(1, min(cells, distinct)), seed)
    while True:
        filled, means = _cell_means(vectors, cvec, centers)
        if len(filled) == len(centers) and np.abs(means - centers).max() <= 1e-6:
            return _assigned(vectors, cid, cvec, centers)
        centers = means


def build_cell_tree(index: DataFrame, seed: int = 42, *, cid: str = "chunk_id", cvec: str = "embedding") -> DataFrame:
    """(cid, cell, centroid) with about as many cells as a cell has chunks, for an index of any size.

    The upper level is fitted on ``FIT_ROWS`` vectors per cell and splits the index; then the lower level is
    fitted in each part on as many. All chunks are assigned.
    """
    vectors = cut_lineage(index.select(cid, cvec), "vectors")
    count = vectors.count()
    upper = max(1, math.ceil(count ** 0.25))
    lower = max(1, math.ceil(math.sqrt(count) / upper))
    by_hash = F.pmod(F.xxhash64(cid, F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    sample = vectors.where(by_hash <= FIT_ROWS * upper * lower / max(count, 1))
    parents = _kmeans(sample, cvec, upper, seed)
    members = _assigned(sample, cid, cvec, parents).select(cid, "cell").join(sample, cid)

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        own = np.stack(part.sort_values(cid)[cvec]).astype(np.float64)
        centers = np.unique(own, axis=0)
        centers = centers[np.random.default_rng(seed).permutation(len(centers))[:lower]]
        for _ in range(10):
            cell = np.argmin(squared_l2_matrix(own, centers), axis=1)
            centers = np.stack([own[cell == c].mean(axis=0) for c in np.unique(cell)])
        return pd.DataFrame({"parent": part["cell"].iloc[0], "center": list(centers)})

    fitted = members.groupBy("cell").applyInPandas(fit, "parent int, center array<double>").orderBy("parent", "center").collect()
    centers = np.full((len(parents), lower, parents.shape[1]), np.inf)
    centers[:, 0] = parents  # stands in where no sampled vector fell
    filled = np.zeros(len(parents), int)
    for row in fitted:
        centers[row["parent"], filled[row["parent"]]] = row["center"]
        filled[row["parent"]] += 1
    return _assigned(vectors, cid, cvec, centers, parents)


def _cell_table(cells: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cell, centroid, chunks) of all cells that have any."""
    rows = cells.groupBy("cell").agg(F.first("centroid").alias("centroid"), F.count("*").alias("n")).orderBy("cell").collect()
    return np.array([r["cell"] for r in rows]), np.array([r["centroid"] for r in rows]), np.array([r["n"] for r in rows])


def _visits(questions: np.ndarray, centroids: np.ndarray, sizes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per question: the cells nearest first, the chunks in the first so many, and how many cells hold k chunks."""
    distance = (centroids * centroids).sum(axis=1) - 2 * (questions.astype(np.float64) @ centroids.T)
    order = np.argsort(distance, axis=1, kind="stable")
    chunks = np.cumsum(sizes[order], axis=1)
    return order, chunks, 1 + (chunks < min(k, sizes.sum())).sum(axis=1)


def ann_join(questions: DataFrame, index: DataFrame, cells: DataFrame, k: int = 3, nprobe: int = 8, *, qid: str = "query_id",
             qvec: str = "q_embedding", cid: str = "chunk_id", cvec: str = "embedding",
             payload: tuple[str, ...] = ("source", "page", "text"), chunk_rows: int = CHUNK_ROWS, question_rows: int = QUESTION_ROWS) -> DataFrame:
    """Approximate top-k: each question scores the chunks of its ``nprobe`` nearest cells, and of more while it lacks k.

    Returns what an exact search returns, with exact scores, but may miss chunks of other cells.
    """
    spark = questions.sparkSession
    names, centroids, sizes = _cell_table(cells)
    shared = spark.sparkContext.broadcast((names, centroids, sizes))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, centroids, sizes = shared.value
        for batch in batches:
            order, _, needed = _visits(arrow_list_to_matrix(batch.column(qvec), centroids.shape[1]), centroids, sizes, k)
            visited = [names[o[:max(nprobe, n)]] for o, n in zip(order, needed)]
            yield batch.append_column("cells", pa.array(visited, pa.list_(pa.int32())))

    asked = questions.select(qid, qvec)
    if not len(names):
        return with_payload(spark.createDataFrame([], hit_schema(asked, index, qid, cid)).withColumn("rank", F.lit(1)), index, payload, qid, cid)
    asked = cut_lineage(asked.mapInArrow(visit, T.StructType([*asked.schema, T.StructField("cells", T.ArrayType(T.IntegerType()))])), "visits")
    visitors = {r["cell"]: r["n"] for r in asked.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).collect()}
    parts = F.broadcast(spark.createDataFrame(
        [(int(c), -(-visitors[c] // question_rows), -(-int(n) // chunk_rows)) for c, n in zip(names, sizes) if c in visitors],
        "cell int, q_parts int, c_parts int"))
    all_parts = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    part_of = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    q_side = (asked.select(qid, qvec, F.explode("cells").alias("cell")).join(parts, "cell")
              .select(qid, qvec, "cell", part_of(qid, "q_parts").alias("q"), all_parts("c_parts").alias("c")))
    c_side = (index.select(cid, cvec).join(cells.select(cid, "cell"), cid).join(parts, "cell")
              .select(cid, cvec, "cell", part_of(cid, "c_parts").alias("c"), all_parts("q_parts").alias("q")))
    schema = hit_schema(asked, index, qid, cid)

    def score(asked: pa.Table, chunks: pa.Table) -> pa.Table:
        asked, chunks = asked.combine_chunks(), chunks.combine_chunks()
        found = RunningHits(arrow_list_to_matrix(asked[qvec], centroids.shape[1]), k)
        found.add(arrow_list_to_matrix(chunks[cvec], centroids.shape[1]), chunks[cid].to_numpy())
        question, chunk, scores = found.result()
        return pa.table([asked[qid].take(pa.array(question)), pa.array(chunk, chunks[cid].type), pa.array(scores)], names=schema.names)

    key = ["cell", "q", "c"]
    hits = q_side.groupBy(*key).cogroup(c_side.groupBy(*key)).applyInArrow(score, schema)
    return with_payload(cut_lineage(ranked(hits, k, qid, cid), "hits"), index, payload, qid, cid)


def ann_recall(questions: DataFrame, index: DataFrame, cells: DataFrame, nprobes: Sequence[int] = (1, 2, 4, 8, 16, 32, 64), k: int = 3, *,
               qid: str = "query_id", qvec: str = "q_embedding", cid: str = "chunk_id", cvec: str = "embedding") -> DataFrame:
    """Per question and number of visited cells: how many of the exact hits ``ann_join`` finds, and the chunks it scores.

    An exact hit is found if and only if its cell is visited, so one exact search answers for all ``nprobes``
    (those below the number of cells, and that number).
    """
    names, centroids, sizes = _cell_table(cells)
    tried = sorted({n for n in nprobes if n < len(names)} | {len(names)})
    shared = questions.sparkSession.sparkContext.broadcast((names, centroids, sizes))
    hits = (nearest_chunks(questions, index, k, qid=qid, qvec=qvec, cid=cid, cvec=cvec).join(cells.select(cid, "cell"), cid)
            .groupBy(qid).agg(F.collect_list("cell").alias("cells")))
    asked = questions.select(qid, qvec).join(hits, qid)
    schema = T.StructType([asked.schema[qid], *(T.StructField(n, t) for n, t in (
        ("nprobe", T.IntegerType()), ("n_exact", T.IntegerType()), ("n_found", T.IntegerType()), ("n_scanned", T.LongType())))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, centroids, sizes = shared.value
        for batch in batches:
            order, chunks, needed = _visits(arrow_list_to_matrix(batch.column(qvec), centroids.shape[1]), centroids, sizes, k)
            place = np.argsort(order, axis=1)
            hit_places = [place[i, np.searchsorted(names, own)] for i, own in enumerate(batch.column("cells").to_pylist())]
            rows = np.arange(len(order))
            for n in tried:
                visited = np.maximum(n, needed)
                yield pa.RecordBatch.from_arrays([
                    batch.column(qid), pa.array(np.full(len(rows), n), pa.int32()), pa.array([len(p) for p in hit_places], pa.int32()),
                    pa.array([int((p < v).sum()) for p, v in zip(hit_places, visited)], pa.int32()),
                    pa.array(chunks[rows, visited - 1], pa.int64())], names=schema.names)

    return asked.mapInArrow(count, schema).select(qid, "nprobe", "n_exact", "n_found", (F.col("n_found") / F.col("n_exact")).alias("recall"), "n_scanned")
