"""Vector search over a chunk index: which rows can be searched, exact search, and coverage reports."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.vectors import arrow_list_to_matrix, has_dimension, is_zero_vector, squared_l2, squared_l2_products
from tessera.operators.nearest import BLOCK_BYTES, TILE_PAIRS, nearest_chunks, with_payload

# The embedding model the persisted index is expected to come from, and its dimension.
EXPECTED_MODEL = "mini-encoder-384"
EXPECTED_DIM = 384
DEFAULT_K = 3

HIT_PAYLOAD = ("source", "page", "text")


# --------------------------------------------------------------------------- index hygiene

def dedupe_index(index: DataFrame) -> DataFrame:
    """One row per ``chunk_id``: the copy with the latest ``indexed_at``.

    Ties go to the smallest text, then embedding model name. Written as a ``min_by``
    aggregate rather than a window, so a chunk appended many times is reduced map-side
    before the shuffle instead of landing whole in one task.
    """
    cols = index.columns
    order_key = F.struct(
        (-F.unix_micros("indexed_at")).alias("k0"), F.col("text").alias("k1"),
        F.col("embed_model").alias("k2"), F.col("source").alias("k3"), F.col("page").alias("k4"),
        F.col("chunk_no").alias("k5"), F.col("doc_id").alias("k6"), F.col("embedding").alias("k7"))
    row = F.struct(*[F.col(c) for c in cols])
    return (index.groupBy("chunk_id")
            .agg(F.min_by(row, order_key).alias("r"))
            .select(*[F.col("r")[c].alias(c) for c in cols]))


def index_rejection_reason(model: str = EXPECTED_MODEL, dim: int = EXPECTED_DIM):
    """Why an index row cannot be searched, or null when it can."""
    emb = F.col("embedding")
    return (F.when(~F.col("embed_model").eqNullSafe(F.lit(model)), F.lit("wrong_model"))
            .when(emb.isNull(), F.lit("null_vector"))
            .when(~has_dimension(emb, dim), F.lit("wrong_dimension"))
            .when(is_zero_vector(emb), F.lit("zero_vector")))


def read_index(index: DataFrame, model: str = EXPECTED_MODEL, dim: int = EXPECTED_DIM) -> tuple[DataFrame, DataFrame]:
    """Split an index into (searchable rows, rejected rows with a ``reason``).

    Searchable rows keep the index columns unchanged. Rows repeated by reruns are kept as
    stored; use :func:`dedupe_index` first to drop them.
    """
    tagged = index.withColumn("_reason", index_rejection_reason(model, dim))
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def reembedded(index: DataFrame, embedder) -> DataFrame:
    """``index`` with vectors of ``embedder`` in place of its own; texts without any word are left out."""
    fresh = embedder.embed(index.drop("embedding", "embed_model"), "text", "embedding")
    return fresh.filter(F.exists("embedding", lambda x: x != 0)).withColumn("embed_model", F.lit(embedder.name))


def searchable_index(index: DataFrame, model: str = EXPECTED_MODEL, dim: int = EXPECTED_DIM) -> DataFrame:
    """Deduplicated, searchable index rows."""
    return read_index(dedupe_index(index), model, dim)[0]


def usable_questions(questions: DataFrame, vec: str = "q_embedding", dim: int = EXPECTED_DIM) -> DataFrame:
    """Questions whose vector is present with the index's dimension."""
    return questions.filter(has_dimension(vec, dim))


# --------------------------------------------------------------------------- exact scoring

def _spark(df: DataFrame):
    return df.sparkSession


def _ensure_parallel(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster before a Python stage if it arrived in too few partitions.

    Large scans already come in many splits and are left alone (no extra shuffle).
    """
    spark = _spark(df)
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def _collect_block(df: DataFrame, id_col: str, vec_col: str, dim: int):
    table = df.select(id_col, vec_col).toArrow()
    ids = table.column(id_col).to_numpy(zero_copy_only=False)
    mat = arrow_list_to_matrix(table.column(vec_col), dim)
    return ids, mat


def knn_join(questions: DataFrame, index: DataFrame, k: int = DEFAULT_K, *, qid: str = "query_id",
             qvec: str = "q_embedding", cid: str = "chunk_id", cvec: str = "embedding",
             payload: tuple[str, ...] = HIT_PAYLOAD, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Exact top-k nearest index rows for every question with a usable vector.

    ``questions`` must already hold only usable vectors (see :func:`usable_questions`) and
    ``index`` only searchable rows, one per chunk (see :func:`searchable_index`). Returns
    ``qid, rank, cid, score`` and the payload columns, ranks 1..min(k, index size). The search
    itself runs once, here; reading the result again does not repeat it.
    """
    hits = nearest_chunks(questions, index, k, qid=qid, qvec=qvec, cid=cid, cvec=cvec, block_bytes=block_bytes)
    return with_payload(hits, index, payload, qid, cid)


def vector_distance(questions: DataFrame, index: DataFrame, *, qid: str = "query_id",
                    qvec: str = "q_embedding", cid: str = "chunk_id", cvec: str = "embedding",
                    dim: int = EXPECTED_DIM, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score of every (question, chunk) pair: the full cross product, by definition of the output.

    Each index partition scores a broadcast block of questions with one matrix product per tile; question
    sets beyond the block budget are processed as several blocks, each scanning the index in place.
    """
    spark = _spark(index)
    qdf = questions.select(qid, qvec)
    n_q = qdf.count()
    n_blocks = max(1, int(math.ceil(n_q * dim * 4 / block_bytes)))
    schema = T.StructType([T.StructField(qid, T.LongType(), False),
                           T.StructField(cid, T.StringType(), False),
                           T.StructField("score", T.DoubleType(), False)])
    src = _ensure_parallel(index.select(cid, cvec))
    parts = []
    for b in range(n_blocks):
        block_df = qdf if n_blocks == 1 else qdf.filter(F.pmod(F.xxhash64(qid), F.lit(n_blocks)) == b)
        qids, qmat = _collect_block(block_df, qid, qvec, dim)
        bc = spark.sparkContext.broadcast((qids, qmat))

        def all_pairs(batches, bc=bc):
            ids, qm = bc.value
            for batch in batches:
                if batch.num_rows == 0 or len(ids) == 0:
                    continue
                cm = arrow_list_to_matrix(batch.column(cvec), dim)
                step = max(1, TILE_PAIRS // len(ids))
                for first in range(0, len(cm), step):
                    part = cm[first:first + step]
                    take = pa.array(np.tile(np.arange(first, first + len(part)), len(ids)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids, len(part)), type=pa.int64()), batch.column(cid).take(take),
                         pa.array(squared_l2_products(qm, part).reshape(-1))], names=[qid, cid, "score"])

        parts.append(src.mapInArrow(all_pairs, schema))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def search(questions: DataFrame, index: DataFrame, query_id: int | None = None, k: int = DEFAULT_K, *,
           qid: str = "query_id", qvec: str = "q_embedding", cid: str = "chunk_id",
           cvec: str = "embedding", payload: tuple[str, ...] = HIT_PAYLOAD) -> DataFrame:
    """The k chunks nearest to one question, ranked 1..k (ties by chunk id).

    ``query_id`` defaults to the smallest id among ``questions``. The question vector is a
    literal in the plan, and the ordered limit runs as a per-partition top-k
    (``TakeOrderedAndProject``), so only k rows per partition reach the final merge.
    """
    if query_id is None:
        query_id = questions.agg(F.min(qid)).first()[0]
    if query_id is None:
        return index.limit(0).select(F.lit(1).alias("rank"), cid, F.lit(0.0).alias("score"), *payload)
    row = questions.filter(F.col(qid) == F.lit(query_id)).select(qvec).first()
    vec = F.array(*[F.lit(float(x)).cast("float") for x in row[0]])
    scored = index.select(cid, squared_l2(cvec, vec).alias("score"), *payload)
    top = scored.orderBy(F.col("score").asc(), F.col(cid).asc()).limit(k)
    w = Window.orderBy(F.col("score").asc(), F.col(cid).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), cid, "score", *payload)


# --------------------------------------------------------------------------- reports

def corpus_profile(index: DataFrame, dim: int = EXPECTED_DIM) -> DataFrame:
    """Per source (null source as its own row): documents, pages, chunks, characters, gaps."""
    emb = F.col("embedding")
    bad = emb.isNull() | (F.size(emb) != dim) | is_zero_vector(emb)
    return (index.groupBy("source").agg(
        F.countDistinct("doc_id").alias("n_docs"),
        F.countDistinct(F.when(F.col("page").isNotNull(), F.struct("doc_id", "page"))).alias("n_pages"),
        F.count(F.lit(1)).alias("n_chunks"),
        F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("long").alias("n_chars"),
        F.sum(F.col("page").isNull().cast("long")).alias("null_pages"),
        F.sum(F.coalesce(bad, F.lit(False)).cast("long")).alias("bad_vectors")))


def retrieval_coverage(index: DataFrame, hits: DataFrame) -> DataFrame:
    """Per source of the searchable index: how many of its chunks any question ever retrieves."""
    per_source = index.groupBy("source").agg(F.count(F.lit(1)).alias("n_chunks"))
    hit_stats = hits.groupBy("source").agg(F.countDistinct("chunk_id").alias("n_hit"),
                                           F.countDistinct("query_id").alias("n_questions"))
    joined = per_source.alias("s").join(hit_stats.alias("h"), F.col("s.source").eqNullSafe(F.col("h.source")), "left")
    n_hit = F.coalesce(F.col("h.n_hit"), F.lit(0)).cast("long")
    return joined.select(F.col("s.source").alias("source"), F.col("s.n_chunks").cast("long").alias("n_chunks"),
                         n_hit.alias("n_hit"), (n_hit / F.col("s.n_chunks")).alias("hit_share"),
                         F.coalesce(F.col("h.n_questions"), F.lit(0)).cast("long").alias("n_questions"))


def source_hit_counts(hits: DataFrame, questions: DataFrame) -> DataFrame:
    """Per non-null source: hits, rank-1 hits, distinct questions and distinct askers citing it."""
    h = hits.filter(F.col("source").isNotNull()).select("query_id", "rank", "source")
    askers = questions.select("query_id", "user_id")
    return (h.join(askers, "query_id", "left").groupBy("source").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum((F.col("rank") == 1).cast("long")).alias("first_hits"),
        F.countDistinct("query_id").alias("questions"),
        F.countDistinct("user_id").alias("users")))
