"""Vector search: the blocked grid equals the broadcast path, ANN cells and recall."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from tessera.functions.vectors import squared_l2_matrix, squared_l2_products
from tessera.operators import cells as cl, retrieval as rt
from tessera.operators.questions import answer_questions
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark):
    folder = tables_dir("sf0.01")
    index = rt.searchable_index(read_table(spark, folder, "index_chunks")).cache()
    questions = rt.usable_questions(read_table(spark, folder, "questions")).cache()
    return questions, index


def _hits(df):
    return sorted((r["query_id"], r["rank"], r["chunk_id"], round(r["score"], 12)) for r in df.collect())


def test_many_question_blocks_equal_one(inputs):
    questions, index = inputs
    a = _hits(rt.knn_join(questions, index, 3))
    b = _hits(rt.knn_join(questions, index, 3, block_bytes=4 * 384 * 7))
    assert a == b and a


def test_distances_by_product_equal_the_sums_and_take_a_fraction_of_the_time():
    rng = np.random.default_rng(5)
    questions, chunks = (rng.normal(size=(n, 384)).astype(np.float32) for n in (900, 200))
    chunks[:50] = questions[:50]
    chunks[50:60] = questions[50:60] * np.float32(1.0001)
    chunks[60, 3], chunks[61, 4] = np.inf, np.nan
    started = time.perf_counter()
    want = squared_l2_matrix(questions, chunks)
    summed = time.perf_counter()
    got = squared_l2_products(questions, chunks)
    assert time.perf_counter() - summed < (summed - started) / 2
    np.testing.assert_allclose(got, want, rtol=1e-11, atol=0)
    assert (got[range(50), range(50)] == 0).all()


def test_questions_are_searched_once(inputs, spark):
    questions, index = inputs
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<float>")
    def counted(vector):
        read.add(1)
        return vector

    counting = index.withColumn("embedding", counted.asNondeterministic()("embedding"))
    answers = answer_questions(questions, counting)
    assert answers.count() == questions.count() and answers.where("n_hits = 3").count() == questions.count()
    assert read.value == index.count()


def test_k_above_index_size_returns_every_row(spark):
    vecs = [[1.0, 0.0], [0.0, 1.0]]
    index = spark.createDataFrame([(f"c{i}", v, "s", 0, "t") for i, v in enumerate(vecs)],
                                  "chunk_id string, embedding array<float>, source string, page int, text string")
    q = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, q_embedding array<float>")
    out = rt.knn_join(q, index, 5).collect()
    assert sorted(r["rank"] for r in out) == [1, 2]


def test_ties_break_by_chunk_id(spark):
    index = spark.createDataFrame([("b", [1.0, 0.0]), ("a", [1.0, 0.0]), ("c", [0.0, 1.0])],
                                  "chunk_id string, embedding array<float>")
    q = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, q_embedding array<float>")
    out = rt.knn_join(q, index, 2, payload=()).orderBy("rank").collect()
    assert [r["chunk_id"] for r in out] == ["a", "b"]


def test_cells_are_a_fixed_point(inputs):
    _, index = inputs
    rows = cl.build_ann_cells(index, cells=64).join(index.select("chunk_id", "embedding"), "chunk_id").collect()
    cent = {r["cell"]: np.array(r["centroid"]) for r in rows}
    ids = sorted(cent)
    assert ids == list(range(len(ids)))
    x = np.array([r["embedding"] for r in rows], dtype=np.float64)
    nearest_cell = np.argmin(squared_l2_matrix(x, np.stack([cent[i] for i in ids])), axis=1)
    assert [r["cell"] for r in rows] == nearest_cell.tolist()
    for c in ids:
        assert np.allclose(x[nearest_cell == c].mean(axis=0), cent[c], atol=1e-5)


def chunks_by_question(hits):
    found = {}
    for r in hits.collect():
        found.setdefault(r["query_id"], set()).add(r["chunk_id"])
    return found


def test_approximate_search_and_its_recall_report(spark):
    folder = tables_dir("sf0.1")
    index = rt.searchable_index(read_table(spark, folder, "index_chunks")).cache()
    questions = rt.usable_questions(read_table(spark, folder, "questions")).cache()
    cells = cl.build_cell_tree(index).cache()
    n_cells = cells.select("cell").distinct().count()
    assert cells.count() == index.count() and 10 < n_cells <= 49  # the index has 1,082 chunks
    exact = chunks_by_question(rt.knn_join(questions, index, 3))
    report = {(r["query_id"], r["nprobe"]): r for r in cl.ann_recall(questions, index, cells).collect()}
    assert np.mean([report[q, 8]["recall"] for q in exact]) >= 0.9
    for nprobe in (1, 8, n_cells):
        found = chunks_by_question(cl.ann_join(questions, index, cells, nprobe=nprobe))
        assert {q: len(found[q] & exact[q]) for q in exact} == {q: report[q, nprobe]["n_found"] for q in exact}
        assert all(len(found[q]) == 3 for q in exact)
    for q in exact:
        assert (report[q, n_cells]["recall"], report[q, n_cells]["n_scanned"]) == (1, index.count())
        scanned = [report[q, n]["n_scanned"] for n in (1, 2, 4, 8, 16, n_cells)]
        assert scanned == sorted(scanned)


def test_all_questions_in_one_cell_are_split(inputs, spark):
    _, index = inputs
    one = index.orderBy("chunk_id").select("embedding").first()[0]
    questions = spark.range(50).select(F.col("id").alias("query_id"), F.array(*map(F.lit, one)).cast("array<float>").alias("q_embedding"))
    cells = cl.build_cell_tree(index)
    got = cl.ann_join(questions, index, cells, nprobe=1, question_rows=7, chunk_rows=5)
    whole = cl.ann_join(questions, index, cells, nprobe=1)
    assert _hits(got) == _hits(whole) and got.count() == 150


def test_search_matches_knn_for_first_question(inputs):
    questions, index = inputs
    first = questions.agg(F.min("query_id")).first()[0]
    s = [(r["rank"], r["chunk_id"]) for r in rt.search(questions, index).orderBy("rank").collect()]
    k = [(r["rank"], r["chunk_id"]) for r in rt.knn_join(questions.filter(F.col("query_id") == first), index, 3)
         .orderBy("rank").collect()]
    assert s == k
