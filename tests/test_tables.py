"""Rankings, scaling, trends, repricing edge cases, the change feed, the store and the stream."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from tessera.operators import contracts as ct
from tessera.operators import explain as ex
from tessera.operators import importance as im
from tessera.operators import repricing as rp
from tessera.session import fresh_work_path
from tessera.sources import store


def test_consensus_rank_ties_share_their_mean(spark):
    shares = spark.createDataFrame([("m", "a", 5.0), ("m", "b", 3.0), ("m", "c", 5.0), ("m", "d", 1.0)],
                                   "method string, feature string, share double")
    got = {r["feature"]: r["mean_rank"] for r in im.consensus_rank(shares).collect()}
    assert got == {"a": 1.5, "b": 3.0, "c": 1.5, "d": 4.0}


def test_share_of_a_zero_total_is_null(spark):
    long = spark.createDataFrame([("m", "a", 1.0), ("m", "b", -1.0)], "method string, feature string, value double")
    assert all(r["share"] is None for r in im.importance_share(long).collect())


def test_trend_matches_pandas_rolling(spark):
    rng = np.random.default_rng(3)
    n = 457
    pdf = pd.DataFrame({"feature": ["f"] * n, "contract_id": np.arange(n), "value": rng.integers(0, 40, n).astype(float),
                        "shap": rng.normal(size=n)})
    dep = spark.createDataFrame(pdf)
    got = ex.shap_trend(dep, partitions=5).toPandas().sort_values("pos")
    srt = pdf.sort_values(["value", "contract_id"]).reset_index(drop=True)
    w = max(n // 30, 10)
    exp_v = srt["value"].rolling(w, center=True).mean()
    assert np.allclose(got["trend_value"].to_numpy(dtype=float), exp_v.to_numpy(), equal_nan=True, atol=1e-9)
    assert list(got["contract_id"]) == list(srt["contract_id"])


def test_robust_scale_uses_linear_percentiles(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0, None]
    long = spark.createDataFrame([(i, "f", v, 0.0) for i, v in enumerate(vals)],
                                 "contract_id long, feature string, value double, shap double")
    got = {r["contract_id"]: r["scaled"] for r in ex.robust_scale(long).collect()}
    p2, p98 = np.percentile([1, 2, 3, 4, 100], [2, 98])
    for i, v in enumerate(vals):
        if v is None:
            assert got[i] is None
        else:
            assert math.isclose(got[i], min(1.0, max(0.0, (v - p2) / (p98 - p2))), abs_tol=1e-12)
    const = spark.createDataFrame([(1, "g", 0.5, 0.0), (2, "g", 0.5, 0.0)], long.schema)
    assert all(r["scaled"] == 0.5 for r in ex.robust_scale(const).collect())


def _contracts(spark, rows):
    schema = ("contract_id long, age_conducteur int, prime_an decimal(12,2), ct double, resilie boolean")
    return spark.createDataFrame(rows, schema)


def test_cap_excludes_a_band_exactly_at_target_and_total_is_always_there(spark):
    rows = [(1, 82, Decimal("100.00"), 1.25, False), (2, 87, Decimal("200.00"), 1.30, True),
            (3, 40, Decimal("300.00"), 1.00, False)]
    out = {r["band"]: r for r in rp.with_total(_contracts(spark, rows)).collect()}
    assert set(out) == {"86-90", "TOTAL"}
    assert out["86-90"]["loss"] == Decimal("10.000000")
    none = {r["band"]: r for r in rp.with_total(_contracts(spark, rows[:1] + rows[2:])).collect()}
    assert set(none) == {"TOTAL"} and none["TOTAL"]["n_contracts"] == 0 and none["TOTAL"]["ct_band"] is None


def test_history_current_rows_equal_merged_portfolio(spark):
    folder = tables_dir("odd")
    raw = spark.read.parquet(f"{folder}/motor_contracts.parquet")
    known, _ = ct.clean_updates(spark.read.parquet(f"{folder}/contract_updates.parquet"))
    cur = ct.apply_contract_updates(raw, known).drop("last_changed_at")
    hist = ct.contract_history(raw, known).filter("is_current").drop("version", "valid_from", "valid_to", "is_current")
    assert cur.exceptAll(hist.select(*cur.columns)).count() == 0
    assert hist.select(*cur.columns).exceptAll(cur).count() == 0


def test_merge_is_independent_of_arrival_order(spark):
    folder = tables_dir("odd")
    raw = spark.read.parquet(f"{folder}/motor_contracts.parquet")
    upd = spark.read.parquet(f"{folder}/contract_updates.parquet")
    known, _ = ct.clean_updates(upd)
    a = ct.apply_contract_updates(raw, known)
    b = ct.apply_contract_updates(raw, known.orderBy(F.rand(7)).repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_store_failed_write_leaves_table_unchanged(spark):
    root = fresh_work_path(spark, "store-test")
    store.commit(spark.createDataFrame([(1,)], "x int"), root)
    bad = spark.createDataFrame([(2,)], "x int").select(F.raise_error(F.lit("boom")).cast("int").alias("x"))
    with pytest.raises(Exception):
        store.commit(bad, root)
    assert [r["x"] for r in store.read(spark, root).collect()] == [1]
    store.append(spark.createDataFrame([(3,)], "x int"), root)
    assert sorted(r["x"] for r in store.read(spark, root).collect()) == [1, 3]


def test_question_stream_survives_restart(spark):
    from tessera.plans.answers import answer_store
    from tessera.plans.documents import _searchable
    from tessera.streaming import questions as sq

    folder = tables_dir("sf0.01")
    questions = spark.read.parquet(f"{folder}/questions.parquet")
    landing = fresh_work_path(spark, "landing")
    cut = questions.agg(F.expr("percentile_approx(unix_micros(asked_at), 0.5)")).first()[0]
    first = questions.filter(F.unix_micros("asked_at") <= cut)
    rest = questions.filter(F.unix_micros("asked_at") > cut)
    first.coalesce(1).write.parquet(landing)
    run = fresh_work_path(spark, "stream")
    index = _searchable(spark, folder)
    for _ in range(2):
        q = sq.start_question_stream(sq.read_question_stream(spark, landing, questions.schema), index,
                                     f"{run}/answers", f"{run}/ckpt", answer_store(spark))
        q.awaitTermination()
        rest.coalesce(1).write.mode("append").parquet(landing)
        rest = rest.limit(0)
    streamed = sq.answered_table(spark, f"{run}/answers")
    raw = store.read(spark, f"{run}/answers")
    assert raw.count() == questions.count() == streamed.count()
    assert raw.select("query_id").distinct().count() == raw.count()
