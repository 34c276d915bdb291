"""Reports and samples on small tables made up for these tests, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from tessera.operators import explain as ex
from tessera.operators import features as ft
from tessera.operators import importance as im
from tessera.operators import questions as qs
from tessera.operators import repricing as rp
from tessera.plans import drivers, portfolio

FEATURES = ("a", "b")


def rows_of(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


@pytest.fixture
def shap(spark):
    """Three contracts: label, prediction, SHAP values and feature values."""
    rows = [(1, 1.0, 1.5, [0.5, -0.2], [10.0, 1.0]), (2, 2.0, 2.0, [-0.1, 0.4], [20.0, 0.0]), (3, 3.0, 2.0, [-0.9, 0.0], [30.0, None])]
    return spark.createDataFrame(rows, "contract_id long, ct double, prediction double, shap array<double>, x array<double>")


def test_measures_from_shap_values(shap):
    assert dict(rows_of(im.shap_importance(shap, FEATURES))) == {"a": pytest.approx(0.5), "b": pytest.approx(0.2)}
    rmse = lambda errors: np.sqrt(np.mean(np.square(errors)))
    base = rmse([-0.5, 0, 1])
    assert dict(rows_of(im.loss_change_importance(shap, FEATURES))) == {
        "a": pytest.approx(rmse([0, -0.1, 0.1]) - base), "b": pytest.approx(rmse([-0.7, 0.4, 1.0]) - base)}
    assert rows_of(ex.shap_long(shap, FEATURES), "contract_id", "feature")[:3] == [(1, "a", 10.0, 0.5), (1, "b", 1.0, -0.2), (2, "a", 20.0, -0.1)]
    assert rows_of(ex.shap_range(shap, FEATURES), "feature") == [("a", -0.9, 0.5, 1.4), ("b", -0.2, 0.4, pytest.approx(0.6))]
    assert rows_of(ex.shap_pair(shap, ["b", "a"], FEATURES), "contract_id")[0] == (1, "b", 1.0, -0.2, "a", 10.0)
    top = ex.top_features(im.shap_importance(shap, FEATURES), 1)
    assert [r[:2] for r in rows_of(top)] == [(1, "a")]
    assert rows_of(ex.shap_dependence(ex.shap_long(shap, FEATURES), top), "contract_id")[2] == (3, "a", 1, 30.0, -0.9)


def test_main_drivers(spark):
    rows = [(1, 1.5, [0.2, -0.1, 0.2], "x", None, 3.0), (2, 1.0, [1e-12, 0.0, -1.0], "y", 1, 4.0), (3, 2.0, [0.1, 0.2, 0.3], "y", 1, 4.0)]
    sv = spark.createDataFrame(rows, "contract_id long, prediction double, shap array<double>, b string, c int, a double")
    labels = spark.createDataFrame([(f, f.upper(), "-") for f in "abc"], "feature string, label string, note string")
    assert rows_of(ex.main_drivers(sv, labels, 2, ("b", "c", "a")), "contract_id", "position") == [
        (1, 1, "a", "A", "-", "3.0", 0.2, 1.5), (1, 2, "b", "B", "-", "x", 0.2, 1.5),
        (3, 1, "a", "A", "-", "4.0", 0.3, 2.0), (3, 2, "c", "C", "-", "1", 0.2, 2.0)]


def test_combined_measures_and_their_ranking(spark):
    table = lambda rows: spark.createDataFrame(rows, "feature string, importance double")
    combined = im.combine_importances(FEATURES + ("c",), native=table([("a", 60.0), ("b", 40.0)]), shap=table([("a", 1.0), ("b", 1.0), ("c", 2.0)]))
    assert rows_of(combined, "feature") == [("a", 60.0, 1.0), ("b", 40.0, 1.0), ("c", 0.0, 2.0)]
    labels = spark.createDataFrame([("a", "Age", "pricing"), ("b", "Bonus", "pricing"), ("c", "Cover", None)], "feature string, label string, grp string")
    assert [r[:3] for r in rows_of(im.method_ranking(im.to_long(combined), labels), "method", "position")] == [
        ("native", "a", 1), ("native", "b", 2), ("native", "c", 3), ("shap", "c", 1), ("shap", "a", 2), ("shap", "b", 3)]
    shares = im.importance_share(im.to_long(combined))
    assert rows_of(im.group_importance(shares, labels), "method", "grp") == [
        ("native", None, 0.0, 1), ("native", "pricing", 100.0, 2), ("shap", None, 50.0, 1), ("shap", "pricing", 50.0, 2)]
    report = im.ranking_report(im.consensus_rank(shares), shares, labels, ("native", "shap")).collect()
    # a ranks 1 and 2.5 (a tie), b 2 and 2.5, c 3 and 1
    assert [(r["position"], r["feature"], r["mean_rank"], r["top3"]) for r in report] == [(1, "a", 1.75, True), (2, "c", 2.0, True), (3, "b", 2.25, True)]


def test_split_profile_and_sample(spark):
    rows = spark.range(20_000).select(F.col("id").alias("contract_id"), F.when(F.col("id") % 4 > 0, F.col("id") % 3).cast("double").alias("ct"))
    known = rows.where("ct is not null")
    split = {r["split"]: r["count"] for r in ft.train_test_split(known).groupBy("split").count().collect()}
    assert sum(split.values()) == 15_000 and abs(split["test"] - 3750) < 200
    assert ft.train_test_split(known).exceptAll(ft.train_test_split(known.repartition(7))).count() == 0
    assert tuple(ft.profile_table(rows).first()) == (20_000, 15_000, pytest.approx(1.0, abs=1e-3), split["train"], split["test"])
    sample = {r[0] for r in ft.sample_rows(known, 3000).collect()}
    assert len(sample) == 3000 and sample == {r[0] for r in ft.sample_rows(known.repartition(5), 3000).collect()}
    assert ft.sample_rows(known.limit(10), 3000).count() == 10


def test_approximate_scaling_stays_close(spark):
    long = spark.range(5001).select(F.col("id").alias("contract_id"), F.lit("a").alias("feature"), F.col("id").cast("double").alias("value"), F.lit(0.0).alias("shap"))
    exact, near = (dict(rows_of(f(long).select("contract_id", "scaled"))) for f in (ex.robust_scale, ex.robust_scale_approx))
    assert exact[2500] == 0.5 and exact[0] == 0 and exact[5000] == 1
    assert max(abs(exact[i] - near[i]) for i in exact) < 0.001


def test_questions_are_checked_and_counted(spark):
    at = lambda d: dt.datetime(2025, 1, d)
    good = [1.0] * 384
    # questions made up for this test
    rows = [(1, 7, at(2), "What  is É?", good), (2, 8, at(1), " what is é? ", good), (3, 7, at(3), " ", None), (4, 7, at(3), "x", None),
            (5, 9, at(3), "x", [1.0]), (6, 9, at(4), "y" * 2001, good), (7, 9, at(4), None, good)]
    questions = spark.createDataFrame(rows, "query_id long, user_id long, asked_at timestamp, question string, q_embedding array<float>")
    status, rejected = qs.question_validation(questions)
    assert dict(rows_of(status)) == {1: "ok", 2: "ok", 3: "no_question", 4: "no_vector", 5: "bad_dimension", 6: "too_long", 7: "no_question"}
    assert rejected.count() == 5 and set(questions.columns) < set(rejected.columns)
    assert rows_of(qs.frequent_questions(questions), "question_norm") == [("what is é?", 2, 2, at(1), at(2), 2), ("x", 2, 2, at(3), at(3), 4)]


def test_business_case(spark):
    rows = [(i, 82, Decimal("100.00"), 1.35, i < 5) for i in range(10)] + [(10 + i, 40, Decimal("100.00"), 1.0, i < 2) for i in range(10)]
    contracts = spark.createDataFrame(rows, "contract_id long, age_conducteur int, prime_an decimal(12,2), ct double, resilie boolean")
    band, total = rows_of(rp.retention_business_case(contracts), "band")
    # ten premiums of 135 capped at 125; churn 50% against 20%; three contracts of 100 kept for three years
    assert band == ("81-85", Decimal("100.000000"), pytest.approx(100 / 2350 * 100), 0.5, 0.2, pytest.approx(3), pytest.approx(900), pytest.approx(9))
    assert total == ("TOTAL", Decimal("100.000000"), pytest.approx(100 / 2350 * 100), None, None, pytest.approx(3), pytest.approx(900), pytest.approx(9))


def test_scored_portfolio_and_reports_agree_with_their_parts(spark):
    folder = tables_dir("sf0.01")
    current = portfolio.current_portfolio(spark, folder).cache()
    scored = drivers.score_portfolio(spark, folder)
    assert scored.count() == current.count()
    joined = scored.join(current.select("contract_id", F.col("ct").alias("known")), "contract_id")
    assert joined.where("not (ct <=> known) or not (residual <=> ct - prediction)").count() == 0 and joined.count() == current.count()
    assert rows_of(portfolio.repricing_report(spark, folder), "band") == rows_of(rp.with_total(current), "band")
