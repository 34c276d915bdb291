"""Quantiles, permutation importance and the monthly bands against plain versions of the same figures."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from tessera.operators import explain as ex
from tessera.operators import importance as im
from tessera.operators import repricing as rp
from tessera.operators import trees as tr
from tessera.plans import drivers, portfolio


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {"normal": rng.normal(size=3001), "ties": rng.integers(0, 4, 500).astype(float), "one": np.array([2.5]),
              "two": np.array([1.0, 2.0]), None: np.exp(rng.normal(size=400) * 20), "equal": np.full(50, 0.1)}
    rows = spark.createDataFrame([(g, float(x)) for g, xs in groups.items() for x in xs] + [("one", None)], "g string, x double")
    got = {r["g"]: (r["n"], r["q"]) for r in ex.exact_quantiles(rows, ["g"], "x", [0, 0.25, 0.5, 0.75, 1], bins=7).collect()}
    assert got.keys() == groups.keys()
    for g, xs in groups.items():
        assert got[g][0] == len(xs) and np.allclose(got[g][1], np.quantile(xs, [0, 0.25, 0.5, 0.75, 1]), rtol=1e-12)
    assert ex.exact_quantiles(rows.limit(0), ["g"], "x", [0.5]).count() == 0


def test_permutation_importance_meets_its_expectation(spark):
    folder = tables_dir("sf0.01")
    rows = portfolio.modelling_rows(spark, folder)
    ens = drivers._ensemble(spark, folder)
    features = list(im.MODEL_FEATURES)
    got = {r["feature"]: r for r in im.permutation_importance(rows, ens).collect()}
    again = {r["feature"]: r for r in im.permutation_importance(rows, ens, bucket_rows=1000).collect()}
    model, table = tr.Compiled(ens, features), rows.toArrow()
    vals, nulls = model.encode({f: table[f] for f in features})
    label = table["ct"].to_numpy()
    error = (label - model.predict(vals, nulls)) ** 2
    total = ((label - label.mean()) ** 2).sum()
    for j, feature in enumerate(features):
        kinds, counts = np.unique(np.stack([vals[:, j], nulls[:, j]]), axis=1, return_counts=True)
        rise = 0.0
        for (value, missing), n in zip(kinds.T, counts):
            swapped, gone = vals.copy(), nulls.copy()
            swapped[:, j], gone[:, j] = value, bool(missing)
            rise += n / len(vals) * ((label - model.predict(swapped, gone)) ** 2 - error).sum()
        assert got[feature]["perm_mean"] == pytest.approx(rise / total, abs=0.01)
        assert again[feature]["perm_mean"] == pytest.approx(rise / total, abs=0.01)
    assert (got["puissance"]["perm_mean"], got["puissance"]["perm_std"]) == (0, 0)
    plan = im.permutation_importance(rows, ens)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "explode" not in plan


def test_bands_by_month(spark):
    day = lambda m, d=1: dt.datetime(2025, m, d)
    money = Decimal("100.00")
    # contract versions made up for this test: age, premium, ratio, churned, from, to
    rows = [(1, 82, money, 1.2, False, day(1), day(3)), (1, 82, money, 1.4, True, day(3), None),
            (2, 84, 3 * money, 1.0, None, day(1, 2), day(2, 1)), (3, 50, money, 1.0, True, day(1), day(2, 15)),
            (4, 90, money, 1.1, True, day(2, 2), day(2, 20)), (5, 30, None, 1.1, False, day(4, 5), None)]
    versions = spark.createDataFrame(rows, "contract_id long, age_conducteur int, prime_an decimal(12,2), ct double, resilie boolean, "
                                           "valid_from timestamp, valid_to timestamp")
    got = [tuple(r) for r in rp.band_trend(versions, versions).orderBy("month", "band").collect()]
    band = lambda month, ptf, churn, rest: (dt.date(2025, month, 1), "81-85", 1, money, Decimal(ptf), float(Decimal(ptf) / 100), churn, rest)
    assert got == [band(1, "120.000000", 0.0, 1.0), band(2, "120.000000", 0.0, 1.0), band(3, "140.000000", 1.0, None), band(4, "140.000000", 1.0, None)]
    assert rp.band_trend(versions.limit(0), versions.limit(0)).count() == 0


def test_bands_by_month_of_the_whole_portfolio(spark):
    folder = tables_dir("sf0.01")
    got = {(r["month"], r["band"]): r for r in portfolio.band_trend(spark, folder).collect()}
    versions = portfolio.contract_history(spark, folder)
    valid = portfolio.ct.validate_contracts(versions)[0].cache()
    for month in sorted({m for m, _ in got})[::6]:
        at = F.timestamp_seconds(F.unix_date(F.lit(month)).cast("long") * 86_400)
        then = valid.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        want = {r["band"]: r for r in rp.band_summary(then).join(rp.churn_vs_rest(then), "band", "left").collect()}
        assert want.keys() == {b for m, b in got if m == month}
        for b, r in want.items():
            for column in ("n_contracts", "sum_prime_an", "sum_prime_ptf", "ct_band", "churn_band", "churn_rest"):
                assert got[month, b][column] == pytest.approx(r[column]), (month, b, column)
