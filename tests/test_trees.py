"""Tree ensembles: scoring paths agree, SHAP is additive and equals exact Shapley values."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from conftest import tables_dir
from tessera.operators import importance as im
from tessera.operators import trees as tr

NODE_SCHEMA = ("tree_id int, node_id int, feature string, threshold double, categories array<string>, "
               "left_node int, right_node int, missing_left boolean, value double, cover long, weight double")

# A small hand-written ensemble: a base leaf, a stump, a categorical split, a feature repeated on
# a path, and a feature ("z") that is never used.
SMALL = [
    (0, 0, None, None, None, None, None, None, 1.0, 100, 1.0),
    (1, 0, "a", 0.5, None, 1, 2, True, None, 100, 0.5),
    (1, 1, None, None, None, None, None, None, -1.0, 40, 0.5),
    (1, 2, None, None, None, None, None, None, 2.0, 60, 0.5),
    (2, 0, "c", None, ["x", "y"], 1, 2, False, None, 100, 0.5),
    (2, 1, "a", 0.2, None, 3, 4, True, None, 70, 0.5),
    (2, 2, None, None, None, None, None, None, 0.3, 30, 0.5),
    (2, 3, "a", 0.1, None, 5, 6, False, None, 30, 0.5),
    (2, 4, "b", 3.0, None, 7, 8, True, None, 40, 0.5),
    (2, 5, None, None, None, None, None, None, 0.7, 10, 0.5),
    (2, 6, None, None, None, None, None, None, -0.4, 20, 0.5),
    (2, 7, None, None, None, None, None, None, 0.1, 25, 0.5),
    (2, 8, None, None, None, None, None, None, 1.5, 15, 0.5),
]
FEATURES = ["a", "b", "c", "z"]

ROWS = [(1, 0.05, 1.0, "x", 0.0), (2, 0.15, 5.0, "y", 1.0), (3, 0.3, 2.0, "w", 2.0), (4, 0.9, 9.0, "x", 3.0),
        (5, None, 2.5, None, 4.0), (6, 0.12, None, "y", 5.0)]


@pytest.fixture(scope="module")
def small(spark):
    nodes = spark.createDataFrame(SMALL, NODE_SCHEMA)
    rows = spark.createDataFrame(ROWS, "contract_id long, a double, b double, c string, z double")
    return nodes, rows, tr.load_ensemble(nodes)


def _expectation(t: tr.Tree, node_id: int, x: dict, subset: set) -> float:
    n = t.nodes[node_id]
    if t.is_leaf(n):
        return n.value
    if n.feature in subset:
        v = x[n.feature]
        if v is None:
            left = n.missing_left
        elif n.categories is not None:
            left = v in n.categories
        else:
            left = v <= n.threshold
        return _expectation(t, n.left if left else n.right, x, subset)
    l, r = t.nodes[n.left], t.nodes[n.right]
    return (l.cover * _expectation(t, n.left, x, subset) + r.cover * _expectation(t, n.right, x, subset)) / n.cover


def _brute_shapley(ens: tr.Ensemble, x: dict) -> list[float]:
    m = len(FEATURES)
    phi = []
    for i, f in enumerate(FEATURES):
        others = [g for g in FEATURES if g != f]
        total = 0.0
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                with_f = sum(t.weight * _expectation(t, 0, x, set(s) | {f}) for t in ens.trees)
                without = sum(t.weight * _expectation(t, 0, x, set(s)) for t in ens.trees)
                total += w * (with_f - without)
        phi.append(total)
    return phi


def test_expression_and_kernel_agree(small):
    _, rows, ens = small
    a = {r["contract_id"]: r["prediction"] for r in tr.predict(rows, ens).collect()}
    b = {r["contract_id"]: r["prediction"] for r in tr.predict_kernel(rows, ens, FEATURES).collect()}
    assert a == b


def test_shap_equals_exact_shapley_and_adds_up(small):
    _, rows, ens = small
    sv = {r["contract_id"]: r for r in tr.shap_values(rows, ens, FEATURES).collect()}
    for rid, a, b, c, z in ROWS:
        got = sv[rid]
        expected = _brute_shapley(ens, {"a": a, "b": b, "c": c, "z": z})
        assert np.allclose(got["shap"], expected, atol=1e-12)
        assert math.isclose(got["bias"] + sum(got["shap"]), got["prediction"], abs_tol=1e-12)
        assert got["shap"][3] == 0.0


def test_fixed_ensemble_shap_adds_up(spark):
    from tessera.plans import drivers

    rows = drivers.shap_values(spark, tables_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert math.isclose(r["bias"] + sum(r["shap"]), r["prediction"], abs_tol=1e-9)


def test_unused_feature_has_zero_permutation_importance(spark, small):
    _, rows, ens = small
    labelled = rows.withColumn("ct", rows["z"] * 0.1)
    out = {r["feature"]: r for r in im.permutation_importance(labelled, ens, FEATURES, label="ct", repeats=3).collect()}
    assert out["z"]["perm_mean"] == 0.0 and out["z"]["perm_std"] == 0.0


def test_prediction_change_sums_to_100(spark):
    from tessera.plans import drivers

    vals = [r["importance"] for r in drivers.prediction_change_importance(spark, tables_dir("sf0.01")).collect()]
    assert len(vals) == 14
    assert math.isclose(sum(vals), 100.0, rel_tol=1e-9)
