"""Named model queries: scoring with a fixed tree ensemble, SHAP values, importances and charts.

Tables: ``motor_contracts``, ``contract_updates``, ``tree_nodes`` (the ensemble as a node
table) and ``feature_meta`` (display labels and groups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import boosting as bt
from tessera.operators import contracts as ct
from tessera.operators import explain as ex
from tessera.operators import features as ft
from tessera.operators import importance as im
from tessera.operators import trees as tr
from tessera.plans.portfolio import current_portfolio, modelling_rows, valid_contracts
from tessera.session import cut_lineage, work_path
from tessera.sources import store
from tessera.sources.tables import read_table

FIXED_METHODS = ("native", "loss_change", "shap")


def _ensemble(spark: SparkSession, tables_dir: str) -> tr.Ensemble:
    return tr.load_ensemble(read_table(spark, tables_dir, "tree_nodes"))


def shap_for(rows: DataFrame, ens: tr.Ensemble, codes_from: DataFrame | None = None) -> DataFrame:
    """SHAP values of ``rows`` with their label, encoded feature values and categories."""
    rows = ft.with_feature_vector(rows, ft.category_codes(codes_from if codes_from is not None else rows), "x")
    return tr.shap_values(rows, ens, list(ft.MODEL_FEATURES), extra=("ct", "x", *ft.CATEGORICAL_FEATURES))


def shap_table(spark: SparkSession, tables_dir: str, ens: tr.Ensemble | None = None) -> DataFrame:
    """SHAP values of every labelled contract under the fixed ensemble."""
    return shap_for(modelling_rows(spark, tables_dir), ens or _ensemble(spark, tables_dir))


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction for every valid contract, labelled or not."""
    derived = ft.derive_features(valid_contracts(spark, tables_dir))
    return tr.predict(derived, _ensemble(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(tr.predict(modelling_rows(spark, tables_dir), _ensemble(spark, tables_dir), keep=("ct",)))


def prediction_change_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.prediction_change_importance(read_table(spark, tables_dir, "tree_nodes"))


def shap_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shap_table(spark, tables_dir).select("contract_id", "shap", "bias", "prediction")


def shap_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.shap_importance(shap_table(spark, tables_dir))


def loss_change_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.loss_change_importance(shap_table(spark, tables_dir))


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.permutation_importance(modelling_rows(spark, tables_dir), _ensemble(spark, tables_dir))


def _combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    sv = cut_lineage(shap_table(spark, tables_dir), "shap")
    return im.combine_importances(native=prediction_change_importance(spark, tables_dir),
                                  loss_change=im.loss_change_importance(sv),
                                  shap=im.shap_importance(sv))


def combine_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _combined(spark, tables_dir)


def importance_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.importance_share(im.to_long(_combined(spark, tables_dir)))


def consensus_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.consensus_rank(importance_share(spark, tables_dir))


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.attach_labels(read_table(spark, tables_dir, "feature_meta"))


def ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    shares = importance_share(spark, tables_dir)
    return im.ranking_report(im.consensus_rank(shares), shares, attach_labels(spark, tables_dir), FIXED_METHODS)


def method_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.method_ranking(im.to_long(_combined(spark, tables_dir)), attach_labels(spark, tables_dir))


def group_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return im.group_importance(importance_share(spark, tables_dir), attach_labels(spark, tables_dir))


def shap_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.shap_long(shap_table(spark, tables_dir))


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.top_features(im.shap_importance(shap_table(spark, tables_dir)), 6)


def robust_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.robust_scale(shap_long(spark, tables_dir))


def robust_scale_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.robust_scale_approx(shap_long(spark, tables_dir))


def _dependence(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    sv = cut_lineage(shap_table(spark, tables_dir), "shap")
    return ex.shap_dependence(ex.shap_long(sv), ex.top_features(im.shap_importance(sv), n))


def shap_dependence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dependence(spark, tables_dir)


def shap_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.shap_trend(_dependence(spark, tables_dir))


def shap_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.shap_box_stats(shap_table(spark, tables_dir))


def shap_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.shap_range(shap_table(spark, tables_dir))


def shap_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    sv = cut_lineage(shap_table(spark, tables_dir), "shap")
    top2 = [r["feature"] for r in ex.top_features(im.shap_importance(sv), 2).orderBy("position").collect()]
    return ex.shap_pair(sv, top2)


def score_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contracts after the change feed, validated, featured and scored; committed as a table."""
    valid, bad, unknown = ct.current_contracts(read_table(spark, tables_dir, "motor_contracts"),
                                               read_table(spark, tables_dir, "contract_updates"))
    store.commit(bad, work_path(spark, "quarantine", "current_contracts"))
    store.commit(unknown, work_path(spark, "quarantine", "contract_updates"))
    derived = ft.derive_features(valid).join(valid.select("contract_id", "last_changed_at"), "contract_id")
    scored = derived.select("contract_id", tr.prediction_expr(_ensemble(spark, tables_dir)).alias("prediction"),
                            "ct", "last_changed_at")
    scored = scored.select("contract_id", "prediction", "ct", (F.col("ct") - F.col("prediction")).alias("residual"),
                           "last_changed_at")
    return store.commit(scored, work_path(spark, "tables", "scored_contracts"))


def explain_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What raises the predicted ratio of each current contract most, written as a table."""
    rows = ft.derive_features(current_portfolio(spark, tables_dir))
    sv = tr.shap_values(rows, _ensemble(spark, tables_dir), list(ft.MODEL_FEATURES), extra=ft.MODEL_FEATURES)
    return cut_lineage(ex.main_drivers(sv, attach_labels(spark, tables_dir)), "explanations")


# --------------------------------------------------------------------------- fitted model

def model_root(spark: SparkSession) -> str:
    return work_path(spark, "models", "premium_ratio")


def _fit(spark: SparkSession, tables_dir: str):
    rows = ft.with_split(modelling_rows(spark, tables_dir))
    train = rows.filter(F.col("split") == "train").drop("split")
    test = rows.filter(F.col("split") == "test").drop("split")
    fit = bt.fit_boosted_trees(train, test, model_root(spark))
    return rows, train, test, fit


def _metrics(scored: DataFrame) -> DataFrame:
    err = F.col("ct") - F.col("prediction")
    m = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
                   F.var_pop("ct").alias("var"))
    return m.select("n", "mae", F.sqrt("mse").alias("rmse"),
                    F.when(F.col("var") > 0, 1.0 - F.col("mse") / F.col("var")).alias("r2"))


def fit_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of the fitted model; the model is saved and its test metrics committed."""
    _, _, test, fit = _fit(spark, tables_dir)
    ens = tr.load_ensemble(fit.nodes)
    scored = tr.predict(test, ens, features=list(ft.MODEL_FEATURES), keep=("ct",))
    store.commit(_metrics(scored), f"{fit.root}/test_metrics")
    return scored.select("contract_id", "prediction")


def best_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bt.rounds_report(_fit(spark, tables_dir)[3])


def driver_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, four importance measures, consensus ranking with labels; the ranking is committed.

    SHAP values of the training rows are committed beside the model for the explanation
    tables, and the test metrics as in :func:`fit_boosted_trees`.
    """
    rows, train, test, fit = _fit(spark, tables_dir)
    ens = tr.load_ensemble(fit.nodes)
    scored = tr.predict(test, ens, features=list(ft.MODEL_FEATURES), keep=("ct",))
    store.commit(_metrics(scored), f"{fit.root}/test_metrics")
    sv = store.commit(shap_for(train, ens, codes_from=rows), f"{fit.root}/train_shap")
    perm = im.permutation_importance(test, ens).select("feature", F.col("perm_mean").alias("importance"))
    combined = im.combine_importances(native=im.prediction_change_importance(fit.nodes),
                                      loss_change=im.loss_change_importance(sv),
                                      shap=im.shap_importance(sv), permutation=perm)
    shares = im.importance_share(im.to_long(combined))
    labels = im.attach_labels(read_table(spark, tables_dir, "feature_meta"))
    report = im.ranking_report(im.consensus_rank(shares), shares, labels, im.METHODS).drop("mean_rank_txt")
    return store.commit(report, f"{fit.root}/ranking")


# --------------------------------------------------------------------------- reference SQL

def _feature_value_sql(numeric: bool) -> str:
    if numeric:
        arms = " ".join(f"WHEN '{f}' THEN f.{f}::DOUBLE" for f in ft.MODEL_FEATURES if f not in ft.CATEGORICAL_FEATURES)
    else:
        arms = " ".join(f"WHEN '{f}' THEN f.{f}" for f in ft.CATEGORICAL_FEATURES)
    return f"CASE n.feature {arms} END"


def _predict_sql(derived_sql: str) -> str:
    num, cat = _feature_value_sql(True), _feature_value_sql(False)
    goes_left = f"""CASE WHEN n.categories IS NOT NULL THEN
          (CASE WHEN {cat} IS NULL THEN n.missing_left ELSE list_contains(n.categories, {cat}) END)
        ELSE (CASE WHEN {num} IS NULL THEN n.missing_left ELSE {num} <= n.threshold END) END"""
    return f"""
WITH RECURSIVE f AS ({derived_sql}),
nodes AS (SELECT DISTINCT * FROM tree_nodes),
walk(contract_id, tree_id, node_id) AS (
  SELECT f.contract_id, t.tree_id, 0 FROM f, (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.contract_id, w.tree_id, CASE WHEN {goes_left} THEN n.left_node ELSE n.right_node END
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN f ON f.contract_id = w.contract_id
  WHERE n.feature IS NOT NULL),
ids AS (SELECT DISTINCT contract_id FROM f)
SELECT ids.contract_id, coalesce(sum(n.weight * n.value), 0) AS prediction
FROM ids LEFT JOIN walk w ON w.contract_id = ids.contract_id
LEFT JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NULL
GROUP BY ids.contract_id
"""


def _derived_sql() -> str:
    from tessera.plans.portfolio import DERIVED_FEATURES_SQL
    return DERIVED_FEATURES_SQL


PREDICTIONS_SQL = _predict_sql(_derived_sql())

REGRESSION_METRICS_SQL = f"""
WITH p AS ({PREDICTIONS_SQL.replace('WITH RECURSIVE', 'WITH RECURSIVE', 1)}),
d AS ({_derived_sql()})
SELECT count(*) AS n, avg(abs(d.ct - p.prediction)) AS mae, sqrt(avg((d.ct - p.prediction) ^ 2)) AS rmse,
       CASE WHEN var_pop(d.ct) > 0 THEN 1 - avg((d.ct - p.prediction) ^ 2) / var_pop(d.ct) END AS r2
FROM p JOIN d USING (contract_id) WHERE d.ct IS NOT NULL
"""

_FEATURE_VALUES = ", ".join(f"('{f}')" for f in ft.MODEL_FEATURES)

PREDICTION_CHANGE_SQL = f"""
WITH RECURSIVE n AS (SELECT DISTINCT * FROM tree_nodes),
anc(tree_id, anc, cover, value) AS (
  SELECT tree_id, node_id, cover, coalesce(value, 0) FROM n WHERE feature IS NULL
  UNION ALL
  SELECT a.tree_id, p.node_id, a.cover, a.value FROM anc a
  JOIN n p ON p.tree_id = a.tree_id AND (p.left_node = a.anc OR p.right_node = a.anc)
  WHERE p.feature IS NOT NULL),
nv AS (SELECT tree_id, anc AS node_id, sum(cover * value) / sum(cover) AS v FROM anc GROUP BY ALL),
s AS (
  SELECT p.feature, l.cover AS cl, lv.v * p.weight AS vl, r.cover AS cr, rv.v * p.weight AS vr
  FROM n p
  JOIN n l ON l.tree_id = p.tree_id AND l.node_id = p.left_node JOIN nv lv ON lv.tree_id = p.tree_id AND lv.node_id = p.left_node
  JOIN n r ON r.tree_id = p.tree_id AND r.node_id = p.right_node JOIN nv rv ON rv.tree_id = p.tree_id AND rv.node_id = p.right_node
  WHERE p.feature IS NOT NULL),
c AS (SELECT feature, sum(cl * (vl - m) * (vl - m) + cr * (vr - m) * (vr - m)) AS s
      FROM (SELECT *, (cl * vl + cr * vr) / (cl + cr) AS m FROM s) GROUP BY feature),
fs AS (SELECT fl.feature, coalesce(c.s, 0) AS s FROM (VALUES {_FEATURE_VALUES}) fl(feature) LEFT JOIN c USING (feature))
SELECT feature, CASE WHEN (SELECT sum(s) FROM fs) <> 0 THEN s / (SELECT sum(s) FROM fs) * 100 ELSE 0 END AS importance
FROM fs
"""

ATTACHED_LABELS_SQL = f"""
SELECT fl.feature, coalesce(m.label, fl.feature) AS label, m.grp AS grp, coalesce(m.note, '—') AS note
FROM (VALUES {_FEATURE_VALUES}) fl(feature) LEFT JOIN (SELECT DISTINCT ON (feature) * FROM feature_meta) m USING (feature)
"""
