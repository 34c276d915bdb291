"""Feature importance: four measures, their shares, a consensus rank and the reports built on them.

Measures are long tables ``(method, feature, value)``; everything after the measures works on
tables with one row per (method, feature), a handful of rows, so ordinary windows are fine there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import trees as tr
from tessera.operators.features import MODEL_FEATURES, SEED, TARGET

METHODS = ("native", "loss_change", "shap", "permutation")
# Column name of each method's share in the ranking report.
SHARE_COLUMN = {"native": "native_share", "loss_change": "loss_share", "shap": "shap_share",
                "permutation": "perm_share"}
EM_DASH = "—"


def _feature_table(spark, features) -> DataFrame:
    return spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _ord int")


# --------------------------------------------------------------------------- model-based measures

def prediction_change_importance(nodes: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """How far each feature's splits move the prediction, scaled so the features sum to 100.

    Node values are cover-weighted means of the leaves below them. Each leaf is walked up to
    its ancestors with one self-join per tree level, then every split's contribution is
    ``c_l (v_l - m)^2 + c_r (v_r - m)^2`` on weight-scaled child values.
    """
    spark = nodes.sparkSession
    n = nodes.dropDuplicates(["tree_id", "node_id"])
    is_split = F.col("feature").isNotNull()
    leaves = n.filter(~is_split).select("tree_id", F.col("node_id").alias("anc"), "cover",
                                        F.coalesce("value", F.lit(0.0)).alias("value"))
    edges = n.filter(is_split).select(F.col("tree_id").alias("et"), F.col("node_id").alias("parent"),
                                      F.explode(F.array("left_node", "right_node")).alias("child")).filter(
        F.col("child").isNotNull())
    pairs, frontier = leaves, leaves
    while True:
        step = (frontier.join(edges, (F.col("tree_id") == F.col("et")) & (F.col("anc") == F.col("child")))
                .select("tree_id", F.col("parent").alias("anc"), "cover", "value")).cache()
        if step.isEmpty():
            break
        pairs = pairs.unionByName(step)
        frontier = step
    node_value = pairs.groupBy("tree_id", "anc").agg(
        (F.sum(F.col("cover") * F.col("value")) / F.sum("cover")).alias("v"))
    covers = n.select(F.col("tree_id").alias("ct_"), F.col("node_id").alias("nid"), F.col("cover").alias("c"))
    child = covers.join(node_value, (F.col("ct_") == F.col("tree_id")) & (F.col("nid") == F.col("anc")))
    child = child.select("tree_id", "nid", "c", "v")
    l = child.select(F.col("tree_id").alias("lt"), F.col("nid").alias("ln"), F.col("c").alias("cl"), F.col("v").alias("vl"))
    r = child.select(F.col("tree_id").alias("rt"), F.col("nid").alias("rn"), F.col("c").alias("cr"), F.col("v").alias("vr"))
    splits = n.filter(is_split).select("tree_id", "feature", "left_node", "right_node", "weight")
    j = (splits.join(l, (F.col("tree_id") == F.col("lt")) & (F.col("left_node") == F.col("ln")))
         .join(r, (F.col("tree_id") == F.col("rt")) & (F.col("right_node") == F.col("rn"))))
    wl, wr = F.col("weight") * F.col("vl"), F.col("weight") * F.col("vr")
    m = (F.col("cl") * wl + F.col("cr") * wr) / (F.col("cl") + F.col("cr"))
    contrib = F.col("cl") * (wl - m) * (wl - m) + F.col("cr") * (wr - m) * (wr - m)
    by_feature = j.groupBy("feature").agg(F.sum(contrib).alias("s"))
    out = _feature_table(spark, features).join(by_feature, "feature", "left").withColumn("s", F.coalesce("s", F.lit(0.0)))
    total = F.sum("s").over(Window.partitionBy())
    return out.select("feature", F.when(total != 0, F.col("s") / total * 100.0).otherwise(F.lit(0.0)).alias("importance"))


def shap_importance(sv: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Mean absolute SHAP value per feature, in one aggregate over the SHAP arrays."""
    agg = sv.agg(*[F.avg(F.abs(F.col("shap")[i])).alias(f"f{i}") for i in range(len(features))])
    return _stack(agg, features, "importance")


def loss_change_importance(sv: DataFrame, features=MODEL_FEATURES, label: str = TARGET) -> DataFrame:
    """RMSE with one feature's contribution removed from each prediction, minus the plain RMSE."""
    err = F.col(label) - F.col("prediction")
    aggs = [F.avg(err * err).alias("base")]
    for i in range(len(features)):
        e = F.col(label) - (F.col("prediction") - F.col("shap")[i])
        aggs.append(F.avg(e * e).alias(f"f{i}"))
    agg = sv.agg(*aggs)
    agg = agg.select(*[(F.sqrt(f"f{i}") - F.sqrt("base")).alias(f"f{i}") for i in range(len(features))])
    return _stack(agg, features, "importance")


def _stack(one_row: DataFrame, features, name: str) -> DataFrame:
    pairs = ", ".join(f"'{f}', f{i}" for i, f in enumerate(features))
    return one_row.selectExpr(f"stack({len(features)}, {pairs}) as (feature, {name})")


def permutation_importance(rows: DataFrame, ens: tr.Ensemble, features=MODEL_FEATURES, label: str = TARGET,
                           repeats: int = 15, seed: int = SEED, bucket_rows: int = 5_000) -> DataFrame:
    """Mean and population spread of the R-squared drop when a feature's column is permuted.

    The drop is the rise in squared error over the label's total sum of squares; it is null when the label
    does not vary. The rows are shuffled once for all repeats and features.
    """
    known = rows.select("contract_id", *features, label).filter(F.col(label).isNotNull())
    sst = known.agg(F.var_pop(label) * F.count(label)).first()[0]
    deltas = tr.permuted_losses(known, ens, list(features), label, repeats=repeats, seed=seed, bucket_rows=bucket_rows)
    drops = deltas.groupBy("feature", "repeat").agg((F.sum("delta") / F.lit(sst or None).cast("double")).alias("drop"))
    return _feature_table(rows.sparkSession, features).join(
        drops.groupBy("feature").agg(F.avg("drop").alias("perm_mean"), F.stddev_pop("drop").alias("perm_std")),
        "feature", "left").select("feature", "perm_mean", "perm_std")


# --------------------------------------------------------------------------- combining and ranking

def combine_importances(features=MODEL_FEATURES, **measures: DataFrame) -> DataFrame:
    """One row per feature with each measure as a column (0 where a measure lacks the feature)."""
    first = next(iter(measures.values()))
    out = _feature_table(first.sparkSession, features)
    for name, df in measures.items():
        col = "importance" if "importance" in df.columns else df.columns[1]
        out = out.join(df.select("feature", F.col(col).alias(name)), "feature", "left")
    return out.select("feature", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in measures])


def to_long(combined: DataFrame) -> DataFrame:
    methods = [c for c in combined.columns if c != "feature"]
    return combined.unpivot("feature", methods, "method", "value").select("method", "feature", "value")


def importance_share(long: DataFrame) -> DataFrame:
    """Each value as a percentage of its method's signed total (null when the total is 0)."""
    total = F.sum("value").over(Window.partitionBy("method"))
    return long.select("method", "feature", F.when(total != 0, F.col("value") / total * 100.0).alias("share"))


def consensus_rank(shares: DataFrame) -> DataFrame:
    """Mean over methods of each feature's descending rank by share; ties share their mean rank."""
    w = Window.partitionBy("method").orderBy(F.col("share").desc_nulls_last())
    ties = Window.partitionBy("method", "share")
    ranked = shares.select("feature", "method",
                           (F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0).alias("r"))
    return ranked.groupBy("feature").agg(F.avg("r").alias("mean_rank"),
                                         F.countDistinct("method").cast("int").alias("n_methods"))


def attach_labels(meta: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Label, group and note per model feature, with the name, null and an em dash as fallbacks."""
    spark = meta.sparkSession
    m = meta.dropDuplicates(["feature"]).select("feature", F.col("label").alias("_l"), F.col("grp").alias("_g"),
                                                F.col("note").alias("_n"))
    return (_feature_table(spark, features).join(m, "feature", "left")
            .select("feature", F.coalesce("_l", "feature").alias("label"), F.col("_g").alias("grp"),
                    F.coalesce("_n", F.lit(EM_DASH)).alias("note")))


def ranking_report(consensus: DataFrame, shares: DataFrame, labels: DataFrame,
                   methods=("native", "loss_change", "shap")) -> DataFrame:
    """Features by mean rank (ties by name), numbered, with shares, label, group and a top-3 mark."""
    wide = shares.groupBy("feature").pivot("method", list(methods)).agg(F.first("share"))
    j = consensus.join(wide, "feature", "left").join(labels, "feature", "left")
    pos = F.row_number().over(Window.orderBy(F.col("mean_rank").asc(), F.col("feature").asc()))
    share_cols = [F.col(m).alias(SHARE_COLUMN[m]) for m in methods]
    return j.select(pos.cast("int").alias("position"), "feature", "label", "grp", "mean_rank", *share_cols,
                    (pos <= 3).alias("top3"),
                    F.format_string("%.1f", F.round("mean_rank", 1)).alias("mean_rank_txt"))


def method_ranking(long: DataFrame, labels: DataFrame) -> DataFrame:
    """Features ordered by value within each method, with their label and group."""
    w = Window.partitionBy("method").orderBy(F.col("value").desc(), F.col("feature").asc())
    return (long.join(labels.select("feature", "label", "grp"), "feature", "left")
            .select("method", "feature", F.row_number().over(w).cast("int").alias("position"), "value", "label", "grp"))


def group_importance(shares: DataFrame, labels: DataFrame) -> DataFrame:
    """Shares summed per (method, group); a null group is its own group."""
    j = shares.join(labels.select("feature", "grp"), "feature", "left")
    return j.groupBy("method", "grp").agg(F.sum("share").alias("share"),
                                          F.count(F.lit(1)).cast("int").alias("n_features"))
