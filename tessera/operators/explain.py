"""Tables behind the model-explanation charts, derived from per-row SHAP values.

Input to most operators is the SHAP table: ``contract_id``, ``shap`` (array in model-feature
order), ``bias``, ``prediction`` and ``x`` (the feature values as doubles, categories as codes).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.features import CATEGORICAL_FEATURES, MODEL_FEATURES
from tessera.session import cut_lineage


def shap_long(sv: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """One row per (contract, feature): the feature value and its SHAP value, paired by position."""
    names = F.array(*[F.lit(f) for f in features])
    return sv.select("contract_id", F.posexplode("shap").alias("_i", "shap"), "x").select(
        "contract_id", F.element_at(names, F.col("_i") + 1).alias("feature"),
        F.element_at("x", F.col("_i") + 1).alias("value"), "shap")


def top_features(importance: DataFrame, n: int = 6) -> DataFrame:
    """The n features with the largest importance (ties by name), numbered from 1."""
    top = importance.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(n)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "feature", "importance")


def _scaled(long: DataFrame, bounds: DataFrame) -> DataFrame:
    j = long.join(F.broadcast(bounds), "feature", "left")
    span = F.col("p98") - F.col("p2")
    scaled = (F.when(F.col("value").isNull(), F.lit(None).cast("double"))
              .when(span == 0, F.lit(0.5))
              .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("value") - F.col("p2")) / span))))
    return j.select("contract_id", "feature", "value", "shap", scaled.alias("scaled"))


def main_drivers(sv: DataFrame, labels: DataFrame, n: int = 3, features=MODEL_FEATURES) -> DataFrame:
    """The ``n`` features that raise each contract's prediction most, with their value and label.

    ``sv`` has contract_id, shap, prediction and the features themselves. SHAP values count to nine
    decimals, so that noise neither makes a driver nor breaks a tie; equal ones are ordered by name.
    """
    rounded = lambda i: F.round(F.col("shap")[i], 9)
    values = F.array(*(F.struct((-rounded(i)).alias("order"), F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"),
                                F.col("shap")[i].alias("shap")) for i, f in enumerate(features)))
    best = F.slice(F.sort_array(F.filter(values, lambda d: d["order"] < 0)), 1, n)
    found = sv.select("contract_id", "prediction", F.posexplode(best).alias("place", "driver"))
    return found.select("contract_id", (F.col("place") + 1).alias("position"), "driver.feature", "driver.value", "driver.shap", "prediction").join(
        F.broadcast(labels.select("feature", "label", "note")), "feature").select(
        "contract_id", "position", "feature", "label", "note", "value", "shap", "prediction")


def robust_scale(long: DataFrame) -> DataFrame:
    """Value scaled between the feature's 2nd and 98th percentiles (exact, linear) and clipped to [0, 1].

    ``percentile`` aggregates a count per distinct value, so its state is bounded by the
    number of distinct feature values, not by the number of rows; the bounds table has one
    row per feature and is broadcast back.
    """
    b = (long.filter(F.col("value").isNotNull()).groupBy("feature")
         .agg(F.percentile("value", F.array(F.lit(0.02), F.lit(0.98))).alias("p")))
    return _scaled(long, b.select("feature", F.col("p")[0].alias("p2"), F.col("p")[1].alias("p98")))


def robust_scale_approx(long: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The same scaling with approximate percentiles (rank error at most n / accuracy)."""
    b = (long.filter(F.col("value").isNotNull()).groupBy("feature")
         .agg(F.percentile_approx("value", [0.02, 0.98], accuracy).alias("p")))
    return _scaled(long, b.select("feature", F.col("p")[0].alias("p2"), F.col("p")[1].alias("p98")))


def shap_dependence(long: DataFrame, top: DataFrame) -> DataFrame:
    """(value, SHAP) pairs of the selected top features, with each feature's position."""
    return long.join(F.broadcast(top.select("feature", "position")), "feature").select(
        "contract_id", "feature", "position", "value", "shap")


def shap_range(sv: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Smallest, largest and spread of each feature's SHAP values, in one aggregate."""
    aggs = []
    for i in range(len(features)):
        aggs += [F.min(F.col("shap")[i]).alias(f"lo{i}"), F.max(F.col("shap")[i]).alias(f"hi{i}")]
    one = sv.agg(*aggs)
    pairs = ", ".join(f"'{f}', lo{i}, hi{i}" for i, f in enumerate(features))
    return one.selectExpr(f"stack({len(features)}, {pairs}) as (feature, shap_min, shap_max)").select(
        "feature", "shap_min", "shap_max", (F.col("shap_max") - F.col("shap_min")).alias("shap_range"))


def shap_pair(sv: DataFrame, top2: list[str], features=MODEL_FEATURES) -> DataFrame:
    """Per contract: the first feature's value and SHAP value against the second feature's value."""
    i1 = list(features).index(top2[0])
    i2 = list(features).index(top2[1]) if len(top2) > 1 else i1
    return sv.select("contract_id", F.lit(top2[0]).alias("first_feature"), F.col("x")[i1].alias("first_value"),
                     F.col("shap")[i1].alias("first_shap"), F.lit(top2[-1]).alias("second_feature"),
                     F.col("x")[i2].alias("second_value"))


def exact_quantiles(values: DataFrame, keys: list[str], value: str, shares: list[float], bins: int = 1000) -> DataFrame:
    """keys, n and ``q``, the quantiles of ``value`` per group, linear between closest ranks.

    Each wanted rank is narrowed down: count the values of its range in ``bins`` equal steps, keep the step
    that holds the rank, and go on until one value is left. No task ever holds the values of a group.
    """
    values = cut_lineage(values.select(*keys, value).where(F.col(value).isNotNull()), "values")
    spread = values.groupBy(*keys).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
    place = lambda share: F.lit(share) * (F.col("n") - 1)
    ranks = F.array_distinct(F.flatten(F.array(*(F.array(F.floor(place(s)), F.ceil(place(s))) for s in shares))))
    groups = cut_lineage(spread, "groups")
    wanted = cut_lineage(groups.select(*keys, F.explode(ranks).alias("rank"), "low", "high", F.lit(0).cast("long").alias("below")), "ranks")
    found = []
    while True:
        found.append(wanted.where("low = high").select(*keys, "rank", "low"))
        wanted = wanted.where("low < high")
        if wanted.isEmpty():
            break
        same = [F.col(f"v.{k}").eqNullSafe(F.col(f"w.{k}")) for k in keys]
        inside = values.alias("v").join(F.broadcast(wanted).alias("w"), reduce(and_, same) & F.col(f"v.{value}").between(F.col("w.low"), F.col("w.high")))
        step = F.least(F.floor((F.col(f"v.{value}") - F.col("w.low")) / (F.col("w.high") - F.col("w.low")) * bins), F.lit(bins - 1))
        counted = (inside.select("w.*", step.alias("step"), F.col(f"v.{value}").alias("x")).groupBy(*keys, "rank", "below", "step")
                   .agg(F.count("*").alias("in_step"), F.min("x").alias("low"), F.max("x").alias("high")))
        upto = F.sum("in_step").over(Window.partitionBy(*keys, "rank").orderBy("step"))
        wanted = cut_lineage(counted.withColumn("upto", F.col("below") + upto).where("rank < upto and rank >= upto - in_step")
                             .select(*keys, "rank", "low", "high", (F.col("upto") - F.col("in_step")).alias("below")), "ranks")
    by_rank = (reduce(DataFrame.union, found).groupBy(*keys)
               .agg(F.map_from_entries(F.collect_list(F.struct("rank", "low"))).alias("at")))
    both = groups.alias("v").join(by_rank.alias("w"), reduce(and_, [F.col(f"v.{k}").eqNullSafe(F.col(f"w.{k}")) for k in keys]))

    def quantile(share: float) -> Column:
        low, high = F.col("at")[F.floor(place(share))], F.col("at")[F.ceil(place(share))]
        return low + (high - low) * (place(share) - F.floor(place(share)))

    return both.select(*(f"v.{k}" for k in keys), "n", F.array(*map(quantile, shares)).alias("q"))


def shap_box_stats(sv_with_categories: DataFrame, features=MODEL_FEATURES,
                   categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Per category of each categorical feature: quartiles and 1.5 IQR whiskers of its SHAP values."""
    idx = {f: i for i, f in enumerate(features)}
    stacked = ", ".join(f"'{c}', `{c}`, shap[{idx[c]}]" for c in categorical)
    long = cut_lineage(sv_with_categories.selectExpr(f"stack({len(categorical)}, {stacked}) as (feature, category, s)"), "category-shap")
    q = exact_quantiles(long, ["feature", "category"], "s", [0.25, 0.5, 0.75]).select(
        "feature", "category", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    return long.join(F.broadcast(q), ["feature", "category"]).groupBy("feature", "category", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("s") >= F.col("q1") - reach, F.col("s"))).alias("whisker_low"),
        F.max(F.when(F.col("s") <= F.col("q3") + reach, F.col("s"))).alias("whisker_high"))


def shap_trend(dep: DataFrame, min_window: int = 10, divisor: int = 30, partitions: int | None = None) -> DataFrame:
    """Centred rolling means of value and SHAP along each feature's sorted values.

    Per feature, rows are ordered by (value, contract_id) into positions 0..n-1 and the window
    width is ``max(n // 30, 10)``. The means come from prefix sums: the rows are range
    partitioned on the sort key (so no feature lands whole in one task), each partition sums
    locally, the per-partition totals (a few numbers per partition) give every partition its
    offset, and each mean is a difference of two prefix sums looked up by position.
    """
    spark = dep.sparkSession
    parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = (dep.select("feature", "contract_id", "value", "shap")
              .repartitionByRange(parts, "feature", "value", "contract_id")
              .withColumn("_pid", F.spark_partition_id()))
    ranged = cut_lineage(ranged, "trend-ranged")
    local_w = Window.partitionBy("_pid", "feature").orderBy("value", "contract_id")
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (ranged.withColumn("_lpos", F.row_number().over(local_w) - 1)
             .withColumn("_lv", F.sum("value").over(upto))
             .withColumn("_ls", F.sum("shap").over(upto)))
    totals = ranged.groupBy("feature", "_pid").agg(F.count(F.lit(1)).alias("_c"), F.sum("value").alias("_sv"),
                                                   F.sum("shap").alias("_ss"))
    before = Window.partitionBy("feature").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("feature", "_pid",
                            F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_oc"),
                            F.coalesce(F.sum("_sv").over(before), F.lit(0.0)).alias("_ov"),
                            F.coalesce(F.sum("_ss").over(before), F.lit(0.0)).alias("_os"),
                            F.sum("_c").over(Window.partitionBy("feature")).alias("n"))
    pref = (local.join(F.broadcast(offsets), ["feature", "_pid"])
            .select("feature", "contract_id", (F.col("_oc") + F.col("_lpos")).alias("pos"),
                    (F.col("_ov") + F.col("_lv")).alias("cv"), (F.col("_os") + F.col("_ls")).alias("cs"), "n"))
    pref = cut_lineage(pref, "trend-prefix")
    w = F.greatest(F.floor(F.col("n") / divisor), F.lit(min_window)).cast("long")
    rows = pref.select("feature", "contract_id", "pos", "n", w.alias("w"),
                       (F.col("pos") - F.floor(w / 2)).cast("long").alias("lo"),
                       (F.col("pos") + F.floor((w - 1) / 2)).cast("long").alias("hi"))
    hi = pref.select("feature", F.col("pos").alias("hi"), F.col("cv").alias("cv_hi"), F.col("cs").alias("cs_hi"))
    lo = pref.select("feature", (F.col("pos") + 1).alias("lo"), F.col("cv").alias("cv_lo"), F.col("cs").alias("cs_lo"))
    j = rows.join(hi, ["feature", "hi"], "left").join(lo, ["feature", "lo"], "left")
    inside = (F.col("lo") >= 0) & (F.col("hi") <= F.col("n") - 1)
    mean_v = (F.col("cv_hi") - F.coalesce(F.col("cv_lo"), F.lit(0.0))) / F.col("w")
    mean_s = (F.col("cs_hi") - F.coalesce(F.col("cs_lo"), F.lit(0.0))) / F.col("w")
    return j.select("feature", "contract_id", F.col("pos").cast("long").alias("pos"),
                    F.when(inside, mean_v).alias("trend_value"), F.when(inside, mean_s).alias("trend_shap"))
