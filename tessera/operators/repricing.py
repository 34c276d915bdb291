"""Repricing of senior age bands: revenue lost by capping the premium ratio, and its business case.

Money stays in decimals end to end: ``prime_an`` is decimal(12,2), the ratio is taken as a
4-place decimal, and every premium product and sum is exact. Ratios and percentages shown
to the reader are doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.chat import utc_day

# Senior age bands (inclusive) on the driver age.
DEFAULT_BANDS = (("81-85", 81, 85), ("86-90", 86, 90), ("91-95", 91, 95))
DEFAULT_TARGET = Decimal("1.25")
# Yearly targets of a phased cap: 1.28 in year one, then 1.25.
DEFAULT_SCHEDULE = ((1, Decimal("1.28")), (2, Decimal("1.25")))
DEFAULT_REMAINING_YEARS = 3
TOTAL = "TOTAL"

RATIO_4 = "decimal(6,4)"


def _target(target) -> Decimal:
    return target if isinstance(target, Decimal) else Decimal(str(target))


def _target_lit(target) -> Column:
    t = _target(target)
    return F.lit(t).cast("decimal(10,4)")


def band_expr(age: str = "age_conducteur", bands=DEFAULT_BANDS) -> Column:
    expr = None
    for label, lo, hi in bands:
        cond = F.col(age).between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def priced(contracts: DataFrame) -> DataFrame:
    """Contracts with both premium and ratio known, the ratio as a 4-place decimal."""
    return (contracts.filter(F.col("prime_an").isNotNull() & F.col("ct").isNotNull())
            .withColumn("ct4", F.col("ct").cast(RATIO_4)))


def assign_bands(contracts: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """contract_id, its band (null outside every band), premium and ratio as stored."""
    return priced(contracts).select("contract_id", band_expr(bands=bands).alias("band"), "prime_an", "ct")


def _band_totals(contracts: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Per band and for the whole portfolio in one pass (``rollup``): counts and exact sums."""
    rows = priced(contracts).withColumn("band", band_expr(bands=bands))
    rolled = rows.rollup("band").agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.sum("prime_an").alias("sum_prime_an"),
        F.sum(F.col("prime_an") * F.col("ct4")).alias("sum_prime_ptf"),
        F.grouping("band").alias("_is_total"))
    everyone = Window.partitionBy()
    return rolled.withColumn(
        "total_prime_ptf", F.max(F.when(F.col("_is_total") == 1, F.col("sum_prime_ptf"))).over(everyone))


def _summary_cols(df: DataFrame) -> list[Column]:
    return [F.col("band"), F.col("n_contracts").cast("long").alias("n_contracts"),
            F.col("sum_prime_an").cast("decimal(18,2)").alias("sum_prime_an"),
            F.col("sum_prime_ptf").cast("decimal(22,6)").alias("sum_prime_ptf"),
            (F.col("sum_prime_ptf").cast("double") / F.col("sum_prime_an").cast("double")).alias("ct_band")]


def band_summary(contracts: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Per band with contracts: count, summed premiums and the premium-weighted ratio."""
    t = _band_totals(contracts, bands)
    return t.filter((F.col("_is_total") == 0) & F.col("band").isNotNull()).select(*_summary_cols(t))


def _cap(t: DataFrame, target) -> DataFrame:
    """Band rows above the target with the capped premium, the loss and its portfolio share."""
    tl = _target_lit(target)
    bands = t.filter((F.col("_is_total") == 0) & F.col("band").isNotNull())
    target_ptf = (F.col("sum_prime_an") * tl).cast("decimal(22,6)")
    capped = bands.filter(F.col("sum_prime_ptf") > F.col("sum_prime_an") * tl)
    loss = (F.col("sum_prime_ptf").cast("decimal(22,6)") - target_ptf).cast("decimal(22,6)")
    return capped.select(*_summary_cols(capped), F.lit(float(_target(target))).alias("ct_target"),
                         target_ptf.alias("sum_prime_ptf_target"), loss.alias("loss"),
                         (loss.cast("double") / F.col("total_prime_ptf").cast("double") * 100.0).alias("loss_pct"))


def cap_loss(contracts: DataFrame, target=DEFAULT_TARGET, bands=DEFAULT_BANDS) -> DataFrame:
    """Bands whose weighted ratio is strictly above the target: capped premium and revenue lost."""
    return _cap(_band_totals(contracts, bands), target).drop("loss_pct")


def loss_share(contracts: DataFrame, target=DEFAULT_TARGET, bands=DEFAULT_BANDS) -> DataFrame:
    """Each capped band's loss as a percentage of the whole portfolio's premium (every age)."""
    return _cap(_band_totals(contracts, bands), target).select("band", "loss", "loss_pct")


def _with_total(capped: DataFrame, target) -> DataFrame:
    total = capped.agg(
        F.coalesce(F.sum("n_contracts"), F.lit(0)).cast("long").alias("n_contracts"),
        F.coalesce(F.sum("sum_prime_an"), F.lit(0)).cast("decimal(18,2)").alias("sum_prime_an"),
        F.coalesce(F.sum("sum_prime_ptf"), F.lit(0)).cast("decimal(22,6)").alias("sum_prime_ptf"),
        F.coalesce(F.sum("sum_prime_ptf_target"), F.lit(0)).cast("decimal(22,6)").alias("sum_prime_ptf_target"),
        F.coalesce(F.sum("loss"), F.lit(0)).cast("decimal(22,6)").alias("loss"),
        F.sum("loss_pct").alias("loss_pct"))
    total = total.select(
        F.lit(TOTAL).alias("band"), "n_contracts", "sum_prime_an", "sum_prime_ptf",
        F.when(F.col("sum_prime_an") != 0, F.col("sum_prime_ptf").cast("double") / F.col("sum_prime_an").cast("double"))
        .alias("ct_band"),
        F.lit(float(_target(target))).alias("ct_target"), "sum_prime_ptf_target", "loss",
        F.coalesce(F.col("loss_pct"), F.lit(0.0)).alias("loss_pct"))
    return capped.unionByName(total)


def with_total(contracts: DataFrame, target=DEFAULT_TARGET, bands=DEFAULT_BANDS) -> DataFrame:
    """The capping table plus a TOTAL row, present even when no band is retained."""
    return _with_total(_cap(_band_totals(contracts, bands), target), target)


def phased_caps(contracts: DataFrame, schedule=DEFAULT_SCHEDULE, bands=DEFAULT_BANDS) -> DataFrame:
    """The capping table with its total for each (year, target) of a schedule.

    The band totals are computed once and every year's table derives from that one aggregate.
    """
    t = _band_totals(contracts, bands)
    parts = [_with_total(_cap(t, target), target).select(F.lit(int(year)).alias("year"), "*")
             for year, target in schedule]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cap_loss_by_contract(contracts: DataFrame, target=DEFAULT_TARGET, bands=DEFAULT_BANDS) -> DataFrame:
    """Contract-level reading of the cap: only contracts above the target lose premium."""
    tl = _target_lit(target)
    rows = priced(contracts).withColumn("band", band_expr(bands=bands)).filter(F.col("band").isNotNull())
    over = rows.filter(F.col("ct4") > tl)
    return over.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_capped"),
        F.sum("prime_an").cast("decimal(18,2)").alias("sum_prime_an"),
        F.sum(F.col("prime_an") * (F.col("ct4") - tl)).cast("decimal(22,6)").alias("loss"))


def churn_vs_rest(contracts: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Churn rate of each band against every other contract with a known churn flag."""
    rows = (priced(contracts).filter(F.col("resilie").isNotNull())
            .withColumn("band", band_expr(bands=bands)))
    rolled = rows.rollup("band").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("resilie").cast("long")).alias("k"),
                                     F.grouping("band").alias("_is_total"))
    everyone = Window.partitionBy()
    rolled = (rolled.withColumn("_n_all", F.max(F.when(F.col("_is_total") == 1, F.col("n"))).over(everyone))
              .withColumn("_k_all", F.max(F.when(F.col("_is_total") == 1, F.col("k"))).over(everyone)))
    b = rolled.filter((F.col("_is_total") == 0) & F.col("band").isNotNull())
    n_rest = F.col("_n_all") - F.col("n")
    k_rest = F.col("_k_all") - F.col("k")
    return b.select("band", F.col("n").cast("long").alias("n_band"), (F.col("k") / F.col("n")).alias("churn_band"),
                    n_rest.cast("long").alias("n_rest"),
                    F.when(n_rest > 0, k_rest / n_rest).alias("churn_rest"))


SEGMENT_COLUMNS = ("age_band", "canal", "formule", "usage", "zone_geo")


def segments_above_target(contracts: DataFrame, target=DEFAULT_TARGET) -> DataFrame:
    """Every customer segment whose premium-weighted ratio is above the target, and what capping it costs.

    A segment fixes any of five-year age band, channel, cover, use and area, and takes in all values of the
    others, which are null in its row. All of them come from one aggregate, which adds up map-side.
    """
    first_age = (F.floor((F.col("age_conducteur") - 1) / 5) * 5 + 1).cast("int")
    rows = priced(contracts).withColumn("age_band", F.concat_ws("-", first_age.cast("string"), (first_age + 4).cast("string")))
    ptf = F.sum(F.col("prime_an") * F.col("ct4")).cast("decimal(22,6)")
    sums = rows.cube(*SEGMENT_COLUMNS).agg(F.count("*").alias("n_contracts"), F.sum("prime_an").cast("decimal(18,2)").alias("sum_prime_an"),
                                           ptf.alias("sum_prime_ptf"))
    whole = F.max("sum_prime_ptf").over(Window.partitionBy())  # the segment that fixes nothing
    loss = (F.col("sum_prime_ptf") - F.col("sum_prime_an") * _target_lit(target)).cast("decimal(22,6)")
    return (sums.select("*", loss.alias("loss"), whole.alias("whole")).where("loss > 0").select(
        *SEGMENT_COLUMNS, "n_contracts", "sum_prime_an", "sum_prime_ptf",
        (F.col("sum_prime_ptf").cast("double") / F.col("sum_prime_an").cast("double")).alias("ct_segment"), "loss",
        (F.col("loss").cast("double") / F.col("whole").cast("double") * 100).alias("loss_pct")))


def _month_from(time: str) -> Column:
    """The first start of a month (UTC) at or after a time."""
    day = utc_day(time)
    month = F.trunc(day, "month")
    return F.when(F.unix_micros(time) == F.unix_date(month) * 86_400_000_000, month).otherwise(F.add_months(month, 1))


def band_trend(versions: DataFrame, valid_versions: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Premium ratio and churn of each band at every start of a month, as the portfolio was then.

    ``versions`` is the whole version history and sets the months; ``valid_versions`` are those of its
    rows that count. A version adds its figures in the month it begins and takes them back in the month after
    its end, so sums over time give every month without a row per contract and month.
    """
    known = F.col("resilie").isNotNull().cast("long")
    figures = {"n": F.lit(1).cast("long"), "an": F.col("prime_an"), "ptf": F.col("prime_an") * F.col("ct4"),
               "known": known, "churned": F.coalesce(F.col("resilie").cast("long"), F.lit(0))}
    steps = F.explode(F.array(F.struct(_month_from("valid_from").alias("month"), F.lit(1).alias("sign")),
                              F.struct(_month_from("valid_to").alias("month"), F.lit(-1).alias("sign"))))
    changes = (priced(valid_versions).select(band_expr(bands=bands).alias("band"), steps.alias("step"), *(c.alias(n) for n, c in figures.items()))
               .where("step.month is not null").groupBy("step.month", "band")
               .agg(*(F.sum(F.when(F.col("step.sign") > 0, F.col(n)).otherwise(-F.col(n))).alias(n) for n in figures)))
    span = versions.agg(F.min("valid_from").alias("first"), F.max("valid_from").alias("last"))
    first, last = _month_from("first"), F.trunc(utc_day("last"), "month")
    months = span.where(first <= last).select(F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    labels = F.array(*(F.lit(label) for label, _, _ in bands), F.lit(None).cast("string"))
    grid = months.select("month", F.explode(labels).alias("band"))
    upto = Window.partitionBy("g.band").orderBy("g.month")
    then = (grid.alias("g").join(changes.alias("c"), (F.col("g.month") == F.col("c.month")) & F.col("g.band").eqNullSafe(F.col("c.band")), "left")
            .select("g.month", "g.band", *(F.coalesce(F.sum(f"c.{n}").over(upto), F.lit(0)).alias(n) for n in figures)))
    month = Window.partitionBy("month")
    rest = lambda n: F.sum(n).over(month) - F.col(n)
    share = lambda k, n: F.when(n > 0, k / n)
    rated = then.select("*", share(F.col("churned"), F.col("known")).alias("churn_band"), share(rest("churned"), rest("known")).alias("churn_rest"))
    return rated.where("band is not null and n > 0").select(
        "month", "band", F.col("n").alias("n_contracts"), F.col("an").cast("decimal(18,2)").alias("sum_prime_an"),
        F.col("ptf").cast("decimal(22,6)").alias("sum_prime_ptf"), (F.col("ptf").cast("double") / F.col("an").cast("double")).alias("ct_band"),
        "churn_band", "churn_rest")


def retention_roi(contracts: DataFrame, target=DEFAULT_TARGET, years: int = DEFAULT_REMAINING_YEARS,
                  bands=DEFAULT_BANDS) -> DataFrame:
    """Per capped band and in total: contracts retained, premium kept, and gain over loss."""
    capped = cap_loss(contracts, target, bands)
    churn = churn_vs_rest(contracts, bands)
    return _retention(capped, churn, years).select("band", "retained", "gain", "loss", "roi")


def _retention(capped: DataFrame, churn: DataFrame, years: int) -> DataFrame:
    j = capped.join(churn.select("band", "churn_band", "churn_rest"), "band", "left")
    retained = F.col("n_contracts") * F.greatest(F.coalesce(F.col("churn_band") - F.col("churn_rest"), F.lit(0.0)), F.lit(0.0))
    mean_premium = F.col("sum_prime_an").cast("double") / F.col("n_contracts")
    rows = j.select("band", "loss_pct" if "loss_pct" in capped.columns else F.lit(None).cast("double").alias("loss_pct"),
                    "churn_band", "churn_rest", retained.alias("retained"),
                    (retained * mean_premium * float(years)).alias("gain"),
                    F.col("loss").cast("double").alias("loss"), F.col("loss").alias("_loss_dec"))
    rows = rows.withColumn("roi", F.when(F.col("_loss_dec") != 0, F.col("gain") / F.col("loss")))
    total = rows.agg(F.coalesce(F.sum("retained"), F.lit(0.0)).alias("retained"),
                     F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain"),
                     F.coalesce(F.sum("_loss_dec"), F.lit(0)).alias("_loss_dec"),
                     F.coalesce(F.sum("loss_pct"), F.lit(0.0)).alias("loss_pct"))
    total = total.select(F.lit(TOTAL).alias("band"), "loss_pct", F.lit(None).cast("double").alias("churn_band"),
                         F.lit(None).cast("double").alias("churn_rest"), "retained", "gain",
                         F.col("_loss_dec").cast("double").alias("loss"), "_loss_dec",
                         F.when(F.col("_loss_dec") != 0, F.col("gain") / F.col("_loss_dec").cast("double")).alias("roi"))
    return rows.unionByName(total)


def retention_business_case(contracts: DataFrame, target=DEFAULT_TARGET, years: int = DEFAULT_REMAINING_YEARS,
                            bands=DEFAULT_BANDS) -> DataFrame:
    """Capping cost, churn gap, retention gain and return per band, with a TOTAL row."""
    t = _band_totals(contracts, bands)
    capped = _cap(t, target)
    churn = churn_vs_rest(contracts, bands)
    r = _retention(capped, churn, years)
    return r.select("band", F.col("_loss_dec").cast("decimal(22,6)").alias("loss"), "loss_pct", "churn_band",
                    "churn_rest", "retained", "gain", "roi")
