"""Motor-contract extract: validation, quality report, change-feed merge and version history."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip_ws

# Spellings the category columns are normalised to.
CATEGORIES = {
    "canal": ("Agent", "Courtier", "Direct"),
    "formule": ("Tiers", "Intermédiaire", "Tous Risques"),
    "usage": ("Loisir", "Trajet"),
}

# Contract columns in their stored order (the change feed carries the same ones).
CONTRACT_COLUMNS = ("age_conducteur", "anciennete", "majoration", "canal", "zone_geo", "formule",
                    "puissance", "usage", "freq_sinistre", "nb_sinistres_3ans", "nb_conducteurs",
                    "prime_an", "ct", "resilie")

# Inclusive valid ranges of the numeric columns.
RANGES = {
    "age_conducteur": (18, 99),
    "anciennete": (0, 30),
    "majoration": (-10, 35),
    "zone_geo": (1, 6),
    "puissance": (3, 25),
    "freq_sinistre": (0.0, 1.5),
    "nb_sinistres_3ans": (0, None),
    "nb_conducteurs": (1, 3),
    "ct": (0.85, 1.60),
}

# Columns that may be null in a valid contract.
NULLABLE = ("prime_an", "ct", "resilie")

UPDATE_OPS = ("I", "U", "D")


def _spelling_keys(value: str) -> list[str]:
    """Lower-cased spellings that are canonically equivalent to ``value`` (composed, decomposed)."""
    forms = {unicodedata.normalize(f, value).lower() for f in ("NFC", "NFD")}
    return sorted(forms)


def normalised_category(column: str, c: Column | None = None) -> Column:
    """The allowed spelling the stored value normalises to, or null when it matches none.

    Matching is on the trimmed, lower-cased text, against both the composed and decomposed
    Unicode forms of each allowed spelling, so it runs inside the JVM with no Python stage.
    """
    src = F.lower(strip_ws(F.col(column) if c is None else c))
    expr = None
    for allowed in CATEGORIES[column]:
        keys = [F.lit(k) for k in _spelling_keys(allowed)]
        expr = (F.when(src.isin(*keys), F.lit(allowed)) if expr is None
                else expr.when(src.isin(*keys), F.lit(allowed)))
    return expr


def _in_range(column: str) -> Column:
    lo, hi = RANGES[column]
    c = F.col(column)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def _failure(column: str) -> Column:
    """True when the column makes the (already normalised) row invalid."""
    c = F.col(column)
    if column in CATEGORIES:
        return c.isNull()
    if column == "prime_an":
        return c.isNotNull() & (c <= 0)
    if column == "resilie":
        return F.lit(False)
    if column in NULLABLE:
        return c.isNotNull() & ~_in_range(column)
    return c.isNull() | ~_in_range(column)


def validation_reason() -> Column:
    """The first failing column in column order, or null for a valid row."""
    expr = None
    for column in CONTRACT_COLUMNS:
        cond = _failure(column)
        expr = F.when(cond, F.lit(column)) if expr is None else expr.when(cond, F.lit(column))
    return expr


def normalise_categories(df: DataFrame) -> DataFrame:
    return df.withColumns({c: normalised_category(c) for c in CATEGORIES})


def validate_contracts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise categories and split rows into (valid, quarantined with ``reason``)."""
    tagged = normalise_categories(df).withColumn("_reason", validation_reason())
    valid = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    # quarantine keeps the stored spellings, so the raw values that failed stay visible
    bad = (df.withColumns({f"_n_{c}": normalised_category(c) for c in CATEGORIES})
           .withColumn("reason", _reason_on_raw()))
    bad = bad.filter(F.col("reason").isNotNull()).drop(*[f"_n_{c}" for c in CATEGORIES])
    return valid, bad


def _reason_on_raw() -> Column:
    expr = None
    for column in CONTRACT_COLUMNS:
        if column in CATEGORIES:
            cond = F.col(f"_n_{column}").isNull()
        else:
            cond = _failure(column)
        expr = F.when(cond, F.lit(column)) if expr is None else expr.when(cond, F.lit(column))
    return expr


def load_contracts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicated, normalised, valid contracts and the quarantined rows with their reason."""
    return validate_contracts(raw.dropDuplicates())


def contract_quality_report(raw: DataFrame) -> DataFrame:
    """Per contract column: nulls, out-of-range values and spellings, over every raw row."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for column in CONTRACT_COLUMNS:
        c = F.col(column)
        aggs.append(F.coalesce(F.sum(c.isNull().cast("long")), F.lit(0).cast("long")).alias(f"{column}__null"))
        if column in CATEGORIES:
            norm = normalised_category(column)
            out_of_range = F.lit(0).cast("long")
            respelled = F.sum((c.isNotNull() & norm.isNotNull() & (c != norm)).cast("long"))
            unknown = F.sum((c.isNotNull() & norm.isNull()).cast("long"))
        elif column == "resilie":
            out_of_range, respelled, unknown = (F.lit(0).cast("long"),) * 3
        elif column == "prime_an":
            out_of_range = F.sum((c.isNotNull() & (c <= 0)).cast("long"))
            respelled, unknown = F.lit(0).cast("long"), F.lit(0).cast("long")
        else:
            out_of_range = F.sum((c.isNotNull() & ~_in_range(column)).cast("long"))
            respelled, unknown = F.lit(0).cast("long"), F.lit(0).cast("long")
        aggs += [out_of_range.alias(f"{column}__range"), respelled.alias(f"{column}__respelled"),
                 unknown.alias(f"{column}__unknown")]
    wide = raw.agg(*aggs)
    stacked = ", ".join(
        f"'{c}', `{c}__null`, `{c}__range`, `{c}__respelled`, `{c}__unknown`" for c in CONTRACT_COLUMNS)
    return wide.selectExpr(
        "n_rows", f"stack({len(CONTRACT_COLUMNS)}, {stacked}) as (column_name, n_null, n_out_of_range, n_respelled, n_unknown)"
    ).select("column_name", F.col("n_rows").cast("long").alias("n_rows"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
               for c in ("n_null", "n_out_of_range", "n_respelled", "n_unknown")])


# --------------------------------------------------------------------------- change feed

def clean_updates(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(updates with a known op, updates quarantined for an unknown op); repeats counted once."""
    once = updates.dropDuplicates(["update_id"]).withColumn("op", F.upper(strip_ws("op")))
    known = once.filter(F.col("op").isin(*UPDATE_OPS))
    unknown = once.filter(~F.col("op").isin(*UPDATE_OPS) | F.col("op").isNull()).withColumn("reason", F.lit("unknown_op"))
    return known, unknown


def _events(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Extract rows and feed rows as one event stream with a total order per contract."""
    cols = list(CONTRACT_COLUMNS)
    b = base.select("contract_id", F.lit("B").alias("op"), F.col("extracted_at").alias("at"),
                    F.lit(0).alias("o0"), F.unix_micros("extracted_at").alias("o1"), F.lit(None).cast("long").alias("o2"),
                    *cols)
    u = updates.select("contract_id", "op", F.col("changed_at").alias("at"),
                       F.lit(1).alias("o0"), F.unix_micros("changed_at").alias("o1"), F.col("update_id").alias("o2"),
                       *[F.col(c).cast(base.schema[c].dataType).alias(c) for c in cols])
    return b.unionByName(u).withColumn("order", F.struct("o0", "o1", "o2")).drop("o0", "o1", "o2")


def apply_contract_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Current portfolio after applying inserts, partial updates and deletes in change order.

    One grouped aggregate, with no per-contract sort: the final state of a contract is
    decided by its last insert-or-delete (the extract row counts as the first insert), and
    each column takes the value of the latest event that set it (an insert sets every
    column, an update only its non-null ones). Every term is a ``max_by``, which Spark
    combines map-side, so a contract updated very often is reduced before the shuffle.
    Arrival order plays no part, so late arrivals are handled by simply rerunning.
    """
    ev = _events(base.dropDuplicates(), updates)
    image = F.col("op").isin("B", "I")
    reset_order = F.when(F.col("op").isin("B", "I", "D"), F.col("order"))
    aggs = [F.max_by("op", reset_order).alias("_last_reset"),
            F.max(F.when(F.col("op") != "B", F.col("at"))).alias("_last_change"),
            F.max(F.when(F.col("op") == "B", F.col("at"))).alias("_extracted_at")]
    for c in CONTRACT_COLUMNS:
        sets = image | ((F.col("op") == "U") & F.col(c).isNotNull())
        aggs.append(F.max_by(c, F.when(sets, F.col("order"))).alias(c))
    state = ev.groupBy("contract_id").agg(*aggs)
    return (state.filter(F.col("_last_reset").isin("B", "I"))
            .select("contract_id", *CONTRACT_COLUMNS,
                    F.coalesce("_last_change", "_extracted_at").alias("last_changed_at")))


def contract_history(base: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per contract version with its validity interval.

    The extract row is version 0; every applied insert or update opens the next version with
    the full resulting row; an applied delete closes the open version. Updates to a contract
    that does not exist at that point, and deletes of one, change nothing and make no row.
    """
    ev = _events(base.dropDuplicates(), updates)
    by_contract = Window.partitionBy("contract_id").orderBy("order")
    upto = by_contract.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_contract.rowsBetween(Window.unboundedPreceding, -1)
    reset_kind = F.when(F.col("op").isin("B", "I", "D"), F.col("op"))
    ev = ev.withColumn("_prev_reset", F.last(reset_kind, ignorenulls=True).over(before))
    exists_before = F.col("_prev_reset").isin("B", "I")
    applied = (F.col("op").isin("B", "I")
               | ((F.col("op") == "U") & F.coalesce(exists_before, F.lit(False)))
               | ((F.col("op") == "D") & F.coalesce(exists_before, F.lit(False))))
    ev = ev.filter(applied)
    seg = F.sum(F.col("op").isin("B", "I").cast("int")).over(upto)
    ev = ev.withColumn("_seg", seg)
    in_seg = Window.partitionBy("contract_id", "_seg").orderBy("order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = {}
    for c in CONTRACT_COLUMNS:
        setter = F.when(F.col("op").isin("B", "I") | F.col(c).isNotNull(), F.struct(F.col(c).alias("v")))
        values[c] = F.last(setter, ignorenulls=True).over(in_seg)["v"]
    ev = ev.withColumns(values)
    ev = ev.withColumn("valid_to", F.lead("at").over(by_contract))
    versions = ev.filter(F.col("op") != "D")
    vnum = Window.partitionBy("contract_id").orderBy("order")
    return versions.select(
        "contract_id", (F.row_number().over(vnum) - 1).cast("int").alias("version"),
        F.col("at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        *CONTRACT_COLUMNS)


# --------------------------------------------------------------------------- current portfolio

def current_contracts(base: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(valid current contracts, invalid current contracts, updates with an unknown op).

    The merged portfolio is validated with the extract's rules; ``last_changed_at`` stands
    for ``extracted_at``.
    """
    known, unknown_ops = clean_updates(updates)
    merged = apply_contract_updates(base, known).withColumn("extracted_at", F.col("last_changed_at"))
    valid, bad = validate_contracts(merged)
    return valid, bad, unknown_ops
