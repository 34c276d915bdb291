"""Modelling table: derived features, feature selection, category codes, encoding and splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The model's features, in the order the modelling table and vectors use.
NUMERIC_FEATURES = ("age_conducteur", "anciennete", "majoration", "zone_geo", "puissance",
                    "freq_sinistre", "nb_sinistres_3ans", "nb_conducteurs")
CATEGORICAL_FEATURES = ("canal", "formule", "usage")
DERIVED_FEATURES = ("age_x_anciennete", "maj_x_anciennete", "is_80plus")
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES + DERIVED_FEATURES
TARGET = "ct"

# Columns that carry the answer (premiums) and must never be used as features.
LEAKAGE_COLUMNS = ("prime_an", "prime_ptf", "prime_portefeuille")

RAW_FEATURES = ("age_conducteur", "anciennete", "majoration", "zone_geo", "puissance", "freq_sinistre",
                "nb_sinistres_3ans", "nb_conducteurs", "canal", "formule", "usage")

SEED = 42


def derive_features(contracts: DataFrame, senior_age: int = 80) -> DataFrame:
    """The raw features, the target as stored, and the three interaction features."""
    return contracts.select(
        "contract_id", *RAW_FEATURES,
        (F.col("age_conducteur") * F.col("anciennete")).cast("int").alias("age_x_anciennete"),
        (F.col("majoration") * F.col("anciennete")).cast("int").alias("maj_x_anciennete"),
        (F.col("age_conducteur") >= senior_age).cast("int").alias("is_80plus"),
        TARGET)


def select_features(derived: DataFrame, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """Labelled rows with exactly ``features`` and the target; premium columns are refused."""
    leaks = [f for f in features if f in LEAKAGE_COLUMNS or f.startswith("prime")]
    if leaks:
        raise ValueError(f"premium columns leak the target and cannot be features: {leaks}")
    return derived.filter(F.col(TARGET).isNotNull()).select("contract_id", *features, TARGET)


def _long_categories(rows: DataFrame, features: tuple[str, ...]) -> DataFrame:
    stacked = ", ".join(f"'{f}', `{f}`" for f in features)
    return rows.selectExpr(f"stack({len(features)}, {stacked}) as (feature, value)")


def category_codes(rows: DataFrame, features: tuple[str, ...] = CATEGORICAL_FEATURES) -> DataFrame:
    """0-based code of each (feature, value): the number of the feature's values sorting before it."""
    counts = (_long_categories(rows, features).filter(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n_rows")))
    w = Window.partitionBy("feature").orderBy("value")
    return counts.select("feature", "value", (F.dense_rank().over(w) - 1).cast("int").alias("code"),
                         F.col("n_rows").cast("long").alias("n_rows"))


def with_feature_vector(rows: DataFrame, codes: DataFrame, name: str, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """``rows`` with the features as one array of doubles, categories as their codes.

    A value without a code gets the number of its feature's known values, a null stays null. Each code
    table is joined, so a feature may have any number of values.
    """
    known = {r["feature"]: r["n"] for r in codes.groupBy("feature").agg(F.count("*").alias("n")).collect()}
    coded, vector = rows, []
    for i, f in enumerate(features):
        if f in CATEGORICAL_FEATURES:
            own = codes.where(F.col("feature") == f).select(F.col("value").alias(f"_value{i}"), F.col("code").alias(f"_code{i}"))
            coded = coded.join(own, F.col(f) == F.col(f"_value{i}"), "left")
            vector.append(F.when(F.col(f).isNotNull(), F.coalesce(f"_code{i}", F.lit(known.get(f, 0)))).cast("double"))
        else:
            vector.append(F.col(f).cast("double"))
    return coded.select(*rows.columns, F.array(*vector).alias(name))


def encode_features(rows: DataFrame, codes: DataFrame, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """contract_id, the features as one array of doubles (categories as codes), and the label."""
    return with_feature_vector(rows, codes, "features", features).select(
        "contract_id", "features", F.col(TARGET).cast("double").alias("label"))


def split_fraction(key: str | Column, seed: int = SEED) -> Column:
    """A uniform number in [0, 1) that depends only on the seed and the key."""
    k = F.col(key) if isinstance(key, str) else key
    return (F.pmod(F.xxhash64(F.lit(seed), k), F.lit(1 << 53)).cast("double") / float(1 << 53))


def train_test_split(rows: DataFrame, test_fraction: float = 0.25, seed: int = SEED) -> DataFrame:
    """contract_id and 'train' or 'test', decided row by row from a seeded hash (no shuffle)."""
    return rows.select("contract_id", F.when(split_fraction("contract_id", seed) < test_fraction, F.lit("test"))
                       .otherwise(F.lit("train")).alias("split"))


def with_split(rows: DataFrame, test_fraction: float = 0.25, seed: int = SEED) -> DataFrame:
    return rows.withColumn("split", F.when(split_fraction("contract_id", seed) < test_fraction, F.lit("test"))
                           .otherwise(F.lit("train")))


def profile_table(contracts: DataFrame, test_fraction: float = 0.25, seed: int = SEED) -> DataFrame:
    """One row: contracts, labelled contracts, mean ratio and the split sizes."""
    labelled = F.col(TARGET).isNotNull()
    is_test = split_fraction("contract_id", seed) < test_fraction
    return contracts.agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.sum(labelled.cast("long")).alias("n_labelled"),
        F.avg(TARGET).alias("mean_ct"),
        F.sum((labelled & ~is_test).cast("long")).alias("n_train"),
        F.sum((labelled & is_test).cast("long")).alias("n_test"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_contracts", "n_labelled")],
             "mean_ct", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_train", "n_test")])


def sample_rows(rows: DataFrame, size: int = 3000, seed: int = SEED) -> DataFrame:
    """Exactly min(size, n) contracts, chosen by a seeded hash of the key (a top-k, not a shuffle)."""
    key = F.xxhash64(F.lit(seed + 1), F.col("contract_id"))
    return rows.select("contract_id").orderBy(key, F.col("contract_id")).limit(size)
