"""Named contract, feature and repricing queries over a folder of tables.

Tables: ``motor_contracts`` (the extract) and ``contract_updates`` (its change feed). Every
function takes ``(spark, tables_dir)``; the jobs that publish a table write it under the
session's checkpoint folder with an atomic commit and return the committed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import contracts as ct
from tessera.operators import features as ft
from tessera.operators import repricing as rp
from tessera.session import cut_lineage, work_path
from tessera.sources import store
from tessera.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "motor_contracts")


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contract_updates")


def valid_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.load_contracts(_raw(spark, tables_dir))[0]


def modelling_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.select_features(ft.derive_features(valid_contracts(spark, tables_dir)))


def load_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid contracts; the quarantined rows are committed beside them with their reason."""
    valid, bad = ct.load_contracts(_raw(spark, tables_dir))
    store.commit(bad, work_path(spark, "quarantine", "contracts"))
    return valid


def contract_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.contract_quality_report(_raw(spark, tables_dir))


def apply_contract_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current portfolio, committed as a table; updates with an unknown op are quarantined."""
    known, unknown = ct.clean_updates(_updates(spark, tables_dir))
    store.commit(unknown, work_path(spark, "quarantine", "contract_updates"))
    current = ct.apply_contract_updates(_raw(spark, tables_dir), known)
    return store.commit(current, work_path(spark, "tables", "current_contracts"))


def contract_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    known, _ = ct.clean_updates(_updates(spark, tables_dir))
    return ct.contract_history(_raw(spark, tables_dir), known)


def derive_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.derive_features(valid_contracts(spark, tables_dir))


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modelling_rows(spark, tables_dir)


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.category_codes(modelling_rows(spark, tables_dir))


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = modelling_rows(spark, tables_dir)
    return ft.encode_features(rows, ft.category_codes(rows))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.train_test_split(modelling_rows(spark, tables_dir))


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.profile_table(valid_contracts(spark, tables_dir))


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.sample_rows(modelling_rows(spark, tables_dir))


def assign_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.assign_bands(valid_contracts(spark, tables_dir))


def band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.band_summary(valid_contracts(spark, tables_dir))


def cap_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.cap_loss(valid_contracts(spark, tables_dir))


def cap_loss_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.cap_loss_by_contract(valid_contracts(spark, tables_dir))


def loss_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.loss_share(valid_contracts(spark, tables_dir))


def with_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.with_total(valid_contracts(spark, tables_dir))


def phased_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.phased_caps(valid_contracts(spark, tables_dir))


def churn_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.churn_vs_rest(valid_contracts(spark, tables_dir))


def band_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bands month by month, written as a table."""
    versions = cut_lineage(contract_history(spark, tables_dir), "contract-versions")
    return cut_lineage(rp.band_trend(versions, ct.validate_contracts(versions)[0]), "band-trend")


def retention_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.retention_roi(valid_contracts(spark, tables_dir))


def current_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged, validated current contracts; invalid ones and unknown ops are quarantined."""
    valid, bad, unknown = ct.current_contracts(_raw(spark, tables_dir), _updates(spark, tables_dir))
    store.commit(bad, work_path(spark, "quarantine", "current_contracts"))
    store.commit(unknown, work_path(spark, "quarantine", "contract_updates"))
    return valid


def repricing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capping table with its total on the current portfolio, committed as a report table."""
    report = rp.with_total(current_portfolio(spark, tables_dir))
    return store.commit(report, work_path(spark, "reports", "repricing"))


def segments_above_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of the current portfolio priced above the target, written as a table."""
    return cut_lineage(rp.segments_above_target(current_portfolio(spark, tables_dir)), "segments")


def retention_business_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    case = rp.retention_business_case(current_portfolio(spark, tables_dir))
    return store.commit(case, work_path(spark, "reports", "retention_business_case"))


# --------------------------------------------------------------------------- reference SQL

_WS = ("[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
       "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def _norm_sql(col: str) -> str:
    src = f"lower(regexp_replace(nfc_normalize({col}), '^{_WS}+|{_WS}+$', '', 'g'))"
    arms = " ".join(f"WHEN {src} = lower(nfc_normalize('{v}')) THEN '{v}'" for v in ct.CATEGORIES[col])
    return f"CASE {arms} END"


_VALID_WHERE = """
  age_conducteur BETWEEN 18 AND 99 AND anciennete BETWEEN 0 AND 30 AND majoration BETWEEN -10 AND 35
  AND canal IS NOT NULL AND zone_geo BETWEEN 1 AND 6 AND formule IS NOT NULL AND puissance BETWEEN 3 AND 25
  AND usage IS NOT NULL AND freq_sinistre BETWEEN 0 AND 1.5 AND nb_sinistres_3ans >= 0
  AND nb_conducteurs BETWEEN 1 AND 3 AND (prime_an IS NULL OR prime_an > 0)
  AND (ct IS NULL OR ct BETWEEN 0.85 AND 1.60)
"""


def _valid_sql(source: str) -> str:
    return f"""
SELECT * FROM (
  SELECT * REPLACE ({_norm_sql('canal')} AS canal, {_norm_sql('formule')} AS formule, {_norm_sql('usage')} AS usage)
  FROM {source}) WHERE {_VALID_WHERE}"""


VALID_CONTRACTS_SQL = _valid_sql("(SELECT DISTINCT * FROM motor_contracts)")

_VALID_CTE = f"valid AS ({VALID_CONTRACTS_SQL})"

QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT * FROM motor_contracts),
n AS (SELECT count(*) AS n_rows FROM r),
cols AS (
  SELECT 'age_conducteur' AS column_name, count(*) FILTER (age_conducteur IS NULL) AS n_null,
         count(*) FILTER (age_conducteur NOT BETWEEN 18 AND 99) AS n_out_of_range, 0 AS n_respelled, 0 AS n_unknown FROM r
  UNION ALL SELECT 'anciennete', count(*) FILTER (anciennete IS NULL), count(*) FILTER (anciennete NOT BETWEEN 0 AND 30), 0, 0 FROM r
  UNION ALL SELECT 'majoration', count(*) FILTER (majoration IS NULL), count(*) FILTER (majoration NOT BETWEEN -10 AND 35), 0, 0 FROM r
  UNION ALL SELECT 'canal', count(*) FILTER (canal IS NULL), 0,
         count(*) FILTER (canal IS NOT NULL AND {_norm_sql('canal')} IS NOT NULL AND canal <> {_norm_sql('canal')}),
         count(*) FILTER (canal IS NOT NULL AND {_norm_sql('canal')} IS NULL) FROM r
  UNION ALL SELECT 'zone_geo', count(*) FILTER (zone_geo IS NULL), count(*) FILTER (zone_geo NOT BETWEEN 1 AND 6), 0, 0 FROM r
  UNION ALL SELECT 'formule', count(*) FILTER (formule IS NULL), 0,
         count(*) FILTER (formule IS NOT NULL AND {_norm_sql('formule')} IS NOT NULL AND formule <> {_norm_sql('formule')}),
         count(*) FILTER (formule IS NOT NULL AND {_norm_sql('formule')} IS NULL) FROM r
  UNION ALL SELECT 'puissance', count(*) FILTER (puissance IS NULL), count(*) FILTER (puissance NOT BETWEEN 3 AND 25), 0, 0 FROM r
  UNION ALL SELECT 'usage', count(*) FILTER (usage IS NULL), 0,
         count(*) FILTER (usage IS NOT NULL AND {_norm_sql('usage')} IS NOT NULL AND usage <> {_norm_sql('usage')}),
         count(*) FILTER (usage IS NOT NULL AND {_norm_sql('usage')} IS NULL) FROM r
  UNION ALL SELECT 'freq_sinistre', count(*) FILTER (freq_sinistre IS NULL), count(*) FILTER (freq_sinistre NOT BETWEEN 0 AND 1.5), 0, 0 FROM r
  UNION ALL SELECT 'nb_sinistres_3ans', count(*) FILTER (nb_sinistres_3ans IS NULL), count(*) FILTER (nb_sinistres_3ans < 0), 0, 0 FROM r
  UNION ALL SELECT 'nb_conducteurs', count(*) FILTER (nb_conducteurs IS NULL), count(*) FILTER (nb_conducteurs NOT BETWEEN 1 AND 3), 0, 0 FROM r
  UNION ALL SELECT 'prime_an', count(*) FILTER (prime_an IS NULL), count(*) FILTER (prime_an <= 0), 0, 0 FROM r
  UNION ALL SELECT 'ct', count(*) FILTER (ct IS NULL), count(*) FILTER (ct NOT BETWEEN 0.85 AND 1.60), 0, 0 FROM r
  UNION ALL SELECT 'resilie', count(*) FILTER (resilie IS NULL), 0, 0, 0 FROM r)
SELECT column_name, n_rows, n_null, n_out_of_range, n_respelled, n_unknown FROM cols, n
"""

_COLS = ", ".join(ct.CONTRACT_COLUMNS)

_EVENTS_SQL = f"""
base AS (SELECT DISTINCT * FROM motor_contracts),
upd AS (
  SELECT * REPLACE (upper(regexp_replace(op, '^{_WS}+|{_WS}+$', '', 'g')) AS op) FROM (
    SELECT *, row_number() OVER (PARTITION BY update_id) AS rn FROM contract_updates) WHERE rn = 1),
ev AS (
  SELECT contract_id, 'B' AS op, extracted_at AS ts, 0 AS o0, extracted_at AS o1, NULL::BIGINT AS o2, {_COLS} FROM base
  UNION ALL
  SELECT contract_id, op, changed_at, 1, changed_at, update_id, {_COLS} FROM upd WHERE op IN ('I', 'U', 'D')),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY o0, o1, o2) AS pos FROM ev)
"""

_LAST_SET = ",\n".join(
    f"  arg_max({c}, pos) FILTER (WHERE pos >= img_pos AND (op IN ('B', 'I') OR (op = 'U' AND {c} IS NOT NULL))) AS {c}"
    for c in ct.CONTRACT_COLUMNS)

CURRENT_CONTRACTS_SQL = "WITH " + _EVENTS_SQL + f""",
resets AS (
  SELECT contract_id, arg_max(op, pos) AS last_reset, max(pos) FILTER (WHERE op IN ('B', 'I')) AS img_pos
  FROM seq WHERE op IN ('B', 'I', 'D') GROUP BY contract_id),
j AS (SELECT s.*, r.last_reset, r.img_pos FROM seq s JOIN resets r USING (contract_id))
SELECT contract_id,
{_LAST_SET},
  coalesce(max(ts) FILTER (WHERE op <> 'B' AND pos >= img_pos), max(ts) FILTER (WHERE op = 'B')) AS last_changed_at
FROM j WHERE last_reset IN ('B', 'I') GROUP BY contract_id
"""

SEGMENTS_ABOVE_TARGET_SQL = f"""
WITH priced AS (
  SELECT *, CAST(ct AS DECIMAL(6,4)) AS ct4,
         ((age_conducteur - 1) // 5 * 5 + 1) || '-' || ((age_conducteur - 1) // 5 * 5 + 5) AS age_band
  FROM ({_valid_sql(f"({CURRENT_CONTRACTS_SQL})")}) WHERE prime_an IS NOT NULL AND ct IS NOT NULL),
segments AS (
  SELECT age_band, canal, formule, usage, zone_geo, count(*) AS n_contracts, CAST(sum(prime_an) AS DECIMAL(18,2)) AS sum_prime_an,
         CAST(sum(prime_an * ct4) AS DECIMAL(22,6)) AS sum_prime_ptf
  FROM priced GROUP BY CUBE (age_band, canal, formule, usage, zone_geo))
SELECT *, CAST(sum_prime_ptf AS DOUBLE) / CAST(sum_prime_an AS DOUBLE) AS ct_segment,
       CAST(sum_prime_ptf - sum_prime_an * 1.25 AS DECIMAL(22,6)) AS loss,
       CAST(sum_prime_ptf - sum_prime_an * 1.25 AS DOUBLE) / (SELECT CAST(sum(prime_an * ct4) AS DOUBLE) FROM priced) * 100 AS loss_pct
FROM segments WHERE sum_prime_ptf > sum_prime_an * 1.25
"""

DERIVED_FEATURES_SQL = f"""WITH {_VALID_CTE}
SELECT contract_id, age_conducteur, anciennete, majoration, zone_geo, puissance, freq_sinistre, nb_sinistres_3ans,
       nb_conducteurs, canal, formule, usage, CAST(age_conducteur * anciennete AS INTEGER) AS age_x_anciennete,
       CAST(majoration * anciennete AS INTEGER) AS maj_x_anciennete,
       CAST(CASE WHEN age_conducteur >= 80 THEN 1 ELSE 0 END AS INTEGER) AS is_80plus, ct
FROM valid
"""

SELECTED_FEATURES_SQL = f"SELECT * FROM ({DERIVED_FEATURES_SQL}) WHERE ct IS NOT NULL"

CATEGORY_CODES_SQL = f"""WITH sel AS ({SELECTED_FEATURES_SQL}),
long AS (SELECT 'canal' AS feature, canal AS value FROM sel UNION ALL SELECT 'formule', formule FROM sel
         UNION ALL SELECT 'usage', usage FROM sel),
counts AS (SELECT feature, value, count(*) AS n_rows FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT feature, value, CAST(dense_rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code,
       n_rows FROM counts
"""

ENCODED_FEATURES_SQL = f"""WITH sel AS ({SELECTED_FEATURES_SQL}), codes AS ({CATEGORY_CODES_SQL}),
nk AS (SELECT feature, count(*) AS n FROM codes GROUP BY feature)
SELECT s.contract_id,
  [s.age_conducteur::DOUBLE, s.anciennete::DOUBLE, s.majoration::DOUBLE, s.zone_geo::DOUBLE, s.puissance::DOUBLE,
   s.freq_sinistre, s.nb_sinistres_3ans::DOUBLE, s.nb_conducteurs::DOUBLE,
   coalesce((SELECT code FROM codes WHERE feature = 'canal' AND value = s.canal), (SELECT n FROM nk WHERE feature = 'canal'))::DOUBLE,
   coalesce((SELECT code FROM codes WHERE feature = 'formule' AND value = s.formule), (SELECT n FROM nk WHERE feature = 'formule'))::DOUBLE,
   coalesce((SELECT code FROM codes WHERE feature = 'usage' AND value = s.usage), (SELECT n FROM nk WHERE feature = 'usage'))::DOUBLE,
   s.age_x_anciennete::DOUBLE, s.maj_x_anciennete::DOUBLE, s.is_80plus::DOUBLE] AS features,
  s.ct AS label
FROM sel s
"""

_BANDED = f"""{_VALID_CTE},
priced AS (SELECT *, CAST(ct AS DECIMAL(6,4)) AS ct4,
                  CASE WHEN age_conducteur BETWEEN 81 AND 85 THEN '81-85' WHEN age_conducteur BETWEEN 86 AND 90 THEN '86-90'
                       WHEN age_conducteur BETWEEN 91 AND 95 THEN '91-95' END AS band
           FROM valid WHERE prime_an IS NOT NULL AND ct IS NOT NULL),
summary AS (
  SELECT band, count(*) AS n_contracts, CAST(sum(prime_an) AS DECIMAL(18,2)) AS sum_prime_an,
         CAST(sum(prime_an * ct4) AS DECIMAL(22,6)) AS sum_prime_ptf,
         CAST(sum(prime_an) AS DOUBLE) AS d_an, CAST(sum(prime_an * ct4) AS DOUBLE) AS d_ptf
  FROM priced WHERE band IS NOT NULL GROUP BY band),
total AS (SELECT CAST(sum(prime_an * ct4) AS DOUBLE) AS total_ptf FROM priced)
"""


def _cap_sql(target: str) -> str:
    return f"""
  SELECT band, n_contracts, sum_prime_an, sum_prime_ptf, d_ptf / d_an AS ct_band, {target}::DOUBLE AS ct_target,
         CAST(sum_prime_an * {target} AS DECIMAL(22,6)) AS sum_prime_ptf_target,
         CAST(sum_prime_ptf - sum_prime_an * {target} AS DECIMAL(22,6)) AS loss,
         CAST(sum_prime_ptf - sum_prime_an * {target} AS DOUBLE) / (SELECT total_ptf FROM total) * 100 AS loss_pct
  FROM summary WHERE sum_prime_ptf > sum_prime_an * {target}"""


def _with_total_sql(target: str) -> str:
    return f"""
  SELECT * FROM ({_cap_sql(target)}) UNION ALL
  SELECT 'TOTAL', coalesce(sum(n_contracts), 0), CAST(coalesce(sum(sum_prime_an), 0) AS DECIMAL(18,2)),
         CAST(coalesce(sum(sum_prime_ptf), 0) AS DECIMAL(22,6)),
         CASE WHEN coalesce(sum(sum_prime_an), 0) <> 0 THEN CAST(sum(sum_prime_ptf) AS DOUBLE) / CAST(sum(sum_prime_an) AS DOUBLE) END,
         {target}::DOUBLE, CAST(coalesce(sum(sum_prime_ptf_target), 0) AS DECIMAL(22,6)),
         CAST(coalesce(sum(loss), 0) AS DECIMAL(22,6)), coalesce(sum(loss_pct), 0.0)
  FROM ({_cap_sql(target)})"""


ASSIGNED_BANDS_SQL = f"WITH {_BANDED} SELECT contract_id, band, prime_an, ct FROM priced"

BAND_SUMMARY_SQL = f"WITH {_BANDED} SELECT band, n_contracts, sum_prime_an, sum_prime_ptf, d_ptf / d_an AS ct_band FROM summary"

CAP_LOSS_SQL = f"WITH {_BANDED} SELECT * EXCLUDE (loss_pct) FROM ({_cap_sql('1.25')})"

LOSS_SHARE_SQL = f"WITH {_BANDED} SELECT band, loss, loss_pct FROM ({_cap_sql('1.25')})"

WITH_TOTAL_SQL = f"WITH {_BANDED} {_with_total_sql('1.25')}"

PHASED_CAPS_SQL = (f"WITH {_BANDED} SELECT 1 AS year, * FROM ({_with_total_sql('1.28')}) "
                   f"UNION ALL SELECT 2, * FROM ({_with_total_sql('1.25')})")

CAP_LOSS_BY_CONTRACT_SQL = f"""WITH {_BANDED}
SELECT band, count(*) AS n_capped, CAST(sum(prime_an) AS DECIMAL(18,2)) AS sum_prime_an,
       CAST(sum(prime_an * (ct4 - 1.25)) AS DECIMAL(22,6)) AS loss
FROM priced WHERE band IS NOT NULL AND ct4 > 1.25 GROUP BY band
"""

_CHURN = """,
known AS (SELECT * FROM priced WHERE resilie IS NOT NULL),
churn AS (
  SELECT b.band, count(*) AS n_band, avg(CASE WHEN b.resilie THEN 1.0 ELSE 0.0 END) AS churn_band,
         (SELECT count(*) FROM known) - count(*) AS n_rest,
         ((SELECT count(*) FILTER (resilie) FROM known) - count(*) FILTER (b.resilie))::DOUBLE
           / nullif((SELECT count(*) FROM known) - count(*), 0) AS churn_rest
  FROM known b WHERE b.band IS NOT NULL GROUP BY b.band)
"""

CHURN_VS_REST_SQL = f"WITH {_BANDED} {_CHURN} SELECT * FROM churn"

_ROI = f""",
capped AS ({_cap_sql('1.25')}),
roi AS (
  SELECT c.band, c.loss_pct, ch.churn_band, ch.churn_rest,
         c.n_contracts * greatest(coalesce(ch.churn_band - ch.churn_rest, 0), 0) AS retained,
         c.n_contracts * greatest(coalesce(ch.churn_band - ch.churn_rest, 0), 0)
           * (CAST(c.sum_prime_an AS DOUBLE) / c.n_contracts) * 3 AS gain,
         c.loss AS loss_dec
  FROM capped c LEFT JOIN churn ch USING (band)),
roi_all AS (
  SELECT band, loss_pct, churn_band, churn_rest, retained, gain, loss_dec,
         CASE WHEN loss_dec <> 0 THEN gain / CAST(loss_dec AS DOUBLE) END AS roi FROM roi
  UNION ALL
  SELECT 'TOTAL', coalesce(sum(loss_pct), 0.0), NULL, NULL, coalesce(sum(retained), 0.0), coalesce(sum(gain), 0.0),
         coalesce(sum(loss_dec), 0),
         CASE WHEN coalesce(sum(loss_dec), 0) <> 0 THEN coalesce(sum(gain), 0.0) / CAST(sum(loss_dec) AS DOUBLE) END FROM roi)
"""

RETENTION_ROI_SQL = (f"WITH {_BANDED} {_CHURN} {_ROI} "
                     "SELECT band, retained, gain, CAST(loss_dec AS DOUBLE) AS loss, roi FROM roi_all")
