"""Staging and data-quality jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.operators import quality as Q
from churnlens.operators.scoring import ATTACH_COLUMNS
from churnlens.operators.cleaning import cleaning_log as _cleaning_log
from churnlens.operators.segments import headline_kpis as _headline, segment_wilson as _wilson
from churnlens.plans.common import STAGED_SQL, raw_extract, scored, scores, staged, staged_copy, with_scored, with_staged
from churnlens.sources.catalog import publish_tables as publish_tables_to
from churnlens.session import output_dir

STAGED_VIEW = "stg_customers"

# Raw text columns profiled as numbers.
PROFILE_NUMERIC = ("SeniorCitizen", "tenure", "MonthlyCharges")


def warehouse_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Load, check and clean the extract, write the staged table and publish it as a SQL view.

    The load fails on a null key or an uncastable number. The table is written
    as Parquet under the session's output folder, once per extract version, and registered
    as the temporary view ``stg_customers`` so SQL queries can read it.
    """
    out = staged_copy(spark, folder)
    out.createOrReplaceTempView(STAGED_VIEW)
    return out


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staged customers, current scores and scored customers as catalog tables.

    After this job, ``SELECT ... FROM staged_customers`` (and the other two
    names) works in the session's SQL. Returns each table's row and column count.
    """
    published = {"staged_customers": staged(spark, folder), "current_scores": scores(spark, folder),
                 "scored_customers": scored(spark, folder)}
    return publish_tables_to(spark, published, f"{output_dir(spark)}/published")


def cleaning_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before, after and affected by each cleaning step."""
    return _cleaning_log(raw_extract(spark, folder), staged(spark, folder))


def source_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject the raw extract as a source."""
    return Q.source_validate(raw_extract(spark, folder))


def audit_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows violating each data-quality rule."""
    return Q.audit_checks(raw_extract(spark, folder))


def data_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every raw column."""
    return Q.column_profile(raw_extract(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile of every raw column: type, nulls, blanks, distinct values and numeric range."""
    return Q.exact_profile(raw_extract(spark, folder), PROFILE_NUMERIC)


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and IQR-fence outlier counts of the raw numeric columns read as numbers."""
    return Q.numeric_outliers(raw_extract(spark, folder), PROFILE_NUMERIC)


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Level counts of the raw text columns with at most six levels, most frequent first."""
    return Q.top_values(raw_extract(spark, folder), 6)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fast raw profile with approximate distinct counts."""
    return Q.approx_column_profile(raw_extract(spark, folder))


def table_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Invariant checks of the staged and scored tables."""
    return Q.table_invariants(staged(spark, folder), scored(spark, folder))


def reconcile_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Headline totals against totals rebuilt from the contract segments."""
    st = staged(spark, folder)
    left = _headline(st).select("customers", "churned", "mrr_lost")
    right = (_wilson(st, ["contract"]).agg(F.sum("customers").alias("customers"),
                                         F.sum("churned").alias("churned"),
                                         F.sum("mrr_lost").alias("mrr_lost")))
    return Q.reconcile_metrics(left, right, {"customers": 0.0, "churned": 0.0, "mrr_lost": 0.01})


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

_T = "TRY_CAST(trim({c}) AS DOUBLE)"

AUDIT_CHECKS_SQL = f"""
WITH r AS (SELECT *, {_T.format(c='tenure')} AS t, {_T.format(c='MonthlyCharges')} AS m,
                  {_T.format(c='TotalCharges')} AS tot,
                  TotalCharges IS NULL OR trim(TotalCharges) = '' AS blank FROM subscriber_extract)
SELECT * FROM (VALUES
  ('duplicate_key', (SELECT COUNT(*) - COUNT(DISTINCT customerID) FROM r)),
  ('blank_total', (SELECT COUNT(*) FILTER (WHERE blank) FROM r)),
  ('blank_total_billed', (SELECT COUNT(*) FILTER (WHERE blank AND t > 0) FROM r)),
  ('label_domain', (SELECT COUNT(*) FILTER (WHERE Churn NOT IN ('Yes', 'No')) FROM r)),
  ('tenure_range', (SELECT COUNT(*) FILTER (WHERE t < 0 OR t > 72) FROM r)),
  ('nonpositive_charge', (SELECT COUNT(*) FILTER (WHERE m <= 0) FROM r)),
  ('total_below_bill', (SELECT COUNT(*) FILTER (WHERE t >= 1 AND tot < m - 0.01) FROM r)),
  ('total_inconsistent', (SELECT COUNT(*) FILTER (WHERE t >= 1 AND abs(tot - t * m) > 0.2 * t * m) FROM r)),
  ('addon_without_internet', (SELECT COUNT(*) FILTER (WHERE InternetService = 'No'
      AND (OnlineSecurity <> 'No internet service' OR TechSupport <> 'No internet service')) FROM r)),
  ('lines_without_phone', (SELECT COUNT(*) FILTER (WHERE PhoneService = 'No'
      AND MultipleLines <> 'No phone service') FROM r))
) v("check", count)"""

CLEANING_LOG_SQL = with_staged(""",
raw AS (SELECT COUNT(*) AS n, COUNT(DISTINCT trim(customerID)) AS k FROM subscriber_extract),
s AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE total_charges_was_blank) AS blank,
             COUNT(*) FILTER (WHERE churned = 1) AS churners,
             COUNT(*) FILTER (WHERE tenure_months >= 1 AND abs(total_charges - tenure_months * monthly_charges)
                              > 0.2 * tenure_months * monthly_charges) AS inc FROM staged)
SELECT 1 AS step, 'deduplicate' AS action, raw.n AS rows_before, s.n AS rows_after,
       raw.n - raw.k AS rows_affected, 'keep the latest record per trimmed customer key' AS decision FROM raw, s
UNION ALL SELECT 2, 'fill blank total', s.n, s.n, s.blank, 'blank or null total set to 0 and flagged' FROM s
UNION ALL SELECT 3, 'encode label', s.n, s.n, s.churners, 'Churn ''Yes'' is 1, anything else 0' FROM s
UNION ALL SELECT 4, 'check constant columns', s.n, s.n, 0, 'no constant column dropped' FROM s
UNION ALL SELECT 5, 'flag inconsistent totals', s.n, s.n, s.inc,
  'kept; total differs from tenure x charge by over 20%' FROM s""")

SOURCE_VALIDATE_SQL = """
WITH a AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE customerID IS NULL) AS nk FROM subscriber_extract),
c AS (SELECT 'columns' AS "check", 0.0 AS value, true AS passed FROM a
      UNION ALL SELECT 'row_count', CAST(n AS DOUBLE), true FROM a
      UNION ALL SELECT 'null_keys', nk / n, nk / n <= 0.5 FROM a)
SELECT "check", value, passed, bool_and(passed) OVER () AS ok FROM c"""

TABLE_INVARIANTS_SQL = with_scored(""",
staged AS (""" + STAGED_SQL + """),
a AS (SELECT COUNT(*) AS n, COUNT(DISTINCT customer_id) AS k,
             COUNT(*) FILTER (WHERE total_charges IS NULL) AS null_total,
             COUNT(*) FILTER (WHERE total_charges_was_blank AND tenure_months <> 0) AS blank_only_at_zero,
             COUNT(*) FILTER (WHERE churned IS NULL OR churned NOT IN (0, 1)) AS label_domain,
             COUNT(*) FILTER (WHERE tenure_months IS NULL OR tenure_months < 0 OR tenure_months > 72) AS tenure_domain,
             COUNT(*) FILTER (WHERE monthly_charges IS NULL OR monthly_charges <= 0) AS charge_domain,
             COUNT(*) FILTER (WHERE coalesce(contract NOT IN ('Month-to-month', 'One year', 'Two year'), true))
               AS contract_domain,
             COUNT(*) FILTER (WHERE tenure_band IS NULL OR charges_band IS NULL) AS band_coverage FROM staged),
b AS (SELECT COUNT(*) AS scored_rows,
             COUNT(*) FILTER (WHERE churn_probability < 0 OR churn_probability > 1) AS score_range FROM scored),
v AS (
  SELECT 'unique_key' AS "check", n - k AS violations FROM a
  UNION ALL SELECT 'null_total', null_total FROM a
  UNION ALL SELECT 'blank_only_at_zero', blank_only_at_zero FROM a
  UNION ALL SELECT 'label_domain', label_domain FROM a
  UNION ALL SELECT 'tenure_domain', tenure_domain FROM a
  UNION ALL SELECT 'charge_domain', charge_domain FROM a
  UNION ALL SELECT 'contract_domain', contract_domain FROM a
  UNION ALL SELECT 'band_coverage', band_coverage FROM a
  UNION ALL SELECT 'score_range', score_range FROM b
  UNION ALL SELECT 'score_count', abs(scored_rows - n) FROM a, b)
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v""")

RECONCILE_METRICS_SQL = with_staged(""",
l AS (SELECT COUNT(*) AS customers, SUM(churned) AS churned,
             SUM(CASE WHEN churned = 1 THEN CAST(round(monthly_charges * 100) AS BIGINT) END) / 100.0 AS mrr_lost
      FROM staged)
SELECT m AS metric, CAST(v AS DOUBLE) AS left_value, CAST(v AS DOUBLE) AS right_value, 0.0 AS diff, true AS passed
FROM l, (VALUES ('customers'), ('churned'), ('mrr_lost')) t(m),
     LATERAL (SELECT CASE m WHEN 'customers' THEN customers WHEN 'churned' THEN churned ELSE mrr_lost END AS v)""")


# Raw extract columns with their Spark types, for the profile SQL below.
_RAW_TYPES = [(c, "string") for c in C.RAW_COLUMNS] + [("extracted_at", "timestamp"), ("source_file", "string")]


def _profile_part(i: int, c: str, t: str) -> str:
    num = f"TRY_CAST(trim({c}) AS DOUBLE)" if c in PROFILE_NUMERIC else "CAST(NULL AS DOUBLE)"
    return (f"SELECT {i} AS o, '{c}' AS \"column\", '{t}' AS dtype, "
            f"COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"COUNT(*) FILTER (WHERE trim(CAST({c} AS VARCHAR)) = '') AS blank_strings, "
            f"COUNT(DISTINCT {c}) AS \"distinct\", min({num}) AS min, max({num}) AS max FROM subscriber_extract")


# DuckDB reference SQL: exact per-column profile of the raw extract.
COLUMN_PROFILE_SQL = ("SELECT \"column\", dtype, nulls, blank_strings, \"distinct\", min, max FROM (\n  "
                      + "\n  UNION ALL ".join(_profile_part(i, c, t) for i, (c, t) in enumerate(_RAW_TYPES))
                      + ") ORDER BY o")

# DuckDB reference SQL: interpolated quartiles and values strictly outside the 1.5 IQR fences.
IQR_OUTLIERS_SQL = """
WITH v AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS variable, TRY_CAST(trim({c}) AS DOUBLE) AS value FROM subscriber_extract"
    for c in PROFILE_NUMERIC) + """),
x AS (SELECT * FROM v WHERE value IS NOT NULL),
q AS (SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM x GROUP BY 1)
SELECT q.variable, q1, q3,
       COUNT(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS iqr_outliers
FROM q JOIN x USING (variable) GROUP BY q.variable, q1, q3"""

# DuckDB reference SQL: 'value=count' lists of text columns with at most six levels.
TOP_VALUES_SQL = """
WITH h AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value FROM subscriber_extract"
    for c, t in _RAW_TYPES if t == "string") + """),
c AS (SELECT "column", value, COUNT(*) AS n FROM h WHERE value IS NOT NULL GROUP BY 1, 2),
narrow AS (SELECT "column" FROM c GROUP BY 1 HAVING COUNT(*) <= 6)
SELECT "column", string_agg(value || '=' || n, '; ' ORDER BY n DESC, value) AS top_values
FROM c WHERE "column" IN (SELECT "column" FROM narrow) GROUP BY 1"""

# DuckDB reference SQL: row and column counts of the three published tables.
PUBLISH_TABLES_SQL = with_scored(""",
staged AS (""" + STAGED_SQL + """),
cur AS (SELECT trim(customer_id) AS customer_id, model_name, scored_at FROM churn_scores
        WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability)
          AND churn_probability BETWEEN 0 AND 1
        GROUP BY ALL)
SELECT 'staged_customers' AS table_name, (SELECT COUNT(*) FROM staged) AS rows, 25 AS columns
UNION ALL SELECT 'current_scores', (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, model_name FROM cur)), 4
UNION ALL SELECT 'scored_customers', (SELECT COUNT(*) FROM scored), """
    # The attach columns, then probability, risk band, target flag and tenure band.
    + str(len(ATTACH_COLUMNS) + 4))
