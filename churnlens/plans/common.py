"""Shared inputs for the jobs: the staged table, current scores and the scored customer view.

The staged table is the input of nearly every job. It is built once per
version of the raw extract and written as Parquet under the output folder;
later jobs in the session read that copy. The copy is keyed by a fingerprint
of the extract's files (path, size, modification time), so a changed extract
is staged again. Reading the written copy instead of re-running the dedup
shuffle lets every job prune to the columns it needs, and cuts the lineage so
a lost executor costs a re-read, not a re-stage.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.cleaning import stage_customers
from churnlens.operators.scoring import attach_scores, current_scores, current_scores_for
from churnlens.session import freeing_shuffles, output_dir
from churnlens.sources.tables import EXTRACT, SCORES, read_table, table_path

# Set to "false" to stage the extract inside every job instead of reusing a written copy.
REUSE_STAGED_CONF = "churnlens.staged.reuse"

_staged_lock = threading.Lock()
_staged_copies: dict[tuple[str, str, str], str] = {}


def raw_extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXTRACT)


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint of the files under ``path``: count, bytes and an xor of per-file hashes.

    Only file metadata is read (the binary-file source skips content when it
    is not selected), and the combine runs on executors, so the cost grows
    with the number of files, not their size.
    """
    row = (spark.read.format("binaryFile").load(path)
           .select("path", "length", "modificationTime")
           .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mix"))
           .first())
    return f"{row['files']}-{row['bytes']}-{row['mix'] or 0:x}"


def staged(spark: SparkSession, folder: str) -> DataFrame:
    """The staged customer table of the raw extract in ``folder``, from the written copy unless the session turns that off."""
    if spark.conf.get(REUSE_STAGED_CONF, "true").lower() != "true":
        return stage_customers(raw_extract(spark, folder))
    return staged_copy(spark, folder)


def staged_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The staged customer table, written once per extract version and session, and read back from Parquet.

    A null key or an uncastable number fails the first job that stages the extract.
    """
    source = table_path(folder, EXTRACT)
    key = (spark.sparkContext.applicationId, source, files_fingerprint(spark, source))
    with _staged_lock:
        path = _staged_copies.get(key)
        if path is None:
            # A fresh folder per build, so a concurrent or failed build never shares files with this one.
            path = f"{output_dir(spark)}/staged_builds/{uuid.uuid4().hex}"
            with freeing_shuffles(spark):
                stage_customers(raw_extract(spark, folder)).write.mode("errorifexists").parquet(path)
            _staged_copies[key] = path
    return spark.read.parquet(path)


def scores(spark: SparkSession, folder: str) -> DataFrame:
    """Current score per (customer, model) from the scoring events in ``folder``."""
    return current_scores(read_table(spark, folder, SCORES))


def scored(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers with their current champion score, band and target flag."""
    return attach_scores(staged(spark, folder), current_scores_for(read_table(spark, folder, SCORES)))


# DuckDB reference SQL for the staged table: trim, cast, latest record per trimmed key.
# Ties after (extracted_at, source_file) fall to the staged values in column order, as in
# stage_customers, so both engines keep the same row.
STAGED_SQL = """
WITH typed AS (
  SELECT trim(customerID) AS customer_id, extracted_at, source_file,
         trim(gender) AS gender,
         CAST(trim(SeniorCitizen) AS INTEGER) = 1 AS is_senior,
         trim(Partner) = 'Yes' AS has_partner,
         trim(Dependents) = 'Yes' AS has_dependents,
         CAST(trim(tenure) AS INTEGER) AS tenure_months,
         trim(PhoneService) = 'Yes' AS has_phone,
         trim(MultipleLines) AS multiple_lines,
         trim(InternetService) AS internet_service,
         trim(OnlineSecurity) AS online_security,
         trim(OnlineBackup) AS online_backup,
         trim(DeviceProtection) AS device_protection,
         trim(TechSupport) AS tech_support,
         trim(StreamingTV) AS streaming_tv,
         trim(StreamingMovies) AS streaming_movies,
         trim(Contract) AS contract,
         trim(PaperlessBilling) = 'Yes' AS paperless_billing,
         trim(PaymentMethod) AS payment_method,
         CAST(trim(MonthlyCharges) AS DOUBLE) AS monthly_charges,
         coalesce(TRY_CAST(trim(TotalCharges) AS DOUBLE), 0) AS total_charges,
         CASE WHEN trim(Churn) = 'Yes' THEN 1 ELSE 0 END AS churned,
         coalesce(trim(TotalCharges) = '', true) AS total_charges_was_blank
  FROM subscriber_extract),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      extracted_at DESC NULLS LAST, source_file DESC NULLS LAST, gender DESC NULLS LAST,
      is_senior DESC NULLS LAST, has_partner DESC NULLS LAST, has_dependents DESC NULLS LAST,
      tenure_months DESC NULLS LAST, has_phone DESC NULLS LAST, multiple_lines DESC NULLS LAST,
      internet_service DESC NULLS LAST, online_security DESC NULLS LAST, online_backup DESC NULLS LAST,
      device_protection DESC NULLS LAST, tech_support DESC NULLS LAST, streaming_tv DESC NULLS LAST,
      streaming_movies DESC NULLS LAST, contract DESC NULLS LAST, paperless_billing DESC NULLS LAST,
      payment_method DESC NULLS LAST, monthly_charges DESC NULLS LAST, total_charges DESC NULLS LAST,
      churned DESC NULLS LAST, total_charges_was_blank DESC NULLS LAST) AS rn
  FROM typed)
SELECT customer_id, gender, is_senior, has_partner, has_dependents, tenure_months, has_phone,
       multiple_lines, internet_service, online_security, online_backup, device_protection,
       tech_support, streaming_tv, streaming_movies, contract, paperless_billing, payment_method,
       monthly_charges, total_charges, churned,
       CASE WHEN tenure_months <= 12 THEN '00-12 months' WHEN tenure_months <= 24 THEN '13-24 months'
            WHEN tenure_months <= 48 THEN '25-48 months' WHEN tenure_months IS NOT NULL THEN '49-72 months'
       END AS tenure_band,
       CASE WHEN monthly_charges < 35 THEN '1. under $35' WHEN monthly_charges < 70 THEN '2. $35-70'
            WHEN monthly_charges < 90 THEN '3. $70-90' WHEN monthly_charges IS NOT NULL THEN '4. $90+'
       END AS charges_band,
       total_charges_was_blank,
       (CASE WHEN online_security = 'Yes' THEN 1 ELSE 0 END) + (CASE WHEN online_backup = 'Yes' THEN 1 ELSE 0 END)
       + (CASE WHEN device_protection = 'Yes' THEN 1 ELSE 0 END) + (CASE WHEN tech_support = 'Yes' THEN 1 ELSE 0 END)
       + (CASE WHEN streaming_tv = 'Yes' THEN 1 ELSE 0 END) + (CASE WHEN streaming_movies = 'Yes' THEN 1 ELSE 0 END)
       AS n_addons
FROM ranked WHERE rn = 1
"""

# DuckDB reference SQL for the current champion score per customer joined to staged customers.
SCORED_SQL = """
WITH sc AS (
  SELECT trim(customer_id) AS customer_id, churn_probability AS p, scored_at
  FROM churn_scores
  WHERE model_name = 'logistic' AND churn_probability IS NOT NULL
    AND NOT isnan(churn_probability) AND churn_probability BETWEEN 0 AND 1),
cur AS (
  SELECT customer_id, arg_max(p, (scored_at, p)) AS churn_probability FROM sc GROUP BY customer_id),
st AS ({staged})
SELECT st.*, cur.churn_probability,
       CASE WHEN cur.churn_probability >= 0.5 THEN '1. High' WHEN cur.churn_probability >= 0.25 THEN '2. Medium'
            ELSE '3. Low' END AS risk_band,
       cur.churn_probability >= 0.35 AS targeted
FROM st JOIN cur USING (customer_id)
""".replace("{staged}", STAGED_SQL)


def with_staged(body: str) -> str:
    """Prefix a query over ``staged`` with the staged-table CTE."""
    return f"WITH staged AS ({STAGED_SQL})\n{body}"


def with_scored(body: str) -> str:
    """Prefix a query over ``scored`` with the scored-customer CTE."""
    return f"WITH scored AS ({SCORED_SQL})\n{body}"
