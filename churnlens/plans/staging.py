"""The cleaning steps of staging as jobs of their own, each over the whole raw extract.

``warehouse_stage`` runs them together; these jobs expose one step at a time so
a data team can inspect or reuse it: the latest record per key, trimmed and
renamed text, flag encoding, blank-total imputation, the two band columns and
the add-on count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.functions.numeric import band
from churnlens.operators import cleaning as K
from churnlens.plans.common import raw_extract, staged, with_staged

RAW_WITH_STAMPS = C.RAW_COLUMNS + ("extracted_at", "source_file")


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The raw extract with one row per trimmed customer key: its latest (extracted_at, source_file).

    Values stay as raw text; only the key is trimmed. Exact ties on the stamps
    go to the greatest raw values in column order, so the kept row does not
    depend on partitioning.
    """
    raw = raw_extract(spark, folder).withColumn("customerID", K.required_key("customerID"))
    payload = ["extracted_at", "source_file"] + [c for c in C.RAW_COLUMNS if c != "customerID"]
    latest = K.latest_per_key(raw, "customerID", ["extracted_at", "source_file"], payload)
    return latest.select(*RAW_WITH_STAMPS)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with each text column trimmed and renamed to its snake-case staged name."""
    raw = raw_extract(spark, folder)
    return raw.select(*[F.trim(F.col(c)).alias(C.RENAMES[c]) for c in C.RAW_COLUMNS],
                      "extracted_at", "source_file")


def encode_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's flags as booleans and the churn label as 1 for exactly 'Yes', else 0."""
    raw = raw_extract(spark, folder)
    return raw.select(
        K.required_key("customerID").alias("customer_id"), "extracted_at", "source_file",
        (K.checked_cast("SeniorCitizen", "int", "SeniorCitizen") == 1).alias("is_senior"),
        *[K.yes_flag(c).alias(C.RENAMES[c]) for c in C.YES_NO_FLAGS],
        K.label_from_text("Churn").alias("churned"))


def impute_blank_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's lifetime total as a number (blank or unparsable is 0) and whether it was blank."""
    raw = raw_extract(spark, folder)
    value, blank = K.impute_blank_numeric("TotalCharges")
    return raw.select(K.required_key("customerID").alias("customer_id"), "extracted_at", "source_file",
                      value.alias("total_charges"), blank.alias("total_charges_was_blank"))


def tenure_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged customer's tenure band; bands are closed on the right (12 months is in 00-12)."""
    return staged(spark, folder).select(
        "customer_id", "tenure_months",
        band("tenure_months", C.TENURE_EDGES, C.TENURE_LABELS, "right").alias("tenure_band"))


def charge_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged customer's charge band; bands are closed on the left ($35.00 is in $35-70)."""
    return staged(spark, folder).select(
        "customer_id", "monthly_charges",
        band("monthly_charges", C.CHARGE_EDGES, C.CHARGE_LABELS, "left").alias("charges_band"))


def addon_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged customer's number of the six optional services taken ('Yes')."""
    return staged(spark, folder).select("customer_id", *C.ADDONS, K.addon_count().alias("n_addons"))


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The staged customer table, one row per customer, without writing it out."""
    return K.stage_customers(raw_extract(spark, folder))


def _raw_order() -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in ("extracted_at", "source_file") + C.RAW_COLUMNS[1:])


# DuckDB reference SQL: latest raw record per trimmed key, ties to the greatest raw values.
DEDUP_BY_KEY_SQL = f"""
SELECT {", ".join(RAW_WITH_STAMPS)} FROM (
  SELECT * REPLACE (trim(customerID) AS customerID),
         row_number() OVER (PARTITION BY trim(customerID) ORDER BY {_raw_order()}) AS rn
  FROM subscriber_extract)
WHERE rn = 1
"""

# DuckDB reference SQL: trimmed text under snake-case names.
NORMALIZE_TEXT_SQL = ("SELECT " + ", ".join(f"trim({c}) AS {C.RENAMES[c]}" for c in C.RAW_COLUMNS)
                      + ", extracted_at, source_file FROM subscriber_extract")

# DuckDB reference SQL: flags and label per raw row.
ENCODE_FLAGS_SQL = """
SELECT trim(customerID) AS customer_id, extracted_at, source_file,
       CAST(trim(SeniorCitizen) AS INTEGER) = 1 AS is_senior,
       trim(Partner) = 'Yes' AS has_partner, trim(Dependents) = 'Yes' AS has_dependents,
       trim(PhoneService) = 'Yes' AS has_phone, trim(PaperlessBilling) = 'Yes' AS paperless_billing,
       CASE WHEN trim(Churn) = 'Yes' THEN 1 ELSE 0 END AS churned
FROM subscriber_extract
"""

# DuckDB reference SQL: blank-total imputation per raw row.
IMPUTE_BLANK_NUMERIC_SQL = """
SELECT trim(customerID) AS customer_id, extracted_at, source_file,
       coalesce(TRY_CAST(trim(TotalCharges) AS DOUBLE), 0) AS total_charges,
       coalesce(trim(TotalCharges) = '', true) AS total_charges_was_blank
FROM subscriber_extract
"""

# DuckDB reference SQL for the band and add-on columns of the staged table.
TENURE_BANDS_SQL = with_staged("SELECT customer_id, tenure_months, tenure_band FROM staged")
CHARGE_BANDS_SQL = with_staged("SELECT customer_id, monthly_charges, charges_band FROM staged")
ADDON_COUNT_SQL = with_staged("SELECT customer_id, " + ", ".join(C.ADDONS) + ", n_addons FROM staged")
STAGE_CUSTOMERS_SQL = with_staged("SELECT * FROM staged")
