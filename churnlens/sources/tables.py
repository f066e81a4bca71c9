"""Readers for the input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXTRACT = "subscriber_extract"
SCORES = "churn_scores"
REPORTS = "report_texts"
FACTS = "fact_values"
SCENARIOS = "campaign_scenarios"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))
