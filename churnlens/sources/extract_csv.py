"""Headed-CSV source for the raw extract: every value read as text, then cast to the staged types.

CRM exports often arrive as CSV. The file is read with an explicit all-text
schema (no inference pass over the data), header names are checked against
it, and a malformed line fails the load. Whitespace is kept so that trimming
stays a visible cleaning step; typing and the load checks are the same as for
the Parquet extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from churnlens import config as C
from churnlens.operators.cleaning import typed_rows

# Stamps keep microseconds and the UTC offset, so a written extract reads back to the same instant.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

EXTRACT_CSV_SCHEMA = StructType(
    [StructField(c, StringType()) for c in C.RAW_COLUMNS]
    + [StructField("extracted_at", TimestampType()), StructField("source_file", StringType())])


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw extract rows from headed CSV files under ``path``, values as text."""
    return (spark.read.schema(EXTRACT_CSV_SCHEMA)
            .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .csv(path))


def write_extract_csv(df: DataFrame, path: str) -> None:
    """Write raw extract rows as headed CSV that :func:`read_extract_csv` reads back unchanged."""
    (df.select(*[f.name for f in EXTRACT_CSV_SCHEMA.fields]).write.mode("errorifexists")
     .option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(path))


def csv_typed_scan(spark: SparkSession, path: str) -> DataFrame:
    """Typed extract rows from CSV: trimmed, cast and checked; a null key or bad number fails the load."""
    return typed_rows(read_extract_csv(spark, path))
