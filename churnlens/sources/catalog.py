"""Publish result tables to the session catalog so that SQL users can query them by name.

Each table is written as Parquet under a root folder on shared storage and
registered as an external catalog table pointing at it; readers then get the
usual column pruning and filter pushdown. Republishing a name replaces it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write and register every table; return (table_name, rows, columns) read back from the catalog."""
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").option("path", f"{root.rstrip('/')}/{name}").saveAsTable(name)
    listing = [spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("table_name"), F.col("rows").cast("long"),
                       F.lit(len(spark.table(name).columns)).alias("columns"))
               for name in tables]
    return reduce(DataFrame.unionByName, listing)
