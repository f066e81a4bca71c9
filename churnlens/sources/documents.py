"""Nested JSON documents: publish results as one document, and read every number in documents of any shape."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.numeric import round_normalised
from churnlens.session import checkpoint_dir

_NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def normalised(df: DataFrame) -> DataFrame:
    """All number columns normalised for publication; text stays as it is."""
    return df.select(*[round_normalised(c).alias(c) if t not in ("string", "boolean") else F.col(c) for c, t in df.dtypes])


def as_list(rows: DataFrame) -> DataFrame:
    """One row holding all rows as a list of objects, sorted by their columns in order, nulls first."""
    return rows.agg(F.sort_array(F.collect_list(F.struct(*rows.columns))).alias("value"))


def write_document(parts: Mapping[str, DataFrame], path: str) -> None:
    """Write one JSON document whose keys are the parts; each part is a table of one row with a column `value`."""
    document: DataFrame | None = None
    for name, part in parts.items():
        column = part.select(F.col("value").alias(name))
        document = column if document is None else document.join(column)  # one row each
    document.select(F.to_json(F.struct(*parts))).write.text(path)


def numbers_in(documents: DataFrame, text: str = "value") -> DataFrame:
    """(path, value) of every finite number in JSON documents, at any depth, lists included.

    The path joins the keys and 0-based list positions that lead to the number
    with dots. Text, booleans and nulls give no row, even if a text looks like a
    number. The documents are opened one level at a time, without a schema.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)

    def below(prefix: str, key: Column) -> Column:
        return F.concat_ws(".", prefix, key)

    level = documents.select(F.lit(None).cast("string").alias("path"), F.parse_json(text).alias("v"))
    found = []
    while True:
        level = level.withColumn("kind", F.schema_of_variant("v")).checkpoint()
        value = F.when(F.col("kind").rlike(_NUMBER), F.variant_get("v", "$", "double"))
        found.append(level.select(F.coalesce("path", F.lit("")).alias("path"), value.alias("value")).where("abs(value) < double('inf')"))
        nested = level.where("kind LIKE 'OBJECT%' OR kind LIKE 'ARRAY%'").select("path", "v")
        if nested.isEmpty():
            break
        level = nested.lateralJoin(spark.tvf.variant_explode(F.col("v").outer())).select(
            below("path", F.coalesce("key", F.col("pos").cast("string"))).alias("path"), F.col("value").alias("v"))
    numbers = found[0]
    for more in found[1:]:
        numbers = numbers.unionByName(more)
    return numbers
