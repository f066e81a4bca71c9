"""Sinks and round trips: headed CSV, curve JSON, BI exports and the section-partitioned metrics table.

Every writer is a distributed DataFrame write; nothing is collected to the
driver except row counts for manifests and schema metadata.
"""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.numeric import round_normalised
from churnlens.session import complete_versions

METRIC_COLUMNS = ("section", "path", "value", "recorded_at")


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV that keeps leading and trailing spaces in text."""
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV with a declared schema, spaces preserved."""
    return (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("mode", "FAILFAST").schema(schema).csv(path))


def write_curves_json(curve: DataFrame, path: str, group: str = "group", decimals: int = 5) -> None:
    """One JSON record per group: time-ordered timeline and survival (rounded half-even) arrays."""
    nested = curve.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct("t", F.bround("survival", decimals).alias("s")))).alias("__c"))
    nested.select(group, F.col("__c.t").alias("timeline"), F.col("__c.s").alias("survival")).write.mode(
        "overwrite").json(path)


def read_curves_json(spark: SparkSession, path: str, group: str = "group") -> DataFrame:
    """Flatten curve records back to one row per (group, t)."""
    schema = T.StructType([T.StructField(group, T.StringType()),
                           T.StructField("timeline", T.ArrayType(T.IntegerType())),
                           T.StructField("survival", T.ArrayType(T.DoubleType()))])
    d = spark.read.schema(schema).json(path)
    return d.select(group, F.inline(F.arrays_zip(F.col("timeline").alias("t"), F.col("survival").alias("survival"))))


def export_datasets(spark: SparkSession, datasets: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each dataset to ``folder/<name>`` as Parquet and return (and write) the manifest."""
    rows = []
    for name, df in datasets.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    manifest = spark.createDataFrame(rows, "dataset string, rows bigint, path string")
    manifest.coalesce(1).write.mode("overwrite").json(f"{folder.rstrip('/')}/_manifest")
    return manifest


def current_facts(writes: DataFrame) -> DataFrame:
    """Latest write per (section, path) (ties: greatest fact_id), value normalised for publication."""
    best = writes.groupBy("section", "path").agg(
        F.max(F.struct("recorded_at", "fact_id", "value")).alias("__b"))
    return best.select("section", "path", round_normalised(F.col("__b.value")).alias("value"),
                       F.col("__b.recorded_at").alias("recorded_at"))


def upsert_sections(facts: DataFrame, root: str) -> DataFrame:
    """Replace the sections present in `facts`, leave every other section as it was, and return the whole table.

    Each write goes to a folder of its own, and a new version of the table names
    the write that each section now comes from. Tables returned earlier keep
    their version and stay readable, and a run that breaks off changes nothing.
    """
    spark, write = facts.sparkSession, f"w{uuid4().hex}"
    facts.select(*METRIC_COLUMNS).write.partitionBy("section").parquet(f"{root}/data/write={write}")
    current = _written(spark, root, [write]).select("section", "write").distinct()
    # Readers of the whole folder skip names that begin with an underscore; older tables have their versions in the other folder.
    versions = complete_versions(spark, f"{root}/versions") + complete_versions(spark, f"{root}/_versions")
    if versions:
        current = spark.read.parquet(versions[-1]).join(current, "section", "left_anti").unionByName(current)
    version = f"{root}/_versions/v{len(versions):09d}-{uuid4()}"
    current.write.parquet(version)
    return read_metrics(spark, root, version)


def _written(spark: SparkSession, root: str, writes: list[str]) -> DataFrame:
    return (spark.read.schema("path string, value double, recorded_at timestamp, section string, write string")
            .option("basePath", f"{root}/data").parquet(*[f"{root}/data/write={w}" for w in writes]))


def read_metrics(spark: SparkSession, root: str, version: str) -> DataFrame:
    """One version of a metrics table; it lists one write for each section."""
    sections = spark.read.parquet(version)
    writes = [r["write"] for r in sections.select("write").distinct().collect()]
    return _written(spark, root, writes).join(F.broadcast(sections), ["section", "write"]).select(*METRIC_COLUMNS)


def _json_value(v) -> F.Column:
    return F.when(v.isNull(), F.lit("null")).otherwise(v.cast("string"))


def facts_json(facts: DataFrame) -> DataFrame:
    """(section, doc): one JSON object per section, nested by the dot-separated path.

    Paths are sorted, then folded once: braces close back to the common prefix
    with the previous path and open for the new keys, so nesting depth is
    unbounded and no per-level grouping is needed.
    """
    items = facts.groupBy("section").agg(F.array_sort(F.collect_list(F.struct(
        F.split("path", r"\.").alias("k"), _json_value(F.col("value")).alias("v")))).alias("__items"))

    def quote(k):
        return F.concat(F.lit('"'), F.regexp_replace(k, r'(["\\])', r'\\$1'), F.lit('"'))

    def step(acc, e):
        prev, cur = acc["prev"], e["k"]
        n_prev, n_cur = F.size(prev), F.size(cur)
        limit = F.least(n_prev, n_cur) - 1
        common = F.aggregate(
            F.when(limit >= 1, F.sequence(F.lit(1), limit)).otherwise(F.array().cast("array<int>")),
            F.struct(F.lit(0).alias("n"), F.lit(True).alias("eq")),
            lambda a, i: F.struct(
                F.when(a["eq"] & (F.element_at(prev, i) == F.element_at(cur, i)), a["n"] + 1)
                .otherwise(a["n"]).alias("n"),
                (a["eq"] & (F.element_at(prev, i) == F.element_at(cur, i))).alias("eq")),
            lambda a: a["n"])
        close = F.when(n_prev > 0, F.repeat(F.lit("}"), n_prev - 1 - common)).otherwise(F.lit(""))
        sep = F.when(n_prev > 0, F.lit(",")).otherwise(F.lit(""))
        opens = F.array_join(F.transform(F.slice(cur, common + 1, F.greatest(n_cur - 1 - common, F.lit(0))),
                                         lambda k: F.concat(quote(k), F.lit(":{"))), "")
        leaf = F.concat(quote(F.element_at(cur, -1)), F.lit(":"), e["v"])
        return F.struct(F.concat(acc["out"], close, sep, opens, leaf).alias("out"), cur.alias("prev"))

    init = F.struct(F.lit("").alias("out"), F.array().cast("array<string>").alias("prev"))
    doc = F.aggregate("__items", init, step,
                      lambda acc: F.concat(F.lit("{"), acc["out"],
                                           F.repeat(F.lit("}"), F.greatest(F.size(acc["prev"]) - 1, F.lit(0))),
                                           F.lit("}")))
    return items.select("section", doc.alias("doc"))


def numeric_leaves(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON documents back and return every finite numeric leaf as (section, path, value).

    Spark infers one schema across documents; the driver walks that schema
    (metadata only) to build one projection per numeric leaf, and booleans,
    strings and nulls are skipped.
    """
    d = spark.read.json(path)
    leaves = []

    def walk(dt, prefix):
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                walk(f.dataType, prefix + [f.name])
        elif isinstance(dt, (T.LongType, T.IntegerType, T.DoubleType, T.DecimalType, T.FloatType)):
            leaves.append(prefix)

    walk(d.schema["doc"].dataType, [])
    if not leaves:
        return spark.createDataFrame([], "section string, path string, value double")
    cols = F.array(*[F.struct(F.lit(".".join(p)).alias("path"),
                              F.col("doc." + ".".join(f"`{k}`" for k in p)).cast("double").alias("value"))
                     for p in leaves])
    out = d.select("section", F.explode(cols).alias("__l")).select("section", "__l.path", "__l.value")
    return out.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def write_facts_json(facts: DataFrame, path: str) -> None:
    """Write one JSON line per section: {"section": ..., "doc": {...nested facts...}}."""
    docs = facts_json(facts)
    (docs.select(F.concat(F.lit('{"section":"'), F.regexp_replace("section", r'(["\\])', r'\\$1'),
                          F.lit('","doc":'), F.col("doc"), F.lit("}")).alias("value"))
     .write.mode("overwrite").text(path))

