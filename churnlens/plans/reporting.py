"""Publishing jobs: CSV and BI exports, curve JSON, the metrics table, its JSON form and number tracing."""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import config as C
from churnlens.operators import drivers as D
from churnlens.operators import segments as S
from churnlens.operators import survival as V
from churnlens.operators import tracing as N
from churnlens.operators.evaluation import lift_gains
from churnlens.plans.common import scored, staged
from churnlens.plans.scoring import attach_scores
from churnlens.session import checkpoint_dir, output_dir, run_dir
from churnlens.sources import documents, sinks
from churnlens.sources.tables import FACTS, REPORTS, read_table

SEGMENT_SCHEMA = T.StructType([
    T.StructField("dimension", T.StringType()), T.StructField("segment", T.StringType()),
    T.StructField("customers", T.LongType()), T.StructField("churned", T.LongType()),
    T.StructField("churn_rate", T.DoubleType()), T.StructField("mrr", T.DoubleType()),
    T.StructField("mrr_lost", T.DoubleType()), T.StructField("share_of_mrr_lost", T.DoubleType()),
    T.StructField("rank_in_dimension", T.IntegerType())])


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the headline KPIs and the segment table as headed CSV; return the segment table read back."""
    st = staged(spark, folder)
    out = run_dir(spark, "csv")
    sinks.write_csv(S.headline_kpis(st), f"{out}/headline_kpis")
    sinks.write_csv(S.churn_by_segment(st), f"{out}/churn_by_segment")
    return sinks.read_csv(spark, f"{out}/churn_by_segment", SEGMENT_SCHEMA)


def bi_export(spark: SparkSession, folder: str) -> DataFrame:
    """Five BI datasets written under the output folder, with a manifest of their row counts."""
    st = staged(spark, folder)
    datasets = {
        "scored_customers": attach_scores(spark, folder),
        "segments": S.segment_wilson(st),
        "drivers": D.driver_ranking(st),
        "lift": lift_gains(scored(spark, folder)),
        "survival": V.km_by_group(st),
    }
    return sinks.export_datasets(spark, datasets, run_dir(spark, "bi"))


def curve_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Survival curves nested into JSON arrays per group, written and flattened back."""
    path = run_dir(spark, "km_curves_json")
    sinks.write_curves_json(V.km_by_group(staged(spark, folder)), path)
    return sinks.read_curves_json(spark, path)


def _metrics_root(spark: SparkSession, folder: str) -> str:
    """Each input has a metrics table of its own."""
    return f"{output_dir(spark)}/metrics/{sha256(folder.encode()).hexdigest()[:16]}"


def facts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current metrics table: latest write per (section, path), normalised, written per section."""
    return sinks.upsert_sections(sinks.current_facts(read_table(spark, folder, FACTS)), _metrics_root(spark, folder))


def json_numeric_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Current facts nested as one JSON document per section and read back as numeric leaves."""
    path = run_dir(spark, "facts_json")
    sinks.write_facts_json(sinks.current_facts(read_table(spark, folder, FACTS)), path)
    return sinks.numeric_leaves(spark, path)


def results_document(spark: SparkSession, folder: str) -> DataFrame:
    """Headline, segment and survival results published as one nested JSON document; returns every number in it."""
    st = staged(spark, folder)
    headline = documents.normalised(S.headline_kpis(st))
    curves = documents.normalised(V.km_by_group(st).select("group", "t", "survival")).groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("t", "survival"))).alias("points"))
    path = run_dir(spark, "results_document")
    documents.write_document({
        "headline": headline.select(F.struct(*headline.columns).alias("value")),
        "segments": documents.as_list(documents.normalised(S.churn_by_segment(st))),
        "survival": documents.as_list(curves.select("group", F.col("points.t").alias("timeline"), "points.survival")),
    }, path)
    return documents.numbers_in(spark.read.text(path, wholetext=True))


def strip_markup(spark: SparkSession, folder: str) -> DataFrame:
    """Report documents reduced to plain text."""
    docs = read_table(spark, folder, REPORTS)
    return N.strip_markup(docs).select("doc_id", "path", "doc_format", "text")


def extract_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every number token of the report documents with line, value and decimal places."""
    return N.extract_numbers(read_table(spark, folder, REPORTS))


def untraceable_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Published numbers that match no current fact."""
    tokens = N.extract_numbers(read_table(spark, folder, REPORTS))
    facts = sinks.current_facts(read_table(spark, folder, FACTS))
    return N.untraceable_numbers(tokens, facts)


def number_trace_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: numbers, untraceable numbers and the gate verdict (passes only when none is untraceable)."""
    docs = read_table(spark, folder, REPORTS)
    checkpoint_dir(spark)
    tokens = N.extract_numbers(docs).drop("context").checkpoint()
    bad = N.untraceable_numbers(tokens, sinks.current_facts(read_table(spark, folder, FACTS)))
    counts = tokens.groupBy("doc_id").agg(F.count(F.lit(1)).alias("numbers"))
    bad_counts = bad.groupBy("doc_id").agg(F.count(F.lit(1)).alias("untraceable"))
    per_doc = (docs.select("doc_id", "path").join(counts, "doc_id", "left").join(bad_counts, "doc_id", "left")
               .fillna(0, ["numbers", "untraceable"]))
    from pyspark.sql import Window
    total_bad = F.sum("untraceable").over(Window.partitionBy())
    return per_doc.select("doc_id", "path", F.col("numbers").cast("long"), F.col("untraceable").cast("long"),
                          (F.col("untraceable") == 0).alias("passed"), (total_bad == 0).alias("gate_passed"))


def trace_allowlist(spark: SparkSession, folder: str, allowed: Mapping[float, str] = C.ALLOWED_NUMBERS) -> DataFrame:
    """The number-trace gate with numbers that need no recorded fact, and which of these no report uses any more."""
    tokens = N.extract_numbers(read_table(spark, folder, REPORTS))
    return N.allowlist_use(N.untraceable_numbers(tokens, sinks.current_facts(read_table(spark, folder, FACTS))), allowed)


def analysis_facts(st: DataFrame) -> DataFrame:
    """The analysis results as (section, path, value) metric rows."""
    kpi = S.headline_kpis(st)
    kpi_cols = [c for c in kpi.columns]
    k = kpi.select(F.inline(F.array(*[F.struct(F.lit(f"analysis.kpis.{c}").alias("path"),
                                               F.col(c).cast("double").alias("value")) for c in kpi_cols])))
    seg = S.segment_wilson(st).select(
        F.concat_ws(".", F.lit("analysis.segments"), "dimension", F.coalesce("segment", F.lit("null")),
                    F.lit("churn_rate")).alias("path"), F.col("churn_rate").alias("value"))
    drv = D.driver_ranking(st).select(F.concat(F.lit("analysis.drivers."), "feature", F.lit(".effect")).alias("path"),
                                      F.col("effect").alias("value"))
    pv = D.driver_ranking(st).select(F.concat(F.lit("analysis.drivers."), "feature", F.lit(".p_value")).alias("path"),
                                     F.col("p_value").alias("value"))
    km = V.km_checkpoints(V.km_by_group(st)).select(
        F.concat(F.lit("analysis.survival."), F.col("group"), F.lit(".month_"), F.col("checkpoint").cast("string"))
        .alias("path"), F.col("survival").alias("value"))
    lr = V.logrank_test(st).select(F.lit("analysis.survival.logrank_statistic").alias("path"),
                                   F.col("statistic").alias("value"))
    rows = k.unionByName(seg).unionByName(drv).unionByName(pv).unionByName(km).unionByName(lr)
    return rows.select(F.lit("analysis").alias("section"), "path", "value")


def analysis_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Whole analysis job: KPIs, segment rates, drivers and survival recorded in the metrics table."""
    from churnlens.functions.numeric import round_normalised
    rows = analysis_facts(staged(spark, folder)).select(
        "section", "path", round_normalised("value").alias("value"), F.current_timestamp().alias("recorded_at"))
    return sinks.upsert_sections(rows, _metrics_root(spark, folder)).filter(F.col("section") == "analysis")


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

FACTS_UPSERT_SQL = """
WITH cur AS (SELECT section, path, arg_max(value, (recorded_at, fact_id)) AS v, max(recorded_at) AS recorded_at
             FROM fact_values GROUP BY 1, 2)
SELECT section, path,
       CASE WHEN v IS NULL OR isnan(v) OR isinf(v) THEN NULL
            WHEN abs(v) >= 100 THEN round_even(v, 2)
            ELSE CAST(printf('%.6g', v) AS DOUBLE) END AS value, recorded_at
FROM cur"""

JSON_NUMERIC_LEAVES_SQL = ("SELECT section, path, value FROM (" + FACTS_UPSERT_SQL +
                           ") WHERE value IS NOT NULL")
