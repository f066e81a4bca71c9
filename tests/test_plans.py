"""Physical plans: no Python UDF on customer rows, filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from churnlens.operators.cleaning import stage_customers
from churnlens.plans import analysis, quality, reporting, scoring
from churnlens.plans.common import raw_extract, staged


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
                                 scoring.roc_auc, scoring.threshold_curve, scoring.campaign_scenarios,
                                 analysis.driver_ranking, analysis.km_by_group, quality.audit_checks])
def test_no_python_udf(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_combines_before_the_shuffle(spark, sf_dir):
    plan = _plan(stage_customers(raw_extract(spark, sf_dir)))
    assert plan.count("SortAggregate") >= 2 or plan.count("HashAggregate") >= 2


def test_reused_staged_copy_equals_fresh_staging(spark, small_dir):
    first, again = staged(spark, small_dir), staged(spark, small_dir)
    assert first.inputFiles() == again.inputFiles()
    fresh = stage_customers(raw_extract(spark, small_dir))
    assert [(f.name, f.dataType) for f in first.schema] == [(f.name, f.dataType) for f in fresh.schema]
    assert first.exceptAll(fresh).count() == 0 and fresh.exceptAll(first).count() == 0


def test_changed_extract_is_staged_again(spark, small_dir, tmp_path):
    raw = raw_extract(spark, small_dir)
    folder = str(tmp_path)
    raw.write.parquet(f"{folder}/subscriber_extract.parquet")
    before = staged(spark, folder).count()
    raw.limit(10).write.mode("overwrite").parquet(f"{folder}/subscriber_extract.parquet")
    after = staged(spark, folder)
    assert after.count() == stage_customers(raw_extract(spark, folder)).count() <= 10 < before


def test_published_tables_answer_sql(spark, small_dir):
    listing = {r["table_name"]: r for r in quality.publish_tables(spark, small_dir).collect()}
    assert set(listing) == {"staged_customers", "current_scores", "scored_customers"}
    n = spark.sql("SELECT COUNT(*) AS n FROM staged_customers").first()["n"]
    assert n == listing["staged_customers"]["rows"] == staged(spark, small_dir).count()
    joined = spark.sql("SELECT COUNT(*) AS n FROM scored_customers s JOIN staged_customers c USING (customer_id)")
    assert joined.first()["n"] == listing["scored_customers"]["rows"]


@pytest.mark.parametrize("job", [quality.warehouse_stage, scoring.score_table, reporting.csv_export,
                                 reporting.curve_json_roundtrip])
def test_a_later_run_leaves_earlier_results_readable(spark, small_dir, sf_dir, job):
    first = job(spark, small_dir)
    rows = first.count()
    job(spark, sf_dir)
    assert first.count() == rows == job(spark, small_dir).count()
