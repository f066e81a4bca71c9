"""Laws of the modelling jobs, on a small input and with small ensembles."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnlens.operators import models as Mo
from churnlens.operators.sampling import feature_overlap, stratified_folds
from churnlens.plans import analysis, modeling, reporting
from churnlens.plans.common import staged

SMALL = Mo.ModelSettings(trees=10, tree_depth=4, boost_rounds=3)


@pytest.mark.parametrize("job", [modeling.fit_random_forest, modeling.fit_gradient_boosting])
def test_tree_importances_share_one_whole(spark, small_dir, job):
    rows = job(spark, small_dir, SMALL).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1) and min(r.importance for r in rows) >= 0
    assert 0.6 < rows[0].test_auc < 1


def test_forest_trees_grow_until_their_leaves_are_small(spark, small_dir):
    trees = Mo.fit(staged(spark, small_dir), "random_forest", Mo.ModelSettings(trees=5)).model.trees
    assert 10 < max(t.depth for t in trees) < 30


def test_a_fold_is_scored_without_its_own_labels(spark, small_dir):
    data = stratified_folds(staged(spark, small_dir)).checkpoint()
    flipped = data.withColumn("churned", F.when(F.col("fold") == 0, 1 - F.col("churned")).otherwise(F.col("churned")))
    one, two = ({r.customer_id: r.churn_probability for r in Mo.fold_predictions(d, "logistic").where("fold = 0").collect()}
                for d in (data, flipped))
    assert one and one == pytest.approx(two, abs=1e-6)


def test_odds_ratios_mark_both_ends(spark, small_dir):
    rows = sorted(modeling.odds_ratios(spark, small_dir).collect(), key=lambda r: r.odds_ratio)
    assert [r.extreme for r in rows] == ["bottom"] * 5 + [None] * (len(rows) - 10) + ["top"] * 5
    assert all(math.isfinite(r.odds_ratio) and r.odds_ratio > 0 for r in rows)


def test_encoded_numbers_are_standardised_and_levels_exclude_each_other(spark, small_dir):
    long = modeling.feature_matrix(spark, small_dir)
    stats = long.where("feature_name like 'num%'").groupBy("feature_name").agg(F.avg("value"), F.stddev_pop("value")).collect()
    assert stats and all(r[1] == pytest.approx(0, abs=1e-9) and r[2] == pytest.approx(1) for r in stats)
    assert long.where("feature_name like 'cat__contract%'").groupBy("customer_id").agg(F.sum("value").alias("n")).where("n > 1").count() == 0


def test_top_drivers_lead_the_ranking(spark, small_dir):
    ranking = analysis.driver_ranking(spark, small_dir).orderBy("rank").collect()
    effects = [r.effect for r in ranking]
    assert effects == sorted(effects, reverse=True) and [r.rank for r in ranking] == list(range(1, len(ranking) + 1))
    top = analysis.top_drivers(spark, small_dir).orderBy("rank").collect()
    assert [r.feature for r in top] == [r.feature for r in ranking[:10]]
    assert top[0].significant == sum(r.significant_bonferroni for r in ranking)


def test_manifest_counts_the_written_rows(spark, small_dir):
    rows = reporting.bi_export(spark, small_dir).collect()
    assert {r.dataset for r in rows} == {"scored_customers", "segments", "drivers", "lift", "survival"}
    assert all(spark.read.parquet(r.path).count() == r.rows > 0 for r in rows)


def test_partitions_of_a_fit_grow_with_the_rows_and_not_below_the_cores():
    from churnlens.operators.models import fit_partitions
    assert [fit_partitions(n, 12) for n in (0, 5_000, 6_000_000, 94_000_000)] == [12, 12, 12, 188]
    assert [fit_partitions(n, 12, 20) for n in (0, 500_000, 500_001)] == [1, 1, 2]


def test_a_logistic_fit_reads_rows_where_they_are(spark, small_dir, monkeypatch):
    rows = staged(spark, small_dir)

    def moved(*_):
        raise AssertionError("training rows were shuffled or cached")

    for step in ("repartition", "cache"):
        monkeypatch.setattr(type(rows), step, moved)
    assert len(Mo.fit(rows, "logistic_balanced").model.coefficients) > 20


def test_rows_of_one_class_only_are_all_scored_as_that_class(spark, small_dir):
    rows = staged(spark, small_dir).where("churned = 1")
    assert {r.churn_probability for r in Mo.fit(rows, "logistic").score(rows).collect()} == {1.0}


def test_equal_features_are_counted_without_moving_their_values(spark):
    split = spark.createDataFrame([("train", None, 0.0), ("train", None, 0.0), ("train", "a", 1.5), ("test", None, -0.0),
                                   ("test", "a", None), ("test", "a", 1.5), ("test", "a", 1.5)], "split string, kind string, amount double")
    found = feature_overlap(split, ["kind", "amount"])
    assert [tuple(r) for r in found.collect()] == [(4, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and "hashpartitioning(kind" not in plan
