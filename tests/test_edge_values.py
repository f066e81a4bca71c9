"""Cases in which a group lacks churners, charges or one of the two classes, and numbers in marked-up text."""

from __future__ import annotations

from churnlens.operators.evaluation import mann_whitney
from churnlens.operators.segments import churn_by_segment
from churnlens.plans.scoring import scores_merge


def test_a_segment_without_churners_lost_nothing(spark):
    rows = spark.createDataFrame([("a", 1, 10.0), ("b", 0, 20.0)], "contract string, churned int, monthly_charges double")
    found = {r.segment: (r.mrr_lost, r.share_of_mrr_lost) for r in churn_by_segment(rows, ["contract"]).collect()}
    assert found == {"a": (10.0, 1.0), "b": (0.0, 0.0)}


def test_rank_test_without_churners_is_null(spark):
    row = mann_whitney(spark.createDataFrame([(0, 1.0), (0, 2.0)], "churned int, x double"), ["x"]).first()
    assert (row.p_value, row.effect, row.direction) == (None, None, None)


def test_merged_scores_of_two_inputs_stay_apart(spark, small_dir, sf_dir):
    first = scores_merge(spark, small_dir)
    before = first.count()
    assert scores_merge(spark, sf_dir).count() > before
    assert scores_merge(spark, small_dir).count() == before == first.count()
