"""Known answers and laws of the jobs over time. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from churnlens.operators import history as H
from churnlens.operators import models as Mo
from churnlens.operators.scoring import weekly_drift
from churnlens.operators.survival import lifetime_value
from churnlens.plans.common import staged

RECORD = "customer_id string, extracted_at timestamp, source_file string, contract string, monthly_charges double, churned int"


def at(day, hour=0, month=1):
    return dt.datetime(2026, month, day, hour)


def test_a_returning_value_starts_a_new_version(spark):
    rows = [("A", at(1), "f", "x", 10.0, 0), ("A", at(1, 5), "f", "x", 10.0, 0), ("A", at(2), "f", "y", 10.0, 0),
            ("A", at(4), "f", "x", 10.0, 0), ("A", at(4), "e", "z", 99.0, 1), ("A", at(9), "f", "x", None, 0),
            ("A", at(9, 1), "f", "x", None, 0), ("A", at(9, 1), "f", "x", None, 0), ("B", at(3), "f", None, None, 1)]
    found = H.customer_history(spark.createDataFrame(rows, RECORD).repartition(3)).orderBy("customer_id", "version").collect()
    assert list(map(tuple, found)) == [
        ("A", 1, at(1), at(2), "x", 10.0, 0, 2), ("A", 2, at(2), at(4), "y", 10.0, 0, 1), ("A", 3, at(4), at(9), "x", 10.0, 0, 1),
        ("A", 4, at(9), None, "x", None, 0, 2), ("B", 1, at(3), None, None, None, 1, 1)]


def test_versions_of_a_busy_key_equal_a_walk_through_its_records(spark):
    rng = random.Random(3)
    rows = [("T", at(1) + dt.timedelta(hours=rng.randint(0, 900)), f"f{rng.randint(0, 3)}", rng.choice("xy"),
             rng.choice([1.0, None]), rng.randint(0, 1)) for _ in range(700)]
    counted = {}
    for r in rows:
        key = (r[2], r[4] is not None, r[4] or 0, r[5], r[3])
        counted[r[1]] = max(counted.get(r[1], key), key)
    expected = []
    for when in sorted(counted):
        _, known, charge, churned, contract = counted[when]
        now = (contract, charge if known else None, churned)
        if not expected or expected[-1][1] != now:
            expected.append([when, now, 0])
        expected[-1][2] += 1
    found = H.customer_history(spark.createDataFrame(rows, RECORD)).orderBy("version").collect()
    assert [[r.valid_from, (r.contract, r.monthly_charges, r.churned), r.records] for r in found] == expected
    assert [r.valid_to for r in found] == [r.valid_from for r in found[1:]] + [None]


def test_months_count_customers_once_and_notice_gaps(spark):
    rows = [("A", at(1), "f", "x", 10.0, 0), ("A", at(20), "f", "x", 12.0, 1), ("A", at(20), "f", "x", 12.0, 1),
            ("B", at(5), "f", "x", None, 0), ("B", at(5, month=2), "f", "x", 7.0, 0), ("C", at(5, month=4), "f", "x", None, 1)]
    found = H.monthly_churn(spark.createDataFrame(rows, RECORD)).orderBy("month").collect()
    assert [(r.month.month, r.customers, r.churned, r.mrr, r.mrr_lost, r.rate_change) for r in found] == [
        (1, 2, 1, 12.0, 12.0, None), (2, 1, 0, 7.0, 0.0, -0.5), (4, 1, 1, 0.0, 0.0, None)]


def test_lifetimes_follow_the_curve_of_the_contract(spark):
    rows = [("a", "x", 0, 10.0, 0), ("b", "x", 71, 10.0, 0), ("c", "x", 72, 10.0, 0), ("d", "x", None, 10.0, 0), ("e", "x", 80, 1.0, 0),
            ("f", "x", 71, None, 0), ("g", "x", 10, 5.0, 1), ("h", None, 72, 3.0, 0)]
    found = {r.customer_id: r for r in lifetime_value(spark.createDataFrame(
        rows, "customer_id string, contract string, tenure_months int, monthly_charges double, churned int")).collect()}
    # Five customers of contract x reach month 10, and one of them leaves then, so four fifths stay from there on.
    assert found["a"].expected_months == pytest.approx(10 + 62 * 0.8) and found["a"].expected_revenue == pytest.approx(100 + 620 * 0.8)
    assert found["b"].expected_months == 1 and found["c"].expected_months == 0 and found["h"].expected_months == 0
    assert found["d"].expected_months is None and found["e"].expected_months is None and found["f"].expected_revenue is None
    assert "g" not in found


def test_drift_ignores_repeats_and_needs_the_week_before(spark):
    rows = [("A", "m", 0.3, at(5)), ("A", "m", 0.3, at(5)), ("A ", "m", 0.3, at(5)), ("B", "m", 1.0, at(11)), ("C", "m", 0.95, at(12)),
            ("D", "m", 0.3, at(26)), ("E", "m", 1.2, at(5)), ("F", "m", float("nan"), at(5)), ("G", "m", None, at(5))]
    schema = "customer_id string, model_name string, churn_probability double, scored_at timestamp"
    found = weekly_drift(spark.createDataFrame(rows, schema)).orderBy("week_start").collect()
    assert [(r.week_start.day, r.scores, r.previous_scores) for r in found] == [(5, 2, 0), (12, 1, 2), (26, 1, 0)]
    shares = [([0.5] * 3 + [1.5] + [0.5] * 5 + [1.5], 7), ([0.5] * 9 + [1.5], 6)]
    import math
    a, b = ([x / total for x in counts] for counts, total in reversed(shares))
    assert found[1].psi == pytest.approx(sum((x - y) * math.log(x / y) for x, y in zip(a, b)))
    assert found[0].psi is None and found[2].psi is None


def test_later_months_leave_earlier_results_alone(spark, small_dir):
    month = F.add_months(F.lit(dt.date(2026, 1, 1)), F.pmod(F.xxhash64("customer_id"), F.lit(3)).cast("int"))
    data = staged(spark, small_dir).withColumn("month", month).checkpoint()
    changed = data.withColumn("churned", F.when(F.col("month") == dt.date(2026, 3, 1), 1 - F.col("churned")).otherwise(F.col("churned")))
    one, two = ({r.month.month: r for r in Mo.validate_over_time(d, "month").collect()} for d in (data, changed))
    assert set(one) == {2, 3} and one[2].roc_auc == pytest.approx(two[2].roc_auc, abs=1e-6) and one[2].brier == pytest.approx(two[2].brier, abs=1e-6)
    assert one[3].roc_auc == pytest.approx(1 - two[3].roc_auc, abs=1e-6) and one[2].roc_auc > 0.7
    assert one[3].n_train == data.where("month < date'2026-03-01'").count() and one[3].n_test == data.where("month = date'2026-03-01'").count()
    blind = Mo.validate_over_time(data.withColumn("churned", F.lit(0)), "month").collect()
    assert len(blind) == 2 and all(r.roc_auc is None and r.brier is None and r.churn_rate == 0 for r in blind)
