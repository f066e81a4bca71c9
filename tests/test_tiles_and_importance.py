"""Tiles cut from value counts, thresholds of scenarios, shuffled features and leakage controls, on rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from churnlens.operators import cleaning, evaluation, models as Mo, segments
from churnlens.plans import modeling


def _customers(n: int, seed: int = 3):
    """Few distinct charges, so that most tile borders fall between equal ones; some are missing."""
    draw = random.Random(seed)
    return [(f"k{draw.random():.12f}", draw.choice([None, 20.0, 20.0, 20.0, 35.5, 70.25, 99.0]), draw.randint(0, 1))
            for _ in range(n)]


@pytest.mark.parametrize("n", [0, 1, 7, 10, 203])
def test_charge_tiles_equal_a_sort_of_all_rows(spark, n):
    rows = _customers(n)
    got = segments.charge_deciles(spark.createDataFrame(rows, "customer_id string, monthly_charges double, churned int"))
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    expected, at = {}, 0
    for t in range(10):
        tile = ordered[at:at + n // 10 + (t < n % 10)]
        at += len(tile)
        if tile:
            known = [r[1] for r in tile if r[1] is not None]
            expected[t + 1] = (len(tile), min(known, default=None), max(known, default=None), sum(r[2] for r in tile) / len(tile),
                               sum(r[1] or 0 for r in tile if r[2]))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {t: pytest.approx(e) for t, e in expected.items()}


@pytest.mark.parametrize("n", [1, 9, 203])
def test_lift_tiles_equal_a_sort_of_all_rows(spark, n):
    rows = _customers(n, 4)
    got = evaluation.lift_gains(spark.createDataFrame(rows, "customer_id string, churn_probability double, churned int")).collect()
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    size = -(-n // 10)
    expected = {i // size + 1: ordered[i:i + size] for i in range(0, n, size)}
    assert {r.decile: (r.n, r.churners) for r in got} == {d: (len(t), sum(r[2] for r in t)) for d, t in expected.items()}


def test_codes_do_not_depend_on_how_the_vocabulary_travels(spark):
    df = spark.createDataFrame([("a", "x", None), ("b", "y", "é"), ("c", "x", "Z")], "customer_id string, p string, q string")
    one, two = (sorted(map(tuple, cleaning.dictionary_encode(df, ["p", "q"], broadcast_bytes=b).collect()), key=str) for b in (0, 10**6))
    assert one == two == sorted([("a", "p", "x", 0), ("b", "p", "y", 1), ("c", "p", "x", 0),
                                 ("a", "q", None, None), ("b", "q", "é", 1), ("c", "q", "Z", 0)], key=str)


@pytest.fixture(scope="module")
def told_by_one_feature(spark):
    """Charges tell the outcome, tenure is noise and the total never changes."""
    draw = random.Random(5)
    rows = [(f"c{i}", draw.randint(1, 72), 10.0 + 80 * (i % 2) + draw.random(), 5.0, i % 2) for i in range(400)]
    return spark.createDataFrame(rows, "customer_id string, tenure_months int, monthly_charges double, total_charges double, churned int")


def test_only_a_telling_feature_is_important(spark, told_by_one_feature):
    model = Mo.fit(told_by_one_feature, "logistic", features={
        "numeric": ("tenure_months", "monthly_charges", "total_charges"), "booleans": (), "categorical": ()})
    got = {r.feature: r for r in Mo.permutation_importance(model, told_by_one_feature, 4).collect()}
    assert {r.repeats for r in got.values()} == {4}
    assert got["monthly_charges"].importance_mean == pytest.approx(0.5, abs=0.1) and got["monthly_charges"].importance_sd > 0
    assert abs(got["tenure_months"].importance_mean) < 0.02 and got["total_charges"].importance_mean == 0


def test_importance_does_not_depend_on_the_size_of_a_pass(spark, told_by_one_feature):
    model = Mo.fit(told_by_one_feature, "logistic", features={
        "numeric": ("tenure_months", "monthly_charges"), "booleans": (), "categorical": ()})
    whole, single = ({r.feature: tuple(r[1:]) for r in Mo.permutation_importance(model, told_by_one_feature, 3, most_rows=n).collect()}
                     for n in (10**6, 800))
    assert whole == {f: pytest.approx(v, abs=1e-12) for f, v in single.items()}


def test_leakage_report_catches_a_column_that_holds_the_outcome(spark, small_dir):
    split = modeling._split_rows(spark, small_dir)
    clean = {r.check: r for r in modeling._leakage(spark, split, split).collect()}
    assert clean["id_overlap"].value == 0 and clean["best_single_feature_auc"].passed
    leaked = split.withColumn("total_charges", F.col("churned") * 1000.0 + 1)
    found = {r.check: r for r in modeling._leakage(spark, leaked, leaked).collect()}
    assert not found["best_single_feature_auc"].passed and not found["id_overlap"].all_passed


def test_leakage_report_catches_customers_on_both_sides(spark, small_dir):
    split = modeling._split_rows(spark, small_dir)
    twice = split.unionByName(split.filter("split = 'test'").limit(3).withColumn("split", F.lit("train")))
    found = {r.check: r for r in modeling._leakage(spark, twice, split).collect()}
    assert found["id_overlap"].value == 3 and not found["id_overlap"].passed
