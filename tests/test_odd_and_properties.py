"""Invariants on the odd tables (nulls, repeated rows and keys) and brute-force cross-checks."""

from __future__ import annotations

import itertools
import math
import os

import pytest

from churnlens.operators.evaluation import mann_whitney, ranking_summary
from churnlens.operators.quantiles import exact_quantiles
from churnlens.plans import analysis, modeling, quality, scoring
from churnlens.plans.common import staged
from support import data_root


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def test_odd_staging_has_unique_keys(spark, odd_dir):
    st = staged(spark, odd_dir)
    assert st.count() == st.select("customer_id").distinct().count()
    checks = {r["check"]: r["violations"] for r in quality.table_invariants(spark, odd_dir).collect()}
    assert checks["unique_key"] == 0 and checks["null_total"] == 0 and checks["score_range"] == 0


@pytest.mark.parametrize("job", [analysis.km_by_group, analysis.driver_ranking, scoring.lift_gains,
                                 scoring.campaign_scenarios, modeling.stratified_split, quality.data_audit])
def test_odd_tables_run(spark, odd_dir, job):
    assert job(spark, odd_dir).count() >= 0


def test_survival_never_rises(spark, sf_dir):
    rows = analysis.km_by_group(spark, sf_dir).collect()
    by_group = {}
    for r in sorted(rows, key=lambda r: (r["group"], r["t"])):
        by_group.setdefault(r["group"], []).append(r["survival"])
    for curve in by_group.values():
        assert all(b <= a + 1e-15 for a, b in zip(curve, curve[1:]))


def test_rank_test_against_pairs(spark):
    # Made-up values with heavy ties, compared against counting every pair.
    ones = [1.0, 2.0, 2.0, 3.5, 7.0, 7.0, 7.0, 9.0]
    zeros = [0.5, 2.0, 3.5, 3.5, 4.0, 7.0, 8.0, 10.0, 11.0, None]
    rows = [(v, 1) for v in ones] + [(v, 0) for v in zeros]
    df = spark.createDataFrame(rows, "x double, churned int")
    got = mann_whitney(df, ["x"]).first()
    z0 = [z for z in zeros if z is not None]
    u = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(ones, z0))
    n1, n0 = len(ones), len(z0)
    n = n1 + n0
    ties = {}
    for v in ones + z0:
        ties[v] = ties.get(v, 0) + 1
    tie = sum(t ** 3 - t for t in ties.values())
    sigma = math.sqrt(n1 * n0 / 12.0 * (n + 1 - tie / (n * (n - 1))))
    p = min(1.0, math.erfc((abs(u - n1 * n0 / 2) - 0.5) / sigma / math.sqrt(2)))
    assert got["u"] == pytest.approx(u)
    assert got["p_value"] == pytest.approx(p, rel=1e-9)
    assert got["effect"] == pytest.approx(abs(2 * u / (n1 * n0) - 1))


def test_auc_independent_of_partitioning(spark, sf_dir):
    from churnlens.plans.common import scored
    df = scored(spark, sf_dir).cache()
    a = ranking_summary(df.repartition(1)).first()["auc"]
    b = ranking_summary(df.repartition(13)).first()["auc"]
    assert a == pytest.approx(b, rel=1e-12)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10, 10, 10]], "x double")
    got = {r["q"]: r["value"] for r in exact_quantiles(df, ["x"], [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    assert got == {0.0: 1.0, 0.25: 2.5, 0.5: 4.0, 0.9: 10.0, 1.0: 10.0}
