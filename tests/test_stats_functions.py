"""Statistical column functions against closed forms and published figures."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnlens.functions.stats import chi2_sf, erfc, wilson_bounds
from churnlens.operators.drivers import chi_square


def test_erfc_relative_accuracy(spark):
    xs = [-3.0, -1.0, -0.2, 0.0, 1e-8, 0.3, 1.0, 2.0, 2.49, 2.51, 3.0, 5.0, 10.0, 20.0, 26.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = {r["x"]: r["y"] for r in df.select("x", erfc(F.col("x")).alias("y")).collect()}
    for x in xs:
        want = math.erfc(x)
        assert got[x] == pytest.approx(want, rel=1e-10, abs=0 if want > 0 else 1e-300)


@pytest.mark.parametrize("stat,dof", [(0.5, 1), (3.2, 2), (7.8, 3), (12.0, 4), (30.0, 7), (100.0, 10)])
def test_chi2_sf_matches_series(spark, stat, dof):
    # Regularised upper incomplete gamma Q(dof/2, stat/2) by a direct series in Python.
    a, x = dof / 2.0, stat / 2.0
    term, total, k = 1.0 / a, 1.0 / a, 1
    while term > 1e-18 * total:
        term *= x / (a + k)
        total += term
        k += 1
    lower = math.exp(-x + a * math.log(x) - math.lgamma(a)) * total
    want = 1.0 - lower
    got = spark.range(1).select(chi2_sf(F.lit(stat), F.lit(dof)).alias("p")).first()["p"]
    assert got == pytest.approx(want, rel=1e-9)


def test_wilson_published_interval(spark):
    row = spark.range(1).select(*[c.alias(n) for c, n in zip(wilson_bounds(F.lit(1655), F.lit(3875)),
                                                                  ("lo", "hi"))]).first()
    assert row["lo"] == pytest.approx(0.4116019532373783, rel=1e-12)
    assert row["hi"] == pytest.approx(0.4427359963802429, rel=1e-12)


def test_wilson_empty_is_null(spark):
    row = spark.range(1).select(*wilson_bounds(F.lit(0), F.lit(0))).first()
    assert row[0] is None and row[1] is None


def _table(spark, feature, pairs):
    rows = [(feature, f"l{i}", n - k, k) for i, (k, n) in enumerate(pairs)]
    return spark.createDataFrame(rows, "feature string, level string, retained bigint, churned bigint")


@pytest.mark.parametrize("pairs,chi2,p,v", [
    ([(939, 3488), (930, 3555)], 0.5223665034, 0.4698339411, 0.0086120951),
    ([(1655, 3875), (166, 1473), (48, 1695)], 1184.5965720838, 5.8630383e-258, 0.4101156966),
    ([(258, 1544), (232, 1522), (1071, 2365), (308, 1612)], 648.1423274814, 3.6823547e-140, 0.3033586256),
])
def test_chi_square_published_drivers(spark, pairs, chi2, p, v):
    row = chi_square(_table(spark, "f", pairs)).first()
    assert row["chi2"] == pytest.approx(chi2, rel=1e-9)
    assert row["p_value"] == pytest.approx(p, rel=1e-6)
    assert row["cramers_v"] == pytest.approx(v, rel=1e-8)


def test_chi_square_single_level(spark):
    row = chi_square(_table(spark, "f", [(10, 40)])).first()
    assert (row["chi2"], row["p_value"], row["cramers_v"]) == (0.0, 1.0, 0.0)
