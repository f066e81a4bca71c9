"""Model fits against a direct solver, and round trips of the sinks."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import models as Mo
from churnlens.plans import reporting


def _newton_logistic(x, y, c=1.0, w=None):
    """Minimise sum w*logloss + ||beta||^2/(2c) with an unpenalised intercept, by Newton steps."""
    n, k = x.shape
    w = np.ones(n) if w is None else w
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(k + 1)
    pen = np.eye(k + 1) / c
    pen[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + pen @ beta
        hess = xa.T @ (xa * (w * p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


@pytest.mark.parametrize("balanced", [False, True])
def test_logistic_matches_direct_solver(spark, balanced):
    rng = np.random.default_rng(7)
    n = 600
    rows = []
    for i in range(n):
        t = int(rng.integers(0, 72))
        m = float(np.round(rng.uniform(20, 110), 2))
        contract = ["Month-to-month", "One year", "Two year"][int(rng.integers(0, 3))]
        logit = 0.8 - 0.04 * t + 0.01 * m + (1.0 if contract == "Month-to-month" else -0.5)
        y = int(rng.uniform() < 1 / (1 + np.exp(-logit)))
        rows.append((f"c{i}", t, m, contract, bool(rng.integers(0, 2)), y))
    df = spark.createDataFrame(rows, "customer_id string, tenure_months int, monthly_charges double, "
                                     "contract string, is_senior boolean, churned int")
    feats = {"numeric": ("tenure_months", "monthly_charges"), "booleans": ("is_senior",),
             "categorical": ("contract",)}
    name = "logistic_balanced" if balanced else "logistic"
    fitted = Mo.fit(df, name, Mo.DEFAULT_SETTINGS, feats)
    got = {r["feature_name"]: r["coefficient"] for r in Mo.coefficients(fitted).collect()}
    enc = fitted.encoder
    x = np.array([[(r[1] - enc.means["tenure_months"]) / enc.sds["tenure_months"],
                   (r[2] - enc.means["monthly_charges"]) / enc.sds["monthly_charges"],
                   float(r[4])] + [1.0 if r[3] == lv else 0.0 for lv in enc.levels["contract"]] for r in rows])
    y = np.array([r[5] for r in rows], dtype=float)
    w = None
    if balanced:
        pos = y.sum()
        w = np.where(y == 1, n / (2 * pos), n / (2 * (n - pos)))
    beta = _newton_logistic(x, y, 1.0, w)
    names = enc.names() + ["(intercept)"]
    for nm, b in zip(names, beta):
        assert got[nm] == pytest.approx(b, rel=1e-3, abs=1e-4), nm


def test_json_leaves_equal_current_facts(spark, sf_dir):
    leaves = reporting.json_numeric_leaves(spark, sf_dir)
    facts = reporting.facts_upsert(spark, sf_dir).filter(F.col("value").isNotNull()).select(
        "section", "path", "value")
    assert leaves.exceptAll(facts).count() == 0 and facts.exceptAll(leaves).count() == 0


def test_facts_upsert_is_idempotent_and_keeps_other_sections(spark, sf_dir):
    first = reporting.facts_upsert(spark, sf_dir).collect()
    again = reporting.facts_upsert(spark, sf_dir).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    before = {r["section"] for r in first}
    reporting.analysis_publish(spark, sf_dir)
    after = {r["section"] for r in spark.read.parquet(
        os.path.join(spark.conf.get("churnlens.output.dir"), "metrics")).select("section").distinct().collect()}
    assert before <= after


def test_curve_json_round_trip_pairs(spark, sf_dir):
    from churnlens.plans import analysis
    back = reporting.curve_json_roundtrip(spark, sf_dir).select("group", "t")
    curve = analysis.km_by_group(spark, sf_dir).select("group", "t")
    assert back.exceptAll(curve).count() == 0 and curve.exceptAll(back).count() == 0
