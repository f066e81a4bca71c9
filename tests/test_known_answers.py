"""Known answers and edge rows for cleaning, evaluation, campaign, survival and tracing operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from churnlens.operators import evaluation as E
from churnlens.operators import survival as V
from churnlens.operators.cleaning import stage_customers
from churnlens.operators.sampling import stratified_folds, stratified_split
from churnlens.operators.scoring import attach_scores, current_scores, score_table
from churnlens.operators.segments import charge_deciles, outcome_histogram, rate_pivot, segment_drilldown

BASE = {"customerID": "0001-AAAAA", "gender": "Female", "SeniorCitizen": "0", "Partner": "Yes",
        "Dependents": "No", "tenure": "10", "PhoneService": "Yes", "MultipleLines": "No",
        "InternetService": "DSL", "OnlineSecurity": "Yes", "OnlineBackup": "No", "DeviceProtection": "No",
        "TechSupport": "Yes", "StreamingTV": "No", "StreamingMovies": "No", "Contract": "One year",
        "PaperlessBilling": "Yes", "PaymentMethod": "Mailed check", "MonthlyCharges": "50.00",
        "TotalCharges": "500.00", "Churn": "No", "extracted_at": dt.datetime(2026, 3, 1),
        "source_file": "landing/a.csv"}


def scored_rows(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, churned int, churn_probability double, "
                                       "monthly_charges double")


def test_auc_and_average_precision_small_case(spark):
    df = scored_rows(spark, [("a", 0, 0.1, 1.0), ("b", 0, 0.4, 1.0), ("c", 1, 0.35, 1.0), ("d", 1, 0.8, 1.0)])
    row = E.ranking_summary(df).first()
    assert row["auc"] == pytest.approx(0.75)
    assert row["average_precision"] == pytest.approx(5 / 6)


def test_auc_ties_and_single_class(spark):
    ties = scored_rows(spark, [("a", 0, 0.3, 1.0), ("b", 1, 0.3, 1.0), ("c", 1, 0.3, 1.0)])
    assert E.ranking_summary(ties).first()["auc"] == pytest.approx(0.5)
    one = scored_rows(spark, [("a", 1, 0.3, 1.0), ("b", 1, 0.6, 1.0)])
    assert E.ranking_summary(one).first()["auc"] is None


def test_roc_curve_starts_at_origin_and_ends_at_one(spark):
    df = scored_rows(spark, [("a", 0, 0.1, 1.0), ("b", 0, 0.4, 1.0), ("c", 1, 0.35, 1.0), ("d", 1, 0.8, 1.0)])
    pts = sorted(E.roc_curve(df).collect(), key=lambda r: (r["threshold"] is not None, -(r["threshold"] or 0)))
    assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0)
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)


def test_lift_deciles_published_sizes(spark):
    churners = [131, 105, 75, 59, 41, 25, 22, 5, 3, 1]
    rows, i = [], 0
    for d, c in enumerate(churners):
        size = 177 if d < 9 else 168
        for j in range(size):
            rows.append((f"id{i:05d}", 1 if j < c else 0, 1.0 - i / 2000.0, 1.0))
            i += 1
    out = sorted(E.lift_gains(scored_rows(spark, rows)).collect(), key=lambda r: r["decile"])
    assert [r["n"] for r in out] == [177] * 9 + [168]
    assert out[0]["lift"] == pytest.approx(2.7908757667, rel=1e-9)


def test_ntile_published_sizes(spark):
    rows = [(f"id{i:05d}", 0, 0.5, float(i % 97)) for i in range(7043)]
    staged = spark.createDataFrame(rows, "customer_id string, churned int, churn_probability double, "
                                         "monthly_charges double")
    sizes = sorted((r["charge_decile"], r["customers"]) for r in charge_deciles(staged).collect())
    assert [s for _, s in sizes] == [705] * 3 + [704] * 7


def test_stratified_split_published_sizes(spark):
    rows = [(f"id{i:05d}", 1 if i < 1869 else 0) for i in range(7043)]
    df = spark.createDataFrame(rows, "customer_id string, churned int")
    s = stratified_split(df.repartition(5))
    test = s.filter(F.col("split") == "test")
    assert test.count() == 1761 and test.filter("churned = 1").count() == 467
    again = stratified_split(df.repartition(2)).filter(F.col("split") == "test")
    assert test.select("customer_id").exceptAll(again.select("customer_id")).count() == 0


def test_folds_balanced_within_class(spark):
    rows = [(f"id{i:05d}", 1 if i % 4 == 0 else 0) for i in range(1003)]
    f = stratified_folds(spark.createDataFrame(rows, "customer_id string, churned int"))
    sizes = f.groupBy("churned", "fold").count().collect()
    for y in (0, 1):
        counts = [r["count"] for r in sizes if r["churned"] == y]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_tenure_curve_reaches_zero(spark):
    df = spark.createDataFrame([(1, 1), (2, 1)], "tenure_months int, churned int")
    rows = sorted(V.tenure_curve(df).collect(), key=lambda r: r["t"])
    assert [r["survival"] for r in rows] == [0.5, 0.0]


def test_life_table_published_values(spark):
    rows = [(0, 0)] * 11 + [(1, 1)] * 380 + [(1, 0)] * 233 + [(2, 1)] * 123 + [(2, 0)] * 115 + [(30, 0)] * 6181
    df = spark.createDataFrame(rows, "tenure_months int, churned int")
    got = {r["t"]: r for r in V.tenure_curve(df).collect()}
    assert [got[t]["at_risk"] for t in (0, 1, 2)] == [7043, 7032, 6419]
    assert got[1]["survival"] == pytest.approx(0.9459613197, rel=1e-9)
    assert got[2]["survival"] == pytest.approx(0.9278349383, rel=1e-9)


def test_two_group_logrank_matches_scalar_form(spark):
    rows = [("a", t, e) for t, e in [(1, 1), (2, 1), (3, 0), (4, 1), (5, 0), (6, 1)]] + \
           [("b", t, e) for t, e in [(2, 0), (3, 1), (5, 1), (7, 0), (8, 1), (9, 0), (9, 1)]]
    df = spark.createDataFrame(rows, "contract string, tenure_months int, churned int")
    times = sorted({t for _, t, _ in rows})
    z = v = 0.0
    for t in times:
        n = sum(1 for _, u, _ in rows if u >= t)
        na = sum(1 for g, u, _ in rows if g == "a" and u >= t)
        d = sum(e for _, u, e in rows if u == t)
        da = sum(e for g, u, e in rows if g == "a" and u == t)
        z += da - d * na / n
        if n > 1:
            v += d * (n - d) / (n - 1) * (na / n) * (1 - na / n)
    got = V.logrank_test(df).first()
    assert got["statistic"] == pytest.approx(z * z / v, rel=1e-10) and got["dof"] == 1


def test_score_rounding_and_band(spark):
    ev = spark.createDataFrame([("x", "logistic", 0.499996, dt.datetime(2026, 1, 1))],
                               "customer_id string, model_name string, churn_probability double, scored_at timestamp")
    r = score_table(current_scores(ev)).first()
    assert r["churn_probability"] == 0.5 and r["risk_band"] == "2. Medium" and r["targeted"] is True


def test_attach_refuses_repeated_keys(spark, sf_dir):
    from churnlens.plans.common import staged
    st = staged(spark, sf_dir)
    dup = st.unionByName(st.limit(1))
    cur = current_scores(spark.read.parquet(f"{sf_dir}/churn_scores.parquet"))
    with pytest.raises(Exception):
        attach_scores(dup, cur).collect()


def test_histogram_top_edge_in_last_bin(spark):
    df = spark.createDataFrame([(72, 0, 50.0)], "tenure_months int, churned int, monthly_charges double")
    rows = outcome_histogram(df).filter("variable = 'tenure_months' and count > 0").collect()
    assert [(r["bin_low"], r["bin_high"]) for r in rows] == [(69.0, 72.0)]


def test_small_cells_hidden(spark):
    rows = [("M", "DSL", 0)] * 9 + [("M", "No", 1)] * 10
    df = spark.createDataFrame(rows, "contract string, internet_service string, churned int")
    r = rate_pivot(df).first()
    assert r["dsl"] is None and r["no_internet"] == 1.0
    seg = [("A", 0, 0.1, 1.0)] * 29 + [("B", 1, 0.2, 2.0)] * 30
    df2 = spark.createDataFrame(seg, "contract string, churned int, churn_probability double, monthly_charges double")
    assert [r["segment"] for r in segment_drilldown(df2).collect()] == ["B"]


def test_permuted_column_is_a_true_permutation(spark):
    from churnlens.operators.models import permuted_column
    rows = [(f"id{i:04d}", i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "customer_id string, churned int")
    out = permuted_column(df, "churned", "seed").collect()
    assert sorted(r["customer_id"] for r in out) == sorted(r[0] for r in rows)
    assert sorted(r["churned"] for r in out) == sorted(r[1] for r in rows)
    moved = sum(1 for r in out if r["churned"] != int(r["customer_id"][2:]) % 3)
    assert moved > 100
