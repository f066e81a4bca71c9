"""Driver and survival jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens import config as C
from churnlens.operators import drivers as D
from churnlens.operators import survival as V
from churnlens.operators.evaluation import mann_whitney as _mann_whitney
from churnlens.operators.evaluation import single_feature_auc as _single_feature_auc
from churnlens.plans.common import staged, with_staged


def contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Level by label counts for the 16 categorical drivers."""
    return D.contingency(staged(spark, folder))


def chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test and Cramer's V per categorical driver."""
    return D.chi_square(D.contingency(staged(spark, folder)))


def mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    """Rank test of tenure, monthly and total charges between churners and others."""
    return _mann_whitney(staged(spark, folder), C.NUMERIC_DRIVERS)


def driver_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All 19 drivers ranked by effect size."""
    return D.driver_ranking(staged(spark, folder))


def top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten strongest drivers with significance counts."""
    return D.top_drivers(D.driver_ranking(staged(spark, folder)), 10)


def single_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of each numeric feature alone, as a leakage screen."""
    return _single_feature_auc(staged(spark, folder), C.NUMERIC_FEATURES)


def tenure_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Life table of tenure."""
    return V.tenure_curve(staged(spark, folder))


def km_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier curves overall and per contract."""
    return V.km_by_group(staged(spark, folder))


def km_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Greenwood confidence bands of the Kaplan-Meier curves."""
    return V.km_confidence(V.km_by_group(staged(spark, folder)))


def km_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Survival at months 12, 24 and 72 per curve."""
    return V.km_checkpoints(V.km_by_group(staged(spark, folder)))


def logrank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Log-rank test across contract types."""
    return V.logrank_test(staged(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

def _contingency_long() -> str:
    parts = []
    for d in C.BOOLEAN_FEATURES:
        parts.append(f"SELECT '{d}' AS feature, CASE WHEN {d} THEN 'True' WHEN NOT {d} THEN 'False' END "
                     f"AS level, churned FROM staged")
    for d in C.CATEGORICAL_FEATURES:
        parts.append(f"SELECT '{d}', {d}, churned FROM staged")
    return "\n  UNION ALL ".join(parts)


CONTINGENCY_SQL = with_staged(f""",
long AS ({_contingency_long()})
SELECT feature, level, COUNT(*) FILTER (WHERE churned = 0) AS retained,
       COUNT(*) FILTER (WHERE churned = 1) AS churned
FROM long WHERE level IS NOT NULL GROUP BY 1, 2""")

TENURE_CURVE_SQL = with_staged(""",
months AS (SELECT DISTINCT tenure_months AS t FROM staged WHERE tenure_months IS NOT NULL),
life AS (SELECT t, count_if(tenure_months = t) AS n, count_if(tenure_months = t AND churned = 1) AS events, count(*) AS at_risk
         FROM months JOIN staged ON tenure_months >= t GROUP BY t)
SELECT CAST(now.t AS INTEGER) AS t, now.n, now.events, now.at_risk, now.events / now.at_risk AS hazard,
       product(1 - past.events / past.at_risk) AS survival
FROM life AS now JOIN life AS past ON past.t <= now.t GROUP BY ALL""")

KM_SQL = """,
base AS (SELECT 'All' AS "group", tenure_months AS t, churned FROM staged WHERE tenure_months IS NOT NULL
         UNION ALL SELECT contract, tenure_months, churned FROM staged
         WHERE tenure_months IS NOT NULL AND contract IS NOT NULL),
c AS (SELECT "group", t, COUNT(*) AS n, SUM(churned) AS events FROM base GROUP BY 1, 2
      UNION ALL SELECT DISTINCT "group", 0, 0, 0 FROM base),
f AS (SELECT "group", t, SUM(n) AS n, SUM(events) AS events FROM c GROUP BY 1, 2),
r AS (SELECT *, SUM(n) OVER (PARTITION BY "group" ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS at_risk FROM f),
km AS (SELECT "group", CAST(t AS INTEGER) AS t, CAST(at_risk AS BIGINT) AS at_risk, CAST(events AS BIGINT) AS events,
       product(1 - coalesce(events / nullif(at_risk, 0), 0))
         OVER (PARTITION BY "group" ORDER BY t ROWS UNBOUNDED PRECEDING) AS survival FROM r)"""

KM_BY_GROUP_SQL = with_staged(KM_SQL + "\nSELECT * FROM km")

KM_CHECKPOINTS_SQL = with_staged(KM_SQL + """,
cp AS (SELECT * FROM (VALUES (12), (24), (72)) v(checkpoint)),
g AS (SELECT DISTINCT "group" FROM km)
SELECT g."group", cp.checkpoint,
       (SELECT arg_max(survival, t) FROM km WHERE km."group" = g."group" AND km.t <= cp.checkpoint) AS survival
FROM g, cp""")

SINGLE_FEATURE_AUC_SQL = with_staged(""",
long AS (SELECT 'tenure_months' AS feature, CAST(tenure_months AS DOUBLE) AS v, churned, 1 AS o FROM staged
         UNION ALL SELECT 'monthly_charges', monthly_charges, churned, 2 FROM staged
         UNION ALL SELECT 'total_charges', total_charges, churned, 3 FROM staged
         UNION ALL SELECT 'n_addons', CAST(n_addons AS DOUBLE), churned, 4 FROM staged),
h AS (SELECT feature, o, v, SUM(churned) AS pos, SUM(1 - churned) AS neg FROM long WHERE v IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT *, coalesce(SUM(neg) OVER (PARTITION BY feature ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS below FROM h),
a AS (SELECT feature, MIN(o) AS o, CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
             THEN SUM(pos * (below + neg / 2.0)) / (SUM(pos) * SUM(neg)) END AS auc FROM c GROUP BY feature)
SELECT feature, auc, greatest(auc, 1 - auc) AS strength,
       ROW_NUMBER() OVER (ORDER BY greatest(auc, 1 - auc) DESC NULLS LAST, o) = 1 AS strongest FROM a""")

KM_CONFIDENCE_SQL = with_staged(KM_SQL + """,
g AS (SELECT *, SUM(CASE WHEN events = 0 THEN 0.0 WHEN at_risk > events
                         THEN events / (at_risk * (at_risk - events)) ELSE 'inf'::DOUBLE END)
                 OVER (PARTITION BY "group" ORDER BY t ROWS UNBOUNDED PRECEDING) AS gw FROM km),
b AS (SELECT *, 1.959963984540054 * sqrt(gw) / ln(CASE WHEN survival <= 0 OR survival >= 1 THEN 0.5
                                                       ELSE survival END) AS a FROM g)
SELECT "group", t, survival,
       CASE WHEN survival <= 0 OR survival >= 1 THEN survival ELSE pow(survival, exp(-a)) END AS ci_lower,
       CASE WHEN survival <= 0 OR survival >= 1 THEN survival ELSE pow(survival, exp(a)) END AS ci_upper
FROM b""")

CURVE_JSON_ROUNDTRIP_SQL = with_staged(KM_SQL + """
SELECT "group", t, round_even(survival, 5) AS survival FROM km""")
