"""Score, evaluation and campaign jobs over a folder of input tables."""

from __future__ import annotations

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.operators import campaign as K
from churnlens.operators import evaluation as E
from churnlens.operators.sampling import stratified_split
from churnlens.operators.scoring import ATTACH_COLUMNS, merge_scores, score_table as _score_table
from churnlens.plans.common import STAGED_SQL, scored, scores, staged, with_scored
from churnlens.session import complete_versions, output_dir, run_dir
from churnlens.sources.tables import SCENARIOS, SCORES, read_table


def attach_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers with their current champion score, band and target flag."""
    return scored(spark, folder).select(*ATTACH_COLUMNS, "churn_probability", "risk_band", "targeted")


def scores_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the scoring events into the current-score table of this input and return the table.

    Every run writes a new version in a folder of its own and builds on the
    latest complete one, so earlier results stay readable and a run that
    breaks off loses nothing; re-running with the same events changes no row.
    """
    root = f"{output_dir(spark)}/current_scores/{sha256(folder.encode()).hexdigest()[:16]}"
    versions = complete_versions(spark, root)
    merged = merge_scores(spark.read.parquet(versions[-1]) if versions else None, read_table(spark, folder, SCORES))
    path = f"{root}/v{len(versions):09d}-{uuid4()}"
    merged.write.parquet(path)
    return spark.read.parquet(path)


def score_table(spark: SparkSession, folder: str) -> DataFrame:
    """Champion scores stored to 5 decimals with band and target flag; written under the output folder."""
    path = run_dir(spark, "score_table")
    _score_table(scores(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of the champion score."""
    return E.roc_curve(scored(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of the champion score."""
    return E.ranking_summary(scored(spark, folder)).select("auc", "positives", "negatives")


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall at each distinct champion score."""
    return E.pr_curve(scored(spark, folder))


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision (step sum) of the champion score."""
    return E.ranking_summary(scored(spark, folder)).select("average_precision")


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and targeted share at 0.5 and 0.35."""
    return E.threshold_metrics(scored(spark, folder))


def brier_score(spark: SparkSession, folder: str) -> DataFrame:
    """Brier score of the champion probability."""
    return E.brier_score(scored(spark, folder))


def lift_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Lift and cumulative capture by score decile."""
    return E.lift_gains(scored(spark, folder))


def calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-quantile-bin calibration of the champion score."""
    return E.calibration(scored(spark, folder))


def score_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Stored scores of all four models compared on the customers every model scored."""
    cur = scores(spark, folder).filter(F.col("model_name").isin(list(C.MODEL_NAMES)))
    st = staged(spark, folder).select("customer_id", "churned")
    j = cur.join(st, "customer_id", "inner")
    full = (j.groupBy("customer_id").agg(F.count_distinct("model_name").alias("__m"))
            .filter(F.col("__m") == len(C.MODEL_NAMES)).select("customer_id"))
    rows = j.join(full, "customer_id", "left_semi")
    rank = E.ranking_summary(rows, groups=["model_name"])
    brier = E.brier_score(rows, groups=["model_name"])
    tm = E.threshold_metrics(rows, [0.5], groups=["model_name"]).select(
        "model_name", F.col("precision").alias("precision_at_0_5"), F.col("recall").alias("recall_at_0_5"),
        F.col("f1").alias("f1_at_0_5"))
    out = rank.join(brier, "model_name").join(tm, "model_name")
    w = Window.orderBy(F.desc_nulls_last("auc"), "model_name")
    return out.select("model_name", "rows", F.col("auc").alias("roc_auc"), "average_precision", "brier",
                      "precision_at_0_5", "recall_at_0_5", "f1_at_0_5",
                      (F.row_number().over(w) == 1).alias("best"))


def campaign_value(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest of the default offer on customers scoring at least 0.35."""
    return K.campaign_value(scored(spark, folder))


def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign value at 91 score thresholds."""
    return K.threshold_curve(scored(spark, folder))


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold with the highest net value on training rows, and its value on train and test rows."""
    split = stratified_split(scored(spark, folder))
    train = split.filter(F.col("split") == "train")
    chosen = K.best_threshold(K.threshold_curve(train))
    tagged = split.crossJoin(F.broadcast(chosen))
    hit = F.col("churn_probability") >= F.col("threshold")
    totals = K.group_totals(tagged.filter(F.col("split") == "train"), {"train": hit}).unionByName(
        K.group_totals(tagged.filter(F.col("split") == "test"), {"test": hit}))
    terms = C.DEFAULT_TERMS
    return totals.crossJoin(chosen).select(
        F.col("target_group").alias("sample"), "threshold",
        *K.campaign_measures("n", "c", "L", "M", terms.save_rate, terms.discount, terms.discount_months,
                             terms.contact_cost, terms.horizon_months))


def target_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign value of four overlapping target groups."""
    return K.target_groups(scored(spark, folder))


def save_rate_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Net value of the model group at save rates 0.1 to 0.5."""
    return K.save_rate_sensitivity(scored(spark, folder))


def sensitivity_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Net value of the model group over save rates by discounts."""
    return K.sensitivity_grid(scored(spark, folder))


def campaign_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign value of every valid scenario in the scenario table."""
    return K.campaign_scenarios(scored(spark, folder), read_table(spark, folder, SCENARIOS))


def target_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the customers the model targets."""
    return K.target_profile(scored(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

_HIST = """, h AS (
  SELECT churn_probability AS s, SUM(churned) AS pos, SUM(1 - churned) AS neg FROM scored GROUP BY 1),
c AS (
  SELECT s, pos, neg,
         SUM(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
         SUM(neg) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp,
         SUM(pos) OVER () AS P, SUM(neg) OVER () AS N
  FROM h)"""

ROC_AUC_SQL = with_scored(_HIST + """
SELECT CASE WHEN MAX(P) > 0 AND MAX(N) > 0
            THEN SUM(pos * ((N - fp) + neg / 2.0)) / (MAX(P) * MAX(N)) END AS auc,
       CAST(MAX(P) AS BIGINT) AS positives, CAST(MAX(N) AS BIGINT) AS negatives FROM c""")

AVERAGE_PRECISION_SQL = with_scored(_HIST + """
SELECT CASE WHEN MAX(P) > 0 THEN SUM(pos * (tp / (tp + fp))) / MAX(P) END AS average_precision FROM c""")

ROC_CURVE_SQL = with_scored(_HIST + """
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL SELECT s, fp / N, tp / P FROM c""")

PR_CURVE_SQL = with_scored(_HIST + """
SELECT s AS threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM c""")

THRESHOLD_METRICS_SQL = with_scored(""",
t AS (SELECT * FROM (VALUES (0.5), (0.35)) v(threshold)),
a AS (
  SELECT t.threshold, COUNT(*) AS n, SUM(churned) AS P,
         COUNT(*) FILTER (WHERE churn_probability >= t.threshold AND churned = 1) AS tp,
         COUNT(*) FILTER (WHERE churn_probability >= t.threshold) AS pp
  FROM scored, t GROUP BY t.threshold),
b AS (SELECT threshold, n, CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS pr,
             CASE WHEN P > 0 THEN tp / P ELSE 0 END AS rc, pp FROM a)
SELECT CAST(threshold AS DOUBLE) AS threshold, pr AS precision, rc AS recall,
       CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1, pp / n AS targeted_share FROM b""")

BRIER_SCORE_SQL = with_scored("""
SELECT AVG((churn_probability - churned) * (churn_probability - churned)) AS brier, COUNT(*) AS rows FROM scored""")

LIFT_GAINS_SQL = with_scored(""",
o AS (SELECT *, ROW_NUMBER() OVER (ORDER BY churn_probability DESC, customer_id) - 1 AS i,
             COUNT(*) OVER () AS n_all, SUM(churned) OVER () AS p_all FROM scored),
d AS (SELECT *, CAST(floor(i / ceil(n_all / 10.0)) + 1 AS INTEGER) AS decile FROM o),
a AS (SELECT decile, COUNT(*) AS n, CAST(SUM(churned) AS BIGINT) AS churners, AVG(churn_probability) AS p,
             MAX(n_all) AS n_all, MAX(p_all) AS p_all FROM d GROUP BY decile)
SELECT decile, n, churners, churners / n AS rate, p,
       SUM(churners) OVER (ORDER BY decile ROWS UNBOUNDED PRECEDING) / p_all AS cum_capture,
       (churners / n) / (p_all / n_all) AS lift FROM a""")

CALIBRATION_SQL = with_scored(""",
q AS (SELECT list_sort(list_distinct(quantile_cont(churn_probability,
             [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e FROM scored),
b AS (SELECT s.*, 1 + len(list_filter(q.e[2:len(q.e) - 1], lambda x: x < s.churn_probability)) AS bin
      FROM scored s, q),
a AS (SELECT CAST(bin AS INTEGER) AS bin, COUNT(*) AS n, AVG(churn_probability) AS mean_predicted,
             AVG(churned) AS actual_rate FROM b GROUP BY bin)
SELECT bin, n, mean_predicted, actual_rate, abs(mean_predicted - actual_rate) AS gap,
       MAX(abs(mean_predicted - actual_rate)) OVER () AS max_gap FROM a""")

_TOTALS = """SUM(CASE WHEN {g} THEN CAST(round(monthly_charges * 100) AS BIGINT) ELSE 0 END) / 100.0"""


def _group_sql(name: str, pred: str) -> str:
    lost = _TOTALS.format(g=f"({pred}) AND churned = 1")
    mrr = _TOTALS.format(g=pred)
    return (f"SELECT '{name}' AS target_group, COUNT(*) FILTER (WHERE {pred}) AS n, "
            f"coalesce(SUM(CASE WHEN {pred} THEN churned END), 0) AS c, {lost} AS L, {mrr} AS M FROM scored")


def _measures_sql(sr="0.3", disc="0.2", mo="6", cc="5.0", hz="12") -> str:
    cost = f"({cc} * n + {disc} * {mo} * M)"
    saved = f"({sr} * L * {hz})"
    return (f"CAST(n AS BIGINT) AS customers, CAST(c AS BIGINT) AS churners, "
            f"CASE WHEN n > 0 THEN c / n ELSE 0 END AS churn_rate, L AS churner_mrr, M AS group_mrr, "
            f"{saved} AS saved_revenue, {cost} AS cost, {saved} - {cost} AS net_value, "
            f"CASE WHEN {cost} = 0 THEN 0 ELSE ({saved} - {cost}) / {cost} END AS roi, "
            f"CASE WHEN L * {hz} <> 0 THEN {cost} / (L * {hz}) END AS breakeven_save_rate, "
            f"{sr} * c AS customers_saved")


_RULE = ("coalesce(contract = 'Month-to-month' AND internet_service = 'Fiber optic' "
         "AND tenure_months <= 12, false)")
_GROUPS_SQL = " UNION ALL ".join([
    _group_sql("model", "churn_probability >= 0.35"), _group_sql("rule", _RULE),
    _group_sql("month_to_month", "coalesce(contract = 'Month-to-month', false)"),
    _group_sql("everyone", "true")])

CAMPAIGN_VALUE_SQL = with_scored(f", g AS ({_group_sql('model', 'churn_probability >= 0.35')})\n"
                                 f"SELECT {_measures_sql()} FROM g")

TARGET_GROUPS_SQL = with_scored(f", g AS ({_GROUPS_SQL}), m AS (SELECT target_group, {_measures_sql()} FROM g)\n"
                                "SELECT *, ROW_NUMBER() OVER (ORDER BY net_value DESC, target_group) = 1 AS best "
                                "FROM m")

THRESHOLD_CURVE_SQL = with_scored(f""",
grid AS (SELECT i / 100 AS threshold FROM range(5, 96) r(i)),
g AS (
  SELECT threshold, COUNT(s.customer_id) AS n, coalesce(SUM(s.churned), 0) AS c,
         coalesce(SUM(CASE WHEN s.churned = 1 THEN CAST(round(s.monthly_charges * 100) AS BIGINT) END), 0) / 100.0 AS L,
         coalesce(SUM(CAST(round(s.monthly_charges * 100) AS BIGINT)), 0) / 100.0 AS M
  FROM grid LEFT JOIN scored s ON s.churn_probability >= grid.threshold GROUP BY threshold)
SELECT CAST(threshold AS DOUBLE) AS threshold, {_measures_sql()} FROM g""")

SAVE_RATE_SENSITIVITY_SQL = with_scored(f""",
g AS ({_group_sql('model', 'churn_probability >= 0.35')}),
r AS (SELECT * FROM (VALUES (0.1), (0.2), (0.3), (0.4), (0.5)) v(save_rate)),
m AS (SELECT CAST(save_rate AS DOUBLE) AS save_rate, (save_rate * L * 12) - (5.0 * n + 0.2 * 6 * M) AS net_value,
             (5.0 * n + 0.2 * 6 * M) AS cost FROM g, r)
SELECT save_rate, net_value, CASE WHEN cost = 0 THEN 0 ELSE net_value / cost END AS roi FROM m""")

SENSITIVITY_GRID_SQL = with_scored(f""",
g AS ({_group_sql('model', 'churn_probability >= 0.35')}),
r AS (SELECT * FROM (VALUES (0.1), (0.2), (0.3), (0.4), (0.5)) v(save_rate)),
d AS (SELECT * FROM (VALUES (0.10), (0.15), (0.20), (0.25), (0.30)) v(discount))
SELECT CAST(save_rate AS DOUBLE) AS save_rate, CAST(discount AS DOUBLE) AS discount,
       (save_rate * L * 12) - (5.0 * n + discount * 6 * M) AS net_value FROM g, r, d""")

TARGET_PROFILE_SQL = with_scored(""",
t AS (SELECT * FROM scored WHERE churn_probability >= 0.35),
a AS (SELECT COUNT(*) AS customers,
             AVG(CASE WHEN coalesce(contract = 'Month-to-month', false) THEN 1.0 ELSE 0.0 END) AS share_month_to_month,
             AVG(CASE WHEN coalesce(internet_service = 'Fiber optic', false) THEN 1.0 ELSE 0.0 END) AS share_fiber,
             AVG(CASE WHEN coalesce(payment_method = 'Electronic check', false) THEN 1.0 ELSE 0.0 END)
               AS share_electronic_check,
             AVG(CASE WHEN coalesce(tenure_months <= 12, false) THEN 1.0 ELSE 0.0 END) AS share_first_year,
             AVG(monthly_charges) AS avg_monthly_charges FROM t)
SELECT *, CASE WHEN customers > 0 THEN (5.0 + 0.2 * 6 * avg_monthly_charges) / (0.3 * avg_monthly_charges * 12)
          END AS breakeven_probability FROM a""")

CAMPAIGN_SCENARIOS_SQL = with_scored(f""",
s AS (
  SELECT *, coalesce(save_rate BETWEEN 0 AND 1 AND discount BETWEEN 0 AND 1 AND discount_months BETWEEN 1 AND 60
         AND horizon_months BETWEEN 1 AND 60 AND contact_cost BETWEEN 0 AND 500
         AND target_group IN ('model', 'rule', 'month_to_month', 'everyone', 'threshold')
         AND (target_group <> 'threshold' OR threshold IS NOT NULL), false) AS valid
  FROM campaign_scenarios),
g AS ({_GROUPS_SQL}),
tt AS (
  SELECT s.scenario_id, COUNT(x.customer_id) AS n, coalesce(SUM(x.churned), 0) AS c,
         coalesce(SUM(CASE WHEN x.churned = 1 THEN CAST(round(x.monthly_charges * 100) AS BIGINT) END), 0) / 100.0 AS L,
         coalesce(SUM(CAST(round(x.monthly_charges * 100) AS BIGINT)), 0) / 100.0 AS M
  FROM s LEFT JOIN scored x ON x.churn_probability >= s.threshold
  WHERE s.valid AND s.target_group = 'threshold' GROUP BY s.scenario_id),
j AS (
  SELECT s.*, coalesce(tt.n, g.n) AS n, coalesce(tt.c, g.c) AS c, coalesce(tt.L, g.L) AS L, coalesce(tt.M, g.M) AS M
  FROM s LEFT JOIN g ON s.target_group = g.target_group LEFT JOIN tt USING (scenario_id)),
m AS (
  SELECT scenario_id, valid, {_measures_sql('save_rate', 'discount', 'discount_months', 'contact_cost', 'horizon_months')}
  FROM j)
SELECT scenario_id, valid,
       CASE WHEN valid THEN customers END AS customers, CASE WHEN valid THEN churners END AS churners,
       CASE WHEN valid THEN churn_rate END AS churn_rate, CASE WHEN valid THEN churner_mrr END AS churner_mrr,
       CASE WHEN valid THEN group_mrr END AS group_mrr, CASE WHEN valid THEN saved_revenue END AS saved_revenue,
       CASE WHEN valid THEN cost END AS cost, CASE WHEN valid THEN net_value END AS net_value,
       CASE WHEN valid THEN roi END AS roi, CASE WHEN valid THEN breakeven_save_rate END AS breakeven_save_rate,
       CASE WHEN valid THEN customers_saved END AS customers_saved,
       CASE WHEN valid AND customers_saved <> 0 THEN cost / customers_saved END AS cost_per_saved
FROM m""")

_CURRENT = """
WITH v AS (
  SELECT trim(customer_id) AS customer_id, model_name, churn_probability, scored_at FROM churn_scores
  WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability) AND churn_probability BETWEEN 0 AND 1),
cur AS (
  SELECT customer_id, model_name, arg_max(churn_probability, (scored_at, churn_probability)) AS churn_probability,
         max(scored_at) AS scored_at
  FROM v GROUP BY 1, 2)"""

SCORES_MERGE_SQL = _CURRENT + "\nSELECT customer_id, model_name, churn_probability, scored_at FROM cur"

SCORE_TABLE_SQL = _CURRENT + """
SELECT customer_id, round_even(churn_probability, 5) AS churn_probability,
       CASE WHEN churn_probability >= 0.5 THEN '1. High' WHEN churn_probability >= 0.25 THEN '2. Medium'
            ELSE '3. Low' END AS risk_band, churn_probability >= 0.35 AS targeted
FROM cur WHERE model_name = 'logistic'"""

ATTACH_SCORES_SQL = with_scored("""
SELECT customer_id, churned, monthly_charges, contract, internet_service, tenure_months, payment_method,
       tech_support, n_addons, churn_probability, risk_band, targeted FROM scored""")

SCORE_MODEL_COMPARISON_SQL = (_CURRENT + ", staged AS (" + STAGED_SQL + """),
j AS (SELECT cur.*, staged.churned FROM cur JOIN staged USING (customer_id)
      WHERE model_name IN ('logistic', 'logistic_balanced', 'random_forest', 'gradient_boosting')),
full_ids AS (SELECT customer_id FROM j GROUP BY 1 HAVING COUNT(DISTINCT model_name) = 4),
r AS (SELECT * FROM j WHERE customer_id IN (SELECT customer_id FROM full_ids)),
h AS (SELECT model_name, churn_probability AS s, SUM(churned) AS pos, SUM(1 - churned) AS neg FROM r GROUP BY 1, 2),
c AS (SELECT *, SUM(pos) OVER (PARTITION BY model_name ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
             SUM(neg) OVER (PARTITION BY model_name ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp,
             SUM(pos) OVER (PARTITION BY model_name) AS P, SUM(neg) OVER (PARTITION BY model_name) AS N FROM h),
rk AS (SELECT model_name, CASE WHEN MAX(P) > 0 AND MAX(N) > 0 THEN SUM(pos * ((N - fp) + neg / 2.0)) / (MAX(P) * MAX(N)) END AS roc_auc,
              CASE WHEN MAX(P) > 0 THEN SUM(pos * (tp / (tp + fp))) / MAX(P) END AS average_precision FROM c GROUP BY 1),
o AS (SELECT model_name, COUNT(*) AS rows, AVG((churn_probability - churned) ^ 2) AS brier, SUM(churned) AS P,
             COUNT(*) FILTER (WHERE churn_probability >= 0.5 AND churned = 1) AS tp,
             COUNT(*) FILTER (WHERE churn_probability >= 0.5) AS pp FROM r GROUP BY 1),
m AS (SELECT o.model_name, rows, roc_auc, average_precision, brier,
             CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS pr, CASE WHEN P > 0 THEN tp / P ELSE 0 END AS rc
      FROM o JOIN rk USING (model_name))
SELECT model_name, rows, roc_auc, average_precision, brier, pr AS precision_at_0_5, rc AS recall_at_0_5,
       CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1_at_0_5,
       ROW_NUMBER() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name) = 1 AS best FROM m""")



def _best_threshold_sql() -> str:
    from churnlens.plans.modeling import split_sql
    cents = "CAST(round(monthly_charges * 100) AS BIGINT)"
    return with_scored(split_sql("scored") + f""",
grid AS (SELECT i / 100 AS threshold FROM range(5, 96) r(i)),
curve AS (
  SELECT threshold, COUNT(s.customer_id) AS n,
         coalesce(SUM(CASE WHEN s.churned = 1 THEN CAST(round(s.monthly_charges * 100) AS BIGINT) END), 0) / 100.0 AS L,
         coalesce(SUM(CAST(round(s.monthly_charges * 100) AS BIGINT)), 0) / 100.0 AS M
  FROM grid LEFT JOIN (SELECT * FROM split WHERE split = 'train') s ON s.churn_probability >= grid.threshold
  GROUP BY threshold),
best AS (SELECT CAST(threshold AS DOUBLE) AS threshold FROM curve
         ORDER BY (0.3 * L * 12) - (5.0 * n + 0.2 * 6 * M) DESC, threshold ASC LIMIT 1),
g AS (
  SELECT sp.split AS sample, COUNT(*) FILTER (WHERE churn_probability >= b.threshold) AS n,
         coalesce(SUM(CASE WHEN churn_probability >= b.threshold THEN churned END), 0) AS c,
         coalesce(SUM(CASE WHEN churn_probability >= b.threshold AND churned = 1 THEN {cents} END), 0) / 100.0 AS L,
         coalesce(SUM(CASE WHEN churn_probability >= b.threshold THEN {cents} END), 0) / 100.0 AS M
  FROM split sp, best b GROUP BY sp.split)
SELECT sample, threshold, {_measures_sql()} FROM g, best""")


BEST_THRESHOLD_SQL = _best_threshold_sql()
