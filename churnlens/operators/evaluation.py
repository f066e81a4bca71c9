"""Ranking and calibration metrics for any (label, score) table, optionally per group.

Curves, AUC, average precision and rank tests all start from one histogram:
rows are reduced to one row per (group, distinct score) with positive and
negative counts, then cumulative counts come from the bucketed prefix sums in
:mod:`churnlens.operators.ordering`. Only the histogram is shuffled and no
window ever spans all customer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.numeric import ratio, ratio_or_zero
from churnlens.functions.stats import normal_two_sided
from churnlens.operators.ordering import _join_small, cumulative_by_value, tile_parts
from churnlens.operators.quantiles import exact_quantiles


def score_histogram(df: DataFrame, score: str = "churn_probability", label: str = "churned",
                    groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., score, pos, neg): counts per distinct non-null score."""
    y = F.col(label)
    return (df.filter(F.col(score).isNotNull() & y.isNotNull())
            .groupBy(*groups, score)
            .agg(F.sum(y).cast("long").alias("pos"), F.sum(1 - y).cast("long").alias("neg")))


def _with_totals(hist: DataFrame, groups: Sequence[str]) -> DataFrame:
    totals = hist.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return _join_small(hist, totals, list(groups))


def _cumulative(hist: DataFrame, score: str, groups: Sequence[str], descending: bool) -> DataFrame:
    return _with_totals(cumulative_by_value(hist, score, ["pos", "neg"], groups, descending), groups)


def roc_curve(df: DataFrame, score: str = "churn_probability", label: str = "churned",
              groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., threshold, fpr, tpr): a (null, 0, 0) start row, then each distinct score descending."""
    c = _cumulative(score_histogram(df, score, label, groups), score, groups, True)
    tp = F.col("before_pos") + F.col("pos")
    fp = F.col("before_neg") + F.col("neg")
    pts = c.select(*groups, F.col(score).cast("double").alias("threshold"),
                   ratio(fp, "N").alias("fpr"), ratio(tp, "P").alias("tpr"))
    start = c.select(*groups).distinct().select(
        *groups, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def pr_curve(df: DataFrame, score: str = "churn_probability", label: str = "churned",
             groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., threshold, precision, recall) at each distinct score."""
    c = _cumulative(score_histogram(df, score, label, groups), score, groups, True)
    tp = F.col("before_pos") + F.col("pos")
    flagged = tp + F.col("before_neg") + F.col("neg")
    return c.select(*groups, F.col(score).cast("double").alias("threshold"),
                    ratio(tp, flagged).alias("precision"), ratio(tp, "P").alias("recall"))


def ranking_summary(df: DataFrame, score: str = "churn_probability", label: str = "churned",
                    groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., auc, average_precision, positives, negatives) from one histogram pass."""
    c = _cumulative(score_histogram(df, score, label, groups), score, groups, True)
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    below = F.col("N") - F.col("before_neg") - F.col("neg")
    tp = F.col("before_pos") + F.col("pos")
    prec = tp / (tp + F.col("before_neg") + F.col("neg"))
    agg = c.groupBy(*groups).agg(
        F.sum(pos * (below + neg / 2)).alias("__u"), F.sum(pos * prec).alias("__ap"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    pn = F.col("P").cast("double") * F.col("N").cast("double")
    return agg.select(
        *groups, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("__u") / pn).alias("auc"),
        ratio("__ap", "P").alias("average_precision"),
        F.col("P").cast("long").alias("positives"), F.col("N").cast("long").alias("negatives"))


def threshold_metrics(df: DataFrame, thresholds: Sequence[float] = (0.5, 0.35),
                      score: str = "churn_probability", label: str = "churned",
                      groups: Sequence[str] = ()) -> DataFrame:
    """Precision, recall, F1 and targeted share for score >= t; zero denominators give 0."""
    p, y = F.col(score), F.col(label)
    aggs = [F.count(F.lit(1)).alias("__n"), F.sum(y).alias("__P")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if((p >= t) & (y == 1)).alias(f"__tp{i}"), F.count_if(p >= t).alias(f"__pp{i}")]
    agg = df.groupBy(*groups).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"__tp{i}").alias("tp"),
                              F.col(f"__pp{i}").alias("pp")) for i, t in enumerate(thresholds)])
    long = agg.select(*groups, "__n", "__P", F.explode(rows).alias("__r")).select(
        *groups, "__n", "__P", "__r.*")
    prec = ratio_or_zero("tp", "pp")
    rec = ratio_or_zero("tp", "__P")
    return long.select(*groups, "threshold", prec.alias("precision"), rec.alias("recall"),
                       ratio_or_zero(2 * prec * rec, prec + rec).alias("f1"),
                       ratio_or_zero("pp", "__n").alias("targeted_share"))


def brier_score(df: DataFrame, score: str = "churn_probability", label: str = "churned",
                groups: Sequence[str] = ()) -> DataFrame:
    """Mean squared error of the probability against the 0/1 outcome."""
    d = F.col(score) - F.col(label)
    return df.groupBy(*groups).agg(F.avg(d * d).alias("brier"), F.count(F.lit(1)).alias("rows"))


def lift_gains(df: DataFrame, score: str = "churn_probability", label: str = "churned",
               key: str = "customer_id", tiles: int = 10) -> DataFrame:
    """Deciles of ceil(n/tiles) rows in descending score order (ties by key): rate, lift, cumulative capture."""
    parts = tile_parts(df.select(key, score, label), score, key,
                       lambda i, n: (F.floor(i / F.ceil(n / tiles)) + 1).cast("int"),
                       [F.sum(label).alias("positives"), F.sum(score).alias("total"), F.count(score).alias("known")],
                       descending=True)
    agg = parts.groupBy(F.col("tile").alias("decile")).agg(
        F.sum("rows").alias("n"), F.sum("positives").cast("long").alias("churners"),
        ratio(F.sum("total"), F.sum("known")).alias("p"))
    w = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    n_all, churners_all = (F.sum(c).over(Window.partitionBy()) for c in ("n", "churners"))
    return agg.select(
        "decile", "n", "churners", ratio("churners", "n").alias("rate"), "p",
        ratio(F.sum("churners").over(w), churners_all).alias("cum_capture"),
        ratio(ratio("churners", "n"), ratio(churners_all, n_all)).alias("lift"))


def calibration(df: DataFrame, score: str = "churn_probability", label: str = "churned",
                bins: int = 10) -> DataFrame:
    """Quantile-bin calibration: right-closed bins at interpolated quantiles, repeated edges dropped."""
    probs = [i / bins for i in range(bins + 1)]
    qs = exact_quantiles(df, [score], probs)
    edges = qs.agg(F.array_sort(F.array_distinct(F.collect_list("value"))).alias("__e"))
    inner = F.slice("__e", 2, F.greatest(F.size("__e") - 2, F.lit(0)))
    tagged = df.select(score, label).crossJoin(F.broadcast(edges)).withColumn(
        "bin", (F.size(F.filter(inner, lambda e: e < F.col(score))) + 1).cast("int"))
    agg = tagged.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_predicted"),
                                    F.avg(F.col(label).cast("double")).alias("actual_rate"))
    gap = F.abs(F.col("mean_predicted") - F.col("actual_rate"))
    return agg.select("bin", "n", "mean_predicted", "actual_rate", gap.alias("gap"),
                      F.max(gap).over(Window.partitionBy()).alias("max_gap"))


def rank_tests(df: DataFrame, features: Sequence[str], label: str = "churned") -> DataFrame:
    """Per feature: n1, n0, U (churners' rank sum minus n1(n1+1)/2), AUC and the tie term sum(t^3 - t)."""
    y = F.col(label)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                      for f in features])
    long = (df.filter(y.isNotNull()).select(y.alias("__y"), F.explode(pairs).alias("__p"))
            .select("__y", "__p.feature", "__p.value").filter(F.col("value").isNotNull()))
    hist = long.groupBy("feature", "value").agg(F.sum("__y").cast("long").alias("pos"),
                                                F.sum(1 - F.col("__y")).cast("long").alias("neg"))
    c = cumulative_by_value(hist, "value", ["neg"], ["feature"])
    t = (F.col("pos") + F.col("neg")).cast("double")
    agg = c.groupBy("feature").agg(
        F.sum("pos").cast("double").alias("n1"), F.sum("neg").cast("double").alias("n0"),
        F.sum(F.col("pos").cast("double") * (F.col("before_neg") + F.col("neg") / 2)).alias("u"),
        F.sum(t * t * t - t).alias("ties"))
    return agg.withColumn("auc", F.when((F.col("n1") > 0) & (F.col("n0") > 0),
                                        F.col("u") / (F.col("n1") * F.col("n0"))))


def mann_whitney(df: DataFrame, features: Sequence[str], label: str = "churned") -> DataFrame:
    """Two-sided Mann-Whitney test with tie and continuity corrections and the rank-biserial effect.

    With one class empty there is no test: p_value, effect and direction are null.
    """
    r = rank_tests(df, features, label)
    n1, n0 = F.col("n1"), F.col("n0")
    n = n1 + n0
    var = n1 * n0 / 12.0 * (n + 1 - F.try_divide(F.col("ties"), n * (n - 1)))
    sigma = F.sqrt(var)
    z = F.try_divide(F.abs(F.col("u") - n1 * n0 / 2) - 0.5, sigma)
    rb = F.try_divide(2 * F.col("u"), n1 * n0) - 1
    return r.select(
        "feature", "u", F.when(sigma > 0, normal_two_sided(z)).alias("p_value"),
        F.abs(rb).alias("effect"),
        F.when(rb > 0, F.lit("higher for churners")).when(rb.isNotNull(), F.lit("lower for churners")).alias("direction"))


def single_feature_auc(df: DataFrame, features: Sequence[str], label: str = "churned") -> DataFrame:
    """AUC of each feature alone, its strength max(auc, 1 - auc), and the strongest (first listed on ties)."""
    r = rank_tests(df, features, label)
    order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    strength = F.greatest(F.col("auc"), 1 - F.col("auc"))
    out = r.select("feature", "auc", strength.alias("strength"), order.alias("__o"))
    w = Window.orderBy(F.desc_nulls_last("strength"), "__o")
    return out.select("feature", "auc", "strength", (F.row_number().over(w) == 1).alias("strongest"))

