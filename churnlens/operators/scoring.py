"""Scores: merge scoring events, store the score table and attach scores to customers.

The merge is a per-key maximum of (scored_at, probability), so it is
commutative and idempotent: replaying a batch or merging batches in any order
gives the same table, and Spark reduces each key map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens import config as C

SCORE_COLS = ("customer_id", "model_name", "churn_probability", "scored_at")


def valid_score_rows(events: DataFrame) -> DataFrame:
    """Trim ids and drop rows with a null or out-of-range probability."""
    p = F.col("churn_probability")
    return events.select(F.trim("customer_id").alias("customer_id"), "model_name", p, "scored_at").filter(
        p.isNotNull() & ~F.isnan(p) & (p >= 0) & (p <= 1))


def current_scores(events: DataFrame, models=None) -> DataFrame:
    """Latest score per (customer, model): latest scored_at, ties the higher probability."""
    rows = valid_score_rows(events)
    if models is not None:
        rows = rows.filter(F.col("model_name").isin(list(models)))
    best = rows.groupBy("customer_id", "model_name").agg(
        F.max(F.struct("scored_at", "churn_probability")).alias("__b"))
    return best.select("customer_id", "model_name", F.col("__b.churn_probability").alias("churn_probability"),
                       F.col("__b.scored_at").alias("scored_at"))


def current_scores_for(events: DataFrame, model: str = C.CHAMPION_MODEL) -> DataFrame:
    """Latest score per customer for one model, grouped by the customer key alone.

    The result is hash-partitioned on ``customer_id``, the join key of
    :func:`attach_scores`, so that join needs no further shuffle of scores.
    """
    rows = valid_score_rows(events).filter(F.col("model_name") == model)
    best = rows.groupBy("customer_id").agg(F.max(F.struct("scored_at", "churn_probability")).alias("__b"))
    return best.select("customer_id", F.lit(model).alias("model_name"),
                       F.col("__b.churn_probability").alias("churn_probability"),
                       F.col("__b.scored_at").alias("scored_at"))


def merge_scores(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of scoring events into a current-score table."""
    merged = batch if current is None else current.select(*SCORE_COLS).unionByName(batch.select(*SCORE_COLS))
    return current_scores(merged)


def risk_band(p, cutoffs=C.RISK_CUTOFFS, default: str = C.RISK_DEFAULT) -> Column:
    """Band on the unrounded probability: '1. High' >= 0.5, '2. Medium' >= 0.25, else '3. Low'."""
    pc = F.col(p) if isinstance(p, str) else p
    expr = None
    for cut, label in cutoffs:
        expr = F.when(pc >= cut, label) if expr is None else expr.when(pc >= cut, label)
    return expr.when(pc.isNotNull(), default)


def score_table(current: DataFrame, model: str = C.CHAMPION_MODEL,
                threshold: float = C.TARGET_THRESHOLD, decimals: int = 5) -> DataFrame:
    """Stored scores: probability rounded half-even, band and target flag decided on the unrounded value."""
    p = F.col("churn_probability")
    return current.filter(F.col("model_name") == model).select(
        "customer_id", F.bround(p, decimals).alias("churn_probability"),
        risk_band(p).alias("risk_band"), (p >= threshold).alias("targeted"))


def assert_unique(df: DataFrame, key: str, what: str) -> DataFrame:
    """Fail the job if ``key`` repeats; the window reuses the key partitioning of a prior groupBy."""
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    fail = F.raise_error(F.concat(F.lit(f"repeated key in {what}: "), F.col(key).cast("string")))
    # Filtering on the check column keeps it from being pruned, so the check always runs.
    return (df.withColumn("__unique", F.when(n > 1, fail.cast("boolean")).otherwise(F.lit(True)))
            .filter(F.col("__unique")).drop("__unique"))


ATTACH_COLUMNS = ("customer_id", "churned", "monthly_charges", "contract", "internet_service",
                  "tenure_months", "payment_method", "tech_support", "n_addons")


def attach_scores(staged: DataFrame, current: DataFrame, model: str = C.CHAMPION_MODEL,
                  threshold: float = C.TARGET_THRESHOLD, extra=("tenure_band",)) -> DataFrame:
    """Inner join of staged customers and their current champion score, refusing repeated keys.

    The score side comes out of a groupBy on the key, so it is already
    partitioned for the join and its uniqueness check; the staged side is
    shuffled once on the key, and that one exchange serves both its uniqueness
    check and the join.
    """
    champ = current.filter(F.col("model_name") == model).select("customer_id", "churn_probability")
    left = assert_unique(staged.select(*ATTACH_COLUMNS, *extra), "customer_id", "staged customers")
    right = assert_unique(champ, "customer_id", "scores")
    p = F.col("churn_probability")
    return left.join(right, "customer_id", "inner").select(
        *ATTACH_COLUMNS, p, risk_band(p).alias("risk_band"), (p >= threshold).alias("targeted"), *extra)


def weekly_drift(events: DataFrame, bins: int = 10) -> DataFrame:
    """Population stability index of each model's scores between neighbouring calendar weeks, which begin on Monday.

    Repeated events count once, a rescored customer each time. Each bin's share
    is (its scores + 0.5) / (all scores + bins / 2), so empty bins do no harm.
    Without scores in the week before, the index is null.
    """
    p = F.col("churn_probability")
    place = F.size(F.filter(F.array(*[F.lit(k / bins) for k in range(1, bins)]), lambda edge: edge <= p))
    rows = valid_score_rows(events).distinct().select(
        "model_name", F.to_date(F.date_trunc("week", "scored_at")).alias("week_start"), place.alias("bin"))
    counts = F.array(*[F.count_if(F.col("bin") == k) for k in range(bins)])
    weeks = rows.groupBy("model_name", "week_start").agg(F.count(F.lit(1)).alias("scores"), counts.alias("counts"))
    in_order = Window.partitionBy("model_name").orderBy("week_start")  # one row per week
    follows = F.lag("week_start").over(in_order) == F.date_sub("week_start", 7)
    weeks = weeks.withColumn("before", F.when(follows, F.lag(F.struct("scores", "counts")).over(in_order)))

    def shares(found, total):
        return F.transform(found, lambda n: (n + 0.5) / (total + bins / 2))

    shift = F.zip_with(shares(F.col("counts"), F.col("scores")), shares(F.col("before.counts"), F.col("before.scores")),
                       lambda a, b: (a - b) * F.log(a / b))
    return weeks.select("model_name", "week_start", "scores", F.coalesce("before.scores", F.lit(0)).alias("previous_scores"),
                        F.aggregate(shift, F.lit(0.0), lambda total, x: total + x).alias("psi"))
