"""Survival analysis of tenure: life table, Kaplan-Meier curves, Greenwood bands, checkpoints, log-rank.

Customer rows are aggregated once to (group, duration) counts. Everything
after that runs on the aggregate, whose size is groups x distinct durations
(months), so windows partitioned by group stay small however many customers
there are. Survival is a running ``product``; ``exp(sum(ln))`` would skip the
null ``ln(0)`` and never reach zero.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.functions.numeric import ratio
from churnlens.functions.stats import chi2_sf

_UNB = Window.unboundedPreceding


def tenure_curve(df: DataFrame, duration: str = "tenure_months", event: str = "churned") -> DataFrame:
    """Life table: per distinct duration t, n, events, at risk (duration >= t), hazard and survival."""
    by_t = (df.filter(F.col(duration).isNotNull())
            .groupBy(F.col(duration).alias("t"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(event).cast("long").alias("events")))
    risk = by_t.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("t")).rowsBetween(_UNB, 0)))
    hazard = ratio("events", "at_risk")
    return risk.select(
        F.col("t").cast("int"), "n", "events", F.col("at_risk").cast("long"), hazard.alias("hazard"),
        F.product(1 - hazard).over(Window.orderBy("t").rowsBetween(_UNB, 0)).alias("survival"))


def km_by_group(df: DataFrame, group: str = "contract", duration: str = "tenure_months",
                event: str = "churned", overall: str = "All") -> DataFrame:
    """Kaplan-Meier curves overall and per group value, with a row at t = 0 and at every duration."""
    base = df.filter(F.col(duration).isNotNull()).select(
        F.col(duration).cast("int").alias("t"), F.col(event).alias("__e"),
        F.explode(F.array(F.lit(overall), F.col(group).cast("string"))).alias("group"))
    counts = (base.filter(F.col("group").isNotNull()).groupBy("group", "t")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("__e").cast("long").alias("events")))
    zeros = counts.select("group").distinct().select(
        "group", F.lit(0).alias("t"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("events"))
    full = counts.unionByName(zeros).groupBy("group", "t").agg(
        F.sum("n").alias("n"), F.sum("events").cast("long").alias("events"))
    w_desc = Window.partitionBy("group").orderBy(F.desc("t")).rowsBetween(_UNB, 0)
    w_asc = Window.partitionBy("group").orderBy("t").rowsBetween(_UNB, 0)
    risk = full.withColumn("at_risk", F.sum("n").over(w_desc).cast("long"))
    hazard = F.coalesce(ratio("events", "at_risk"), F.lit(0.0))
    return risk.select("group", "t", "at_risk", "events",
                       F.product(1 - hazard).over(w_asc).alias("survival"))


def km_confidence(curve: DataFrame, z: float = C.Z95) -> DataFrame:
    """Exponential Greenwood band around each Kaplan-Meier curve.

    With G the running sum of d / (n (n - d)), the two bounds are
    S ** exp(+-z sqrt(G) / ln S); for 0 < S < 1 the '+' form is the larger,
    so it is reported as the upper bound. Both equal S when S is 0 or 1.
    """
    n, d = F.col("at_risk").cast("double"), F.col("events").cast("double")
    term = F.when(d == 0, F.lit(0.0)).when(n > d, d / (n * (n - d))).otherwise(F.lit(float("inf")))
    g = F.sum(term).over(Window.partitionBy("group").orderBy("t").rowsBetween(_UNB, 0))
    s = F.col("survival")
    edge = (s <= 0) | (s >= 1)
    ln_s = F.log(F.when(edge, F.lit(0.5)).otherwise(s))
    a = z * F.sqrt(F.col("__g")) / ln_s
    upper = F.pow(s, F.exp(a))
    lower = F.pow(s, F.exp(-a))
    return curve.withColumn("__g", g).select(
        "group", "t", "survival", F.when(edge, s).otherwise(lower).alias("ci_lower"),
        F.when(edge, s).otherwise(upper).alias("ci_upper"))


def km_checkpoints(curve: DataFrame, times: Sequence[int] = (12, 24, 72)) -> DataFrame:
    """Step-function survival at fixed times: the value at the greatest t <= checkpoint."""
    spark = curve.sparkSession
    cps = spark.createDataFrame([(int(t),) for t in times], "checkpoint int")
    hits = (curve.crossJoin(F.broadcast(cps)).filter(F.col("t") <= F.col("checkpoint"))
            .groupBy("group", "checkpoint").agg(F.max_by("survival", "t").alias("survival")))
    shells = curve.select("group").distinct().crossJoin(F.broadcast(cps))
    return shells.join(hits, ["group", "checkpoint"], "left").select("group", "checkpoint", "survival")


def logrank_test(df: DataFrame, group: str = "contract", duration: str = "tenure_months",
                 event: str = "churned") -> DataFrame:
    """k-group log-rank statistic Z' V^+ Z with k - 1 degrees of freedom and its p-value.

    Z and V are sums over a dense (group x distinct time) grid built in Spark;
    only the k x k covariance matrix reaches the driver for the pseudo-inverse.
    """
    d0 = df.filter(F.col(duration).isNotNull() & F.col(group).isNotNull()).select(
        F.col(group).cast("string").alias("g"), F.col(duration).alias("t"), F.col(event).alias("e"))
    counts = d0.groupBy("g", "t").agg(F.count(F.lit(1)).alias("c"), F.sum("e").alias("d"))
    grid = counts.select("g").distinct().crossJoin(counts.select("t").distinct())
    dense = grid.join(counts, ["g", "t"], "left").fillna(0, ["c", "d"])
    dense = dense.withColumn("n", F.sum("c").over(
        Window.partitionBy("g").orderBy(F.desc("t")).rowsBetween(_UNB, 0)))
    wt = Window.partitionBy("t")
    dense = dense.withColumn("nt", F.sum("n").over(wt)).withColumn("dt", F.sum("d").over(wt))
    z = dense.groupBy("g").agg(F.sum(F.col("d") - F.col("dt") * F.col("n") / F.col("nt")).alias("z"))
    a = dense.select("g", "t", "n", "nt", "dt").filter(F.col("nt") > 1)
    b = a.select(F.col("g").alias("h"), "t", F.col("n").alias("nh"))
    factor = F.col("dt") * (F.col("nt") - F.col("dt")) / (F.col("nt") - 1)
    share_g = F.col("n") / F.col("nt")
    delta = F.when(F.col("g") == F.col("h"), F.lit(1.0)).otherwise(F.lit(0.0))
    v = (a.join(b, "t").groupBy("g", "h")
         .agg(F.sum(factor * share_g * (delta - F.col("nh") / F.col("nt"))).alias("v")))
    zs = {r["g"]: r["z"] for r in z.collect()}
    groups = sorted(zs)
    k = len(groups)
    spark = df.sparkSession
    if k < 2:
        stat = 0.0
    else:
        idx = {g: i for i, g in enumerate(groups)}
        vm = np.zeros((k, k))
        for r in v.collect():
            vm[idx[r["g"]], idx[r["h"]]] = r["v"]
        zv = np.array([zs[g] for g in groups])[1:]
        stat = float(zv @ np.linalg.pinv(vm[1:, 1:]) @ zv)
    out = spark.createDataFrame([(stat, max(k - 1, 0))], "statistic double, dof int")
    return out.select("statistic", "dof", chi2_sf(F.col("statistic"), F.col("dof")).alias("p_value"))


def remaining_months(curve: DataFrame, horizon: int = 72) -> DataFrame:
    """(group, tenure_months, expected_months): months a customer of this tenure may still stay, up to the horizon.

    The sum of S(u) / S(tenure) over the whole months u from the tenure up to
    the horizon; 0 where nobody is left.
    """
    months = curve.select("group").distinct().select("group", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("t"))
    known = curve.select("group", "t", "survival").unionByName(months, allowMissingColumns=True).groupBy("group", "t").agg(
        F.max("survival").alias("survival"))
    upward = Window.partitionBy("group").orderBy("t").rowsBetween(_UNB, 0)
    steps = known.withColumn("survival", F.last("survival", ignorenulls=True).over(upward)).where(F.col("t").between(0, horizon))
    onward = Window.partitionBy("group").orderBy("t").rowsBetween(0, Window.unboundedFollowing)
    ahead = F.sum(F.when(F.col("t") < horizon, F.col("survival")).otherwise(0.0)).over(onward)
    return steps.select("group", F.col("t").alias("tenure_months"), F.coalesce(ratio(ahead, "survival"), F.lit(0.0)).alias("expected_months"))


def lifetime_value(df: DataFrame, horizon: int = 72, overall: str = "All") -> DataFrame:
    """Expected months and revenue still to come from each active customer, from the curve of its contract.

    Customers without a contract use the overall curve. Unknown tenures and
    those outside 0 to the horizon have no expectation.
    """
    expected = remaining_months(km_by_group(df, overall=overall), horizon)
    active = df.where("churned = 0").select("customer_id", "contract", "tenure_months", "monthly_charges",
                                            F.coalesce("contract", F.lit(overall)).alias("group"))
    return active.join(expected, ["group", "tenure_months"], "left").select(
        "customer_id", "contract", "tenure_months", "monthly_charges", "expected_months",
        (F.col("expected_months") * F.col("monthly_charges")).alias("expected_revenue"))
