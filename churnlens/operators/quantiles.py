"""Exact interpolated quantiles and IQR fences from distributed value histograms.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer. Here values are collapsed to a (value, count) histogram
first, prefix counts come from :func:`cumulative_by_value`, and each requested
position is found with an equi-join on the group plus a range condition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.ordering import cumulative_by_value


def long_values(df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., variable, value) with numeric values as double; null values dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return (df.select(*groups, F.explode(pairs).alias("__p"))
            .select(*groups, "__p.variable", "__p.value").filter(F.col("value").isNotNull()))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    groups: Sequence[str] = ()) -> DataFrame:
    """Linear-interpolation quantiles: (groups..., variable, q, value)."""
    groups = list(groups)
    keys = groups + ["variable"]
    hist = long_values(df, columns, groups).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt"))
    cum = cumulative_by_value(hist, "value", ["cnt"], keys)
    sizes = hist.groupBy(*keys).agg(F.sum("cnt").alias("__n"))
    spark = df.sparkSession
    qdf = spark.createDataFrame([(float(q),) for q in probs], "q double")
    pos = F.col("q") * (F.col("__n") - 1)
    targets = (sizes.crossJoin(F.broadcast(qdf))
               .select(*keys, "q", F.floor(pos).cast("long").alias("__lo"),
                       F.ceil(pos).cast("long").alias("__hi"),
                       (pos - F.floor(pos)).alias("__frac")))

    def value_at(index_col: str, name: str) -> DataFrame:
        t = targets.select(*[F.col(k).alias(f"__t_{k}") for k in keys], "q", index_col)
        cond = None
        for k in keys:
            term = cum[k].eqNullSafe(t[f"__t_{k}"])
            cond = term if cond is None else cond & term
        cond = cond & (t[index_col] >= cum["before_cnt"]) & (t[index_col] < cum["before_cnt"] + cum["cnt"])
        return (cum.join(F.broadcast(t), cond, "inner")
                .select(*keys, "q", F.col("value").alias(name)))

    lo = value_at("__lo", "__vlo")
    hi = value_at("__hi", "__vhi")
    joined = (targets.join(lo, [*keys, "q"], "left").join(hi, [*keys, "q"], "left"))
    return joined.select(*keys, "q",
                         (F.col("__vlo") + F.col("__frac") * (F.col("__vhi") - F.col("__vlo"))).alias("value"))


def iqr_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """(variable, q1, q3, iqr_outliers): values strictly outside [Q1 - k IQR, Q3 + k IQR]."""
    qs = exact_quantiles(df, columns, [0.25, 0.75])
    fences = qs.groupBy("variable").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"))
    fences = fences.withColumn("__lo", F.col("q1") - k * (F.col("q3") - F.col("q1"))).withColumn(
        "__hi", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    vals = long_values(df, columns)
    counts = (vals.join(F.broadcast(fences), "variable")
              .groupBy("variable").agg(F.count_if((F.col("value") < F.col("__lo"))
                                                  | (F.col("value") > F.col("__hi"))).alias("iqr_outliers")))
    return fences.join(counts, "variable", "left").select(
        "variable", "q1", "q3", F.coalesce("iqr_outliers", F.lit(0)).cast("long").alias("iqr_outliers"))
