"""Churn drivers: contingency tables, chi-square with Cramer's V, rank tests and the ranked driver list.

The contingency table is one stacked aggregation over the customer rows (one
row per feature level afterwards); the chi-square statistics are window sums
over that small table, and p-values are JVM-side column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.functions.stats import chi2_sf
from churnlens.operators.evaluation import mann_whitney
from churnlens.operators.segments import stack_dimensions


def contingency(df: DataFrame, features: Sequence[str] = C.CATEGORICAL_DRIVERS,
                label: str = "churned") -> DataFrame:
    """(feature, level, retained, churned) for every level present; booleans read True/False, nulls left out."""
    long = stack_dimensions(df, features, keep=(label,), booleans="true_false")
    long = long.filter(F.col("segment").isNotNull() & F.col(label).isNotNull())
    return long.groupBy(F.col("dimension").alias("feature"), F.col("segment").alias("level")).agg(
        F.count_if(F.col(label) == 0).cast("long").alias("retained"),
        F.count_if(F.col(label) == 1).cast("long").alias("churned"))


def chi_square(table: DataFrame) -> DataFrame:
    """Pearson chi-square (no continuity correction), dof, p-value and Cramer's V per feature."""
    w = Window.partitionBy("feature")
    c0, c1 = F.sum("retained").over(w), F.sum("churned").over(w)
    t = table.select("feature", "retained", "churned", c0.alias("c0"), c1.alias("c1"))
    n = F.col("c0") + F.col("c1")
    r = F.col("retained") + F.col("churned")
    e0 = r * F.col("c0") / n
    e1 = r * F.col("c1") / n
    term0 = F.when(e0 > 0, F.pow(F.col("retained") - e0, 2) / e0).otherwise(0.0)
    term1 = F.when(e1 > 0, F.pow(F.col("churned") - e1, 2) / e1).otherwise(0.0)
    agg = t.groupBy("feature").agg(
        F.sum(term0 + term1).alias("__chi2"), F.count(F.lit(1)).alias("__levels"),
        F.first("c0").alias("c0"), F.first("c1").alias("c1"))
    classes = (F.col("c0") > 0).cast("int") + (F.col("c1") > 0).cast("int")
    degenerate = (F.col("__levels") < 2) | (classes < 2)
    chi2 = F.when(degenerate, F.lit(0.0)).otherwise(F.col("__chi2"))
    dof = ((F.col("__levels") - 1) * (classes - 1)).cast("int")
    k = F.least(F.col("__levels"), classes) - 1
    nn = (F.col("c0") + F.col("c1")).cast("double")
    return agg.select(
        "feature", chi2.alias("chi2"), dof.alias("dof"),
        F.when(degenerate, F.lit(1.0)).otherwise(chi2_sf(chi2, dof)).alias("p_value"),
        F.when(degenerate, F.lit(0.0)).otherwise(F.sqrt(chi2 / (nn * k))).alias("cramers_v"))


def driver_ranking(df: DataFrame, categorical: Sequence[str] = C.CATEGORICAL_DRIVERS,
                   numeric: Sequence[str] = C.NUMERIC_DRIVERS, label: str = "churned",
                   alpha: float = 0.05, labels: Mapping[str, str] = C.DRIVER_LABELS) -> DataFrame:
    """Categorical and numeric drivers ranked by effect, with Bonferroni significance."""
    cat = chi_square(contingency(df, categorical, label)).select(
        "feature", F.lit("categorical").alias("type"), "chi2", "p_value",
        F.col("cramers_v").alias("effect"), F.lit("cramers_v").alias("effect_measure"),
        F.lit(None).cast("string").alias("direction"))
    num = mann_whitney(df, numeric, label).select(
        "feature", F.lit("numeric").alias("type"), F.lit(None).cast("double").alias("chi2"), "p_value",
        "effect", F.lit("rank_biserial").alias("effect_measure"), "direction")
    allf = cat.unionByName(num)
    names = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy()
    tested = F.count(F.lit(1)).over(w)
    return allf.select(
        F.row_number().over(Window.orderBy(F.desc_nulls_last("effect"), "feature")).cast("int").alias("rank"),
        "feature", F.coalesce(names[F.col("feature")], F.col("feature")).alias("label"), "type", "chi2",
        "p_value", "effect", "effect_measure", "direction",
        F.coalesce(F.col("p_value") < F.lit(alpha) / tested, F.lit(False)).alias("significant_bonferroni"))


def top_drivers(ranking: DataFrame, k: int = 10) -> DataFrame:
    """The k strongest drivers with counts tested and significant and the non-significant list."""
    summary = ranking.agg(
        F.count(F.lit(1)).cast("int").alias("tested"),
        F.count_if(F.col("significant_bonferroni")).cast("int").alias("significant"),
        F.array_join(F.array_sort(F.collect_list(F.when(~F.col("significant_bonferroni"), F.col("feature")))),
                     ", ").alias("not_significant"))
    return (ranking.filter(F.col("rank") <= k).select("rank", "feature", "effect")
            .crossJoin(summary))
