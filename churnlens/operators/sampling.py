"""Seeded, exactly stratified train/test splits and folds, independent of partitioning.

Rows are ordered within each class by a seeded md5 of the key; the first
quota rows of each class go to test and folds are positions modulo k. The
quotas come from largest-remainder rounding over the class counts, a table of
one row per class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.operators.ordering import first_by_hash, hash_positions


def class_quotas(df: DataFrame, label: str, fraction: float) -> DataFrame:
    """(label, quota): test rows per class, total ceil(n * fraction), split by largest remainder."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__nc"))
    w = Window.partitionBy()
    total = F.sum("__nc").over(w)
    target = F.ceil(total * F.lit(fraction))
    exact = target * F.col("__nc") / total
    base = counts.select(label, "__nc", target.alias("__T"), F.floor(exact).alias("__fl"),
                         (exact - F.floor(exact)).alias("__rem"))
    ranked = base.withColumn("__short", F.col("__T") - F.sum("__fl").over(w)).withColumn(
        "__r", F.row_number().over(Window.orderBy(F.desc("__rem"), F.asc(label))))
    return ranked.select(label, (F.col("__fl") + F.when(F.col("__r") <= F.col("__short"), 1).otherwise(0))
                         .cast("long").alias("quota"))


def stratified_split(df: DataFrame, key: str = "customer_id", label: str = "churned",
                     test_fraction: float = 0.25, seed=C.SEED) -> DataFrame:
    """Add ``split`` ('train' / 'test'): ceil(n * fraction) test rows, each class in proportion."""
    quotas = class_quotas(df, label, test_fraction)
    tagged = first_by_hash(df, key, seed, label, quotas, "__test")
    return tagged.withColumn("split", F.when(F.col("__test"), F.lit("test")).otherwise(F.lit("train"))).drop("__test")


def stratified_folds(df: DataFrame, key: str = "customer_id", label: str = "churned", k: int = 5,
                     seed=C.SEED, salt: str = "folds") -> DataFrame:
    """Add ``fold`` 0..k-1: within each class, fold sizes differ by at most one."""
    pos = hash_positions(df, key, f"{seed}-{salt}", [label], "__pos")
    return pos.withColumn("fold", (F.col("__pos") % k).cast("int")).drop("__pos")


def split_id_overlap(split: DataFrame, key: str = "customer_id") -> DataFrame:
    """Number of distinct keys present in both train and test."""
    train = split.filter(F.col("split") == "train").select(key)
    test = split.filter(F.col("split") == "test").select(key)
    return train.intersect(test).agg(F.count(F.lit(1)).alias("overlap"))


def feature_overlap(split: DataFrame, features: Sequence[str] = C.MODEL_FEATURES) -> DataFrame:
    """Test rows whose feature tuple equals some training row's, nulls matching nulls.

    Tuples are compared by their SHA-256 digest, which takes less room on the way than the values.
    """
    # Adding zero makes -0.0 and 0.0 the same text.
    kinds = dict(split.dtypes)
    values = [(F.col(f) + F.lit(0.0) if kinds[f] in ("double", "float") else F.col(f)).alias(f) for f in features]
    same = F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)).alias("__same")
    rows = split.select(same, F.col("split") == "test", F.col("split") == "train").toDF("__same", "__test", "__train")
    sizes = rows.groupBy("__same").agg(F.count_if("__test").alias("__tests"), F.count_if("__train").alias("__trains"))
    return sizes.agg(F.coalesce(F.sum("__tests"), F.lit(0)).alias("test_rows"),
                     F.coalesce(F.sum(F.when(F.col("__trains") > 0, F.col("__tests"))), F.lit(0)).alias("overlapping"))
