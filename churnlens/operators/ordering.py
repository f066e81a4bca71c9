"""Distributed ordering helpers: exact prefix sums and row positions without a global window.

A window with no partition key sends every row to one task. The helpers here
keep the work spread out and still give exact answers:

* :func:`cumulative_by_value` collapses rows to one per distinct value, cuts
  the distinct values into balanced buckets at approximate quantiles, and runs
  the running sum inside each bucket plus a broadcast offset per bucket. A hot
  value is a single histogram row, so ties cannot skew a bucket.
* :func:`row_positions` gives each row its exact 0-based position in a total
  order. It range-partitions on the full ordering key (ties broken by the
  caller's key, so hot values split across partitions), sorts inside each
  partition, checkpoints so the partitioning is stable, and adds per-partition
  offsets (one row per partition, broadcast).
* :func:`tile_parts` cuts an ordered table into tiles from counts per value, and
  sorts only the rows of values that lie on a border between tiles.
* :func:`hash_positions` orders rows by a seeded hash within strata; the hash
  prefix is a uniform bucket, so no bucket can be hot.
* :func:`first_by_hash` marks the first rows of each stratum in that order. Counts
  per bucket decide for all rows but those of one bucket, so the rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import checkpoint_dir

_UNB = Window.unboundedPreceding


def _join_small(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a per-group table of bounded size (groups x buckets rows) onto ``big`` by null-safe keys."""
    if not keys:
        return big.crossJoin(F.broadcast(small))
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        term = big[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    out = big.join(F.broadcast(renamed), cond, "inner")
    return out.drop(*[f"__r_{k}" for k in keys])


def cumulative_by_value(hist: DataFrame, value: str, measures: Sequence[str],
                        groups: Sequence[str] = (), descending: bool = False,
                        buckets: int = 64, prefix: str = "before_") -> DataFrame:
    """Add ``before_<m>``: the sum of ``m`` over rows of the same group strictly earlier in value order.

    ``hist`` must hold one row per (groups, value); build it with a groupBy so
    Spark pre-aggregates map-side. Nulls in ``value`` are not allowed.
    """
    groups = list(groups)
    v = F.col(value).cast("double")
    key = F.when(F.isnan(v), float("-inf")).otherwise(-v) if descending else v
    h = hist.withColumn("__k", key)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = h.groupBy(*groups).agg(F.percentile_approx("__k", probs, 10000).alias("__cuts"))
    h = _join_small(h, cuts, groups)
    h = h.withColumn("__b", F.size(F.filter("__cuts", lambda c: c < F.col("__k")))).drop("__cuts")
    totals = h.groupBy(*groups, "__b").agg(*[F.sum(m).alias(f"__t_{m}") for m in measures])
    wb = Window.partitionBy(*groups).orderBy("__b").rowsBetween(_UNB, -1)
    offsets = totals.select(*groups, "__b", *[
        F.coalesce(F.sum(f"__t_{m}").over(wb), F.lit(0)).alias(f"__o_{m}") for m in measures])
    h = _join_small(h, offsets, groups + ["__b"])
    wi = Window.partitionBy(*groups, "__b").orderBy("__k").rowsBetween(_UNB, -1)
    for m in measures:
        h = h.withColumn(f"{prefix}{m}",
                         F.col(f"__o_{m}") + F.coalesce(F.sum(m).over(wi), F.lit(0)))
    return h.drop("__k", "__b", *[f"__o_{m}" for m in measures])


def row_positions(df: DataFrame, order: Sequence[Column], position: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add the exact 0-based position of each row in ``order``; ``order`` must be a total order."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    pid = F.shiftright(F.col("__mono"), 33)
    counts = ranged.groupBy(pid.alias("__pid")).count()
    offsets = counts.select(
        "__pid",
        F.coalesce(F.sum("count").over(Window.orderBy("__pid").rowsBetween(_UNB, -1)),
                   F.lit(0)).alias("__off"))
    out = ranged.join(F.broadcast(offsets), pid == offsets["__pid"], "inner")
    local = F.col("__mono").bitwiseAND(F.lit((1 << 33) - 1))
    return out.withColumn(position, F.col("__off") + local).drop("__mono", "__pid", "__off")


def tile_parts(df: DataFrame, value: str, key: str, tile: Callable[[Column, Column], Column],
               measures: Sequence[Column], descending: bool = False) -> DataFrame:
    """(tile, value, rows, measures...): aggregates of ``df`` per tile and value, for the caller to add up per tile.

    ``tile(i, n)`` names the tile of the row at 0-based position i of n, in the order of ``value`` (null is the smallest)
    and then ``key``, which must be unique. ``measures`` are named aggregates of the rows.
    """
    checkpoint_dir(df.sparkSession)
    aggs = [F.count(F.lit(1)).alias("rows"), *measures]
    hist = df.groupBy(value).agg(*aggs)
    empty = F.col(value).isNull()
    sizes = hist.agg(F.sum("rows").alias("__n"), F.coalesce(F.sum(F.when(empty, F.col("rows"))), F.lit(0)).alias("__nulls"))
    counted = cumulative_by_value(hist.filter(~empty), value, ["rows"], descending=descending).unionByName(
        hist.filter(empty).withColumn("before_rows", F.lit(0).cast("long"))).crossJoin(F.broadcast(sizes))
    if descending:
        start = F.when(empty, F.col("__n") - F.col("__nulls")).otherwise(F.col("before_rows"))
    else:
        start = F.when(empty, F.lit(0)).otherwise(F.col("before_rows") + F.col("__nulls"))
    placed = (counted.withColumn("__start", start)
              .withColumn("tile", tile(F.col("__start"), F.col("__n")))
              .withColumn("__last", tile(F.col("__start") + F.col("rows") - 1, F.col("__n")))
              .drop("before_rows", "__nulls").checkpoint())
    whole = placed.filter(F.col("tile") == F.col("__last")).drop("__start", "__last", "__n")
    # Fewer values than tiles lie on a border, so this table is small.
    borders = placed.filter(F.col("tile") != F.col("__last")).select(
        F.col(value).alias("__v"), "__start", "__n",
        F.coalesce(F.sum("rows").over(Window.orderBy("__start").rowsBetween(_UNB, -1)), F.lit(0)).alias("__skip"))
    on_border = df.join(F.broadcast(borders), df[value].eqNullSafe(borders["__v"])).drop("__v")
    at = F.col("__start") + F.col("__i") - F.col("__skip")
    split = (row_positions(on_border, [F.asc("__start"), F.asc(key)], "__i")
             .withColumn("tile", tile(at, F.col("__n"))).groupBy("tile", value).agg(*aggs))
    return whole.unionByName(split)


def seeded_hash(key, seed) -> Column:
    """Hex md5 of ``seed:key``; identical in Spark and DuckDB, independent of partitioning."""
    k = key if isinstance(key, Column) else F.col(key)
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def _hash_bucket(prefix_chars: int = 4) -> Column:
    return F.conv(F.substring("__h", 1, prefix_chars), 16, 10).cast("int")


def first_by_hash(df: DataFrame, key: str, seed, stratum: str, quotas: DataFrame, flag: str = "first") -> DataFrame:
    """Add ``flag``: whether :func:`hash_positions` puts the row below its stratum's quota.

    ``quotas`` holds one row (stratum, quota) for each stratum; rows without one are not among the first.
    """
    d = df.withColumn("__h", seeded_hash(key, seed)).withColumn("__b", F.coalesce(_hash_bucket(), F.lit(-1)))
    totals = d.groupBy(stratum, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = F.coalesce(F.sum("__n").over(Window.partitionBy(stratum).orderBy("__b").rowsBetween(_UNB, -1)), F.lit(0))
    # The last bucket that starts below the quota: earlier ones lie below it as a whole, later ones above.
    borders = (totals.withColumn("__off", before).join(F.broadcast(quotas), stratum)
               .filter(F.col("__off") <= F.col("quota")).groupBy(F.col(stratum).alias("__s"))
               .agg(F.max("__b").alias("__border"), F.min(F.col("quota") - F.col("__off")).alias("__left")))
    d = d.join(F.broadcast(borders), d[stratum] == borders["__s"], "left")
    on_border = F.coalesce(F.col("__b") == F.col("__border"), F.lit(False))
    place = F.row_number().over(Window.partitionBy(stratum).orderBy("__h", key))
    whole = d.filter(~on_border).withColumn(flag, F.coalesce(F.col("__b") < F.col("__border"), F.lit(False)))
    split = d.filter(on_border).withColumn(flag, place <= F.col("__left"))
    return whole.unionByName(split).select(*df.columns, flag)


def hash_positions(df: DataFrame, key: str, seed, strata: Sequence[str] = (),
                   position: str = "position", prefix_chars: int = 4) -> DataFrame:
    """Position of each row within its stratum when ordered by ``seeded_hash(key, seed)`` (then key)."""
    strata = list(strata)
    h = seeded_hash(key, seed)
    # Bytes sort as their hex digits do and take half the room on the way.
    d = df.withColumn("__h", h).withColumn("__b", _hash_bucket(prefix_chars)).withColumn("__h", F.unhex("__h"))
    totals = d.groupBy(*strata, "__b").agg(F.count(F.lit(1)).alias("__n"))
    wb = Window.partitionBy(*strata).orderBy("__b").rowsBetween(_UNB, -1)
    offsets = totals.select(*strata, "__b",
                            F.coalesce(F.sum("__n").over(wb), F.lit(0)).alias("__off"))
    d = _join_small(d, offsets, strata + ["__b"])
    wi = Window.partitionBy(*strata, "__b").orderBy("__h", key)
    return (d.withColumn(position, F.col("__off") + F.row_number().over(wi) - 1)
            .drop("__h", "__b", "__off"))
