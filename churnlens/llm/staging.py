"""Materialise intermediate tables in the shared checkpoint folder, and number rows without a global sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import checkpoint_dir, freeing_shuffles

def cut(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder.

    Later steps read the stored copy, so a lost executor costs them nothing
    that came before. The shuffle files behind the rows are freed at once,
    which keeps the disk at the largest step instead of the sum of all steps.
    """
    checkpoint_dir(df.sparkSession)
    with freeing_shuffles(df.sparkSession):
        return df.checkpoint()


def numbered(stored: DataFrame, key: str, name: str) -> DataFrame:
    """Add `name`: a number for each row, gapless from 0 within each value of an integer `key`.

    `stored` comes from :func:`cut`, so that its partitions and their order are
    fixed. Rows are counted by partition, and a partition's numbers start after
    those of the partitions before it; no group of equal keys meets in one task.
    """
    with_part = stored.withColumn("_part", F.spark_partition_id())
    counts = with_part.groupBy("_part", key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))

    def count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            values, inverse, sizes = np.unique(keys, return_inverse=True, return_counts=True)
            order = np.argsort(inverse, kind="stable")
            place = np.empty(len(keys), np.int64)
            place[order] = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            place += np.array([seen.get(v, 0) for v in values.tolist()], np.int64)[inverse] if len(values) else 0
            for v, n in zip(values.tolist(), sizes.tolist()):
                seen[v] = seen.get(v, 0) + n
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "_local"])

    schema = with_part.withColumn("_local", F.lit(0).cast("long")).schema
    return (with_part.mapInArrow(count_up, schema).join(offsets, ["_part", key])
            .withColumn(name, F.col("_local") + F.col("_offset")).drop("_part", "_local", "_offset"))
