"""Session helpers: shared checkpoint and output locations.

On a cluster both locations come from the session configuration and point at
shared storage; nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "churnlens.output.dir"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files go as soon as the query that wrote them has ended."""
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering ``spark.checkpoint.dir`` if needed.

    When the session names none, checkpoints go under :func:`output_dir`, which
    a cluster configures on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        # Unset: use a folder under the configured output location, never a machine-local temp folder.
        configured = f"{output_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession) -> str:
    """Root folder for written tables and exports.

    ``churnlens.output.dir`` if set, else a folder inside Spark's warehouse
    location, which a cluster configures on shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/churnlens"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output `name`, so that results of earlier runs stay readable."""
    return f"{output_dir(spark)}/{name}/{uuid4()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet and read back, so that each later step reads only the columns it needs."""
    path = run_dir(df.sparkSession, name)
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def round_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores the tables of an iteration in the shared checkpoint folder, for as long as the block runs.

    Unlike a checkpoint, a stored file tells the planner its real size;
    checkpoints carry estimates, which multiply from round to round.
    """
    folder = f"{checkpoint_dir(spark)}/rounds-{uuid4()}"

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid4()}"
        with freeing_shuffles(spark):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders under `root` whose write ended, in order of their names; none if `root` is not there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    folders = [f.getPath() for f in files.listStatus(path)]
    return sorted(f.toString() for f in folders
                  if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))
