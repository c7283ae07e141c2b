"""Spark session helpers: recommended settings, checkpoint and output folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "ledgerlens.output.dir"
# With it, Spark deletes what a query has shuffled when the query ends, not when it next collects garbage.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the operators expect.

    Adaptive execution re-plans joins and coalesces small shuffles at run time,
    and skew-join splitting protects the group-statistic joins from hot keys.
    The UI stays off: jobs are batch and non-interactive.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting it if needed.

    The folder named by ``spark.checkpoint.dir`` is used when present. Only a
    local-mode session without that setting gets a fresh temporary folder; a
    cluster session without it is an error, because checkpoints must live on
    storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage (for example "
        "an object-store or HDFS folder) so that checkpoints survive executor loss")


def stored(df: DataFrame) -> DataFrame:
    """Write the rows to Parquet in the checkpoint folder, once, and read them from there.

    Like a checkpoint, but columns are compressed and later steps read only those they need.
    What was shuffled on the way is deleted at once.
    """
    return _written(df, f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}")


@contextmanager
def stored_for_now(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like :func:`stored`, whose files are deleted when the ``with`` block ends."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/for-now-{uuid.uuid4().hex}"
    try:
        yield lambda df: _written(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, job: str) -> str:
    """Folder a job writes its tables to when the caller names none.

    ``ledgerlens.output.dir`` wins; otherwise a fresh folder under the
    checkpoint folder is used, which is shared storage on a cluster.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = ensure_checkpoint_dir(spark).rstrip("/") + "/ledgerlens-output"
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
