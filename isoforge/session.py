"""Session helpers: a recommended SparkSession and per-run output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(master: str | None = None, app: str = "isoforge", shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are designed for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at runtime and
    splits skewed join partitions; the session time zone is UTC so that dates print the
    same everywhere; the web UI stays off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is set, as
    tests need. On a cluster the setting is required: a machine-local folder would be
    lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running isoforge jobs")
        configured = tempfile.mkdtemp(prefix="isoforge-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's written output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Write ``df`` as Parquet below the checkpoint folder and return it as read from there.

    Used between iterations of loops so plans stay short and a lost executor does not
    force recomputation from the start. A file has a known size; a checkpointed plan would
    keep its estimate, which every self-join of a loop multiplies.
    """
    path = run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df):
    """Give a CPU-heavy Python kernel at least one input partition per core.

    A table stored as few large row groups scans as few partitions; spreading it
    round-robin costs one shuffle of its rows but lets every core run the kernel. Scans
    of many files (the usual case on a cluster) are left alone. Only file names are looked
    at, so no job runs for it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < cores:
        return df.repartition(cores)
    return df
