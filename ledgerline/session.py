"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC so that zoned event times and dates agree
# with the stored data, AQE so that shuffle partitions are coalesced or split
# at run time, and skew handling for the hot customer / item / actor keys.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams emit on arrival (update-mode aggregates, de-duplication) and run as
    # incremental availableNow jobs; a trailing batch without data would only evict
    # watermarked state, which the next run's first batch evicts as well.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults applied.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` to
    the data (AQE coalesces small ones). Locally, one partition per core.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting (a test or a laptop run) gets a private folder of its own; a
    cluster session without it is a configuration error, because a
    machine-local folder does not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), purpose, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The rows are written under the shared checkpoint root, so later stages
    and retries read them back instead of recomputing the plan, and the
    copy survives the loss of an executor (a cached or locally
    checkpointed copy would not). Meant for small intermediate tables that
    several joins or iterations reuse.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd"))
    return df.checkpoint(eager=True)


def write_through(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint root and read it back.

    One job computes and writes the rows; every later reader scans the
    table instead of re-running the plan, and the files outlive a lost
    executor. Used where one intermediate result feeds several branches of
    a plan.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
