"""Session helpers: UTC time, checkpoint folder and a working folder for outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_DIR_CONF = "starmart.work.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "starmart") -> SparkSession:
    """A session for local runs: UTC, AQE on, UI off, few shuffle partitions."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All calendar parts and timestamp texts in this package are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. When it is unset and the master is
    local (tests, single machine), a fresh folder is created and registered;
    on a cluster an unset folder is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="starmart-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of a job.

    It lives under ``starmart.work.dir`` when set, else beside the checkpoint
    folder, so it is on shared storage whenever the checkpoint folder is.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "-work"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be listed by Python."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def materialize(df, name: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and return it read back.

    This cuts the lineage like ``checkpoint()`` in a single job (a reliable
    RDD checkpoint of an unpersisted plan computes it twice) and stores the
    rows column-wise. Values of nondeterministic columns (ids) are fixed once
    written. The folder is unique per call.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/materialized/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def large_data_settings(input_bytes: int, partition_bytes: int = 200 * 1024 * 1024) -> dict[str, str]:
    """Session settings for inputs of ``input_bytes`` (pass to ``SparkSession.builder.config``).

    The shuffle partition count is an upper bound of about one partition per
    ``partition_bytes`` of input, which AQE coalesces down from; skew-join
    splitting stays on for hot songs and listeners.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.session.timeZone": "UTC",
    }
