"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tidemark.operators.rowwise import PARSE_PARTITIONS


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for development runs; clusters bring their own settings."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tidemark")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(PARSE_PARTITIONS, str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs put checkpoints, landing batches and keyed targets below it, so every
    executor and a restarted driver see the same files. A session started
    without that setting may name one with ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def ensure_shared_root(spark: SparkSession, fallback: str) -> None:
    """Name ``fallback`` as the shared folder when the session has none (local runs, tests)."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(fallback)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


#: Session setting: where jobs that resume keep their state from run to run.
STATE_FOLDER = "spark.tidemark.stateFolder"


def state_folder(spark: SparkSession, job: str) -> str:
    """The lasting folder of ``job`` below STATE_FOLDER, which all executors must share; a fresh one where that is unset."""
    root = spark.conf.get(STATE_FOLDER, None)
    return f"{root.rstrip('/')}/{job}" if root else run_folder(spark, job)


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Spark settings sized for jobs that read about ``input_bytes``.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``;
    adaptive execution then merges small ones, splits skewed ones in joins, and
    switches to broadcast joins when a side turns out small at run time. Scan
    splits use the same target, so one task's input fits in executor memory.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    target = str(target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": target,
        "spark.sql.session.timeZone": "UTC",
    }
