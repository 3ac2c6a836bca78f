"""Spark session defaults and the shared working folder for written tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the library relies on.  Duplicate JSON keys keep the last value,
# as in PostgreSQL's jsonb, instead of making the whole body unparseable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (the stream-stream join that pairs registry rows with
    # version bodies) lives in RocksDB on local disk with incremental
    # checkpoints, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Bodies and answers take many times the room in memory that they take in a shuffle, so a task that sorts them
# gets less than Spark's usual 64 MB; otherwise it spills.  A size set by the user stays.
ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
ADVISORY_SIZE = "12m"


def build_session(master: str | None = None, app_name: str = "pxlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key in ("spark.sql.variant.allowDuplicateKeys",
                "spark.sql.sources.partitionOverwriteMode"):
        try:
            spark.conf.set(key, RECOMMENDED_CONF[key])
        except Exception:  # a locked or unknown setting keeps its value
            pass
    if spark.conf.get(ADVISORY_SIZE_KEY, None) is None:
        spark.conf.set(ADVISORY_SIZE_KEY, ADVISORY_SIZE)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if one is configured."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def workspace(spark: SparkSession) -> str:
    """Shared folder for tables this library writes.

    ``pxlake.workspace`` wins; otherwise a subfolder of the cluster's
    checkpoint folder; otherwise a subfolder of the SQL warehouse, which on
    a cluster is shared storage as well.
    """
    explicit = spark.conf.get("pxlake.workspace", None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/pxlake"


def output_path(spark: SparkSession, source_root: str, name: str) -> str:
    """Folder for table ``name`` derived from the inputs under ``source_root``."""
    tag = hashlib.md5(source_root.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{workspace(spark)}/{tag}/{name}"
