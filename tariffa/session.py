"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, UTC wall clock and adaptive
# execution (runtime broadcast conversion, partition coalescing, skew splits).
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}

# Sizing for large clusters, applied by :func:`configure_for_scale`: many
# initial shuffle partitions that adaptive execution coalesces towards the
# advisory size, so one setting serves both small days and the whole fact.
SCALE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
}


def configure_for_scale(spark: SparkSession, shuffle_partitions: int) -> SparkSession:
    """Settings for a large cluster: ``shuffle_partitions`` about input bytes / 128 MB."""
    configure(spark)
    for key, value in SCALE_CONF.items():
        spark.conf.set(key, value)
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume; static settings are left alone."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When the session names none, a local run gets a fresh folder, registered as the
    checkpoint directory so that later ``checkpoint()`` calls and written tables land
    in the same place.  On a cluster the setting is required: executors don't see a
    folder of the driver's machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="tariffa-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tariffa/{label}-{uuid.uuid4().hex[:12]}"
