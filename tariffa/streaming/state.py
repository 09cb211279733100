"""Exactly-once state for ``foreachBatch`` sinks, without overwriting anything.

Each micro-batch writes its outputs to fresh ``<name>/batch=<id>/version=<v>``
folders and then commits ``batch=<id>`` with that version (see
:mod:`tariffa.storage`).  Readers only see committed batches, and a batch that
is already committed is skipped when Structured Streaming replays it after a
restart.  Together with the stream's own checkpoint this gives exactly-once
results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import storage
from ..storage import exists


def _batches(spark: SparkSession, root: str) -> dict[int, str]:
    out = {}
    for key in storage.committed_keys(spark, root):
        out[int(key.split("=", 1)[1])] = storage.committed_version(spark, root, key)
    return out


def committed(spark: SparkSession, root: str) -> int:
    """Id of the last committed batch, -1 when none."""
    done = _batches(spark, root)
    return max(done) if done else -1


def new_attempt() -> str:
    return storage.new_version()


def batch_path(root: str, name: str, batch_id: int, attempt: str) -> str:
    return f"{root}/{name}/batch={batch_id}/version={attempt}"


def commit(spark: SparkSession, root: str, batch_id: int, attempt: str) -> None:
    storage.commit(spark, root, f"batch={batch_id}", attempt)


def read_batches(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All committed batches of ``name`` as one DataFrame (None before the first)."""
    paths = [batch_path(root, name, b, v) for b, v in sorted(_batches(spark, root).items())]
    paths = [p for p in paths if exists(spark, p)]
    return spark.read.parquet(*paths) if paths else None


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The snapshot written by the last committed batch."""
    done = _batches(spark, root)
    if not done:
        return None
    last = max(done)
    path = batch_path(root, name, last, done[last])
    return spark.read.parquet(path) if exists(spark, path) else None
