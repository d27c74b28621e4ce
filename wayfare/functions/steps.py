"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from wayfare.session import ensure_checkpoint_dir


def kept(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and keep it in the shared checkpoint folder.

    The result survives lost executors and has no lineage. Disk-only caching during the
    write keeps Spark from computing the plan a second time for the checkpoint files.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    frame = frame.persist(StorageLevel.DISK_ONLY)
    saved = frame.checkpoint()
    frame.unpersist()
    return saved
