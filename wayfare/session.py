"""Session settings and shared storage locations.

The library never creates its own SparkSession inside an operator: callers pass one in.
`build_session` is a convenience for command-line runs and tests; it switches on adaptive
query execution (runtime join strategy, partition coalescing and skew-join splitting),
which every job in this package relies on at scale.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution re-plans joins from runtime sizes, merges
# small shuffle partitions and splits skewed ones (one hub airport or one popular user can
# hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "wayfare",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are designed for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Jobs that cut lineage or keep tables between runs write below it, so it must be storage
    every executor can reach (HDFS, an object store or a shared mount), never a disk local
    to one machine. Only a local-mode session without the setting gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode every task runs in this process, so a folder of its own is shared.
        root = tempfile.mkdtemp(prefix="wayfare-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure `DataFrame.checkpoint()` has a reliable directory to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A stable location below the shared checkpoint folder for tables a job keeps."""
    return "/".join([checkpoint_root(spark), "wayfare", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the storage that the path names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def dataset_tag(data_dir: str) -> str:
    """A short, stable name for an input folder, so outputs of different inputs never mix.

    Relative local paths count from the working directory; paths with a scheme stay as they are.
    """
    location = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    name = os.path.basename(location) or "data"
    return f"{name}-{hashlib.sha1(location.encode()).hexdigest()[:8]}"
