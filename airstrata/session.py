"""Session and scratch-space helpers.

Jobs that must materialise intermediate results (positions over a global order,
stream checkpoints, written layers that are read back) keep them under the shared
folder the cluster names in `spark.checkpoint.dir`, never on a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SNAPSHOT_SPLIT = "16m"


def build_session(app_name: str = "airstrata", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for the library: UTC, AQE on, UI off unless configured."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def limit_split_size(spark: SparkSession) -> None:
    """Lower the session's input split size to suit snapshots; a lower setting stays.

    Their hourly arrays become some 40 times as many bytes of rows. With the default of 128 MB, each
    task would sort more rows than its memory holds, and write them all to disk before it leaves out
    older versions. A split holds one row group at least, whatever the setting.
    """
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if in_bytes(spark.conf.get(SPLIT_SETTING)) > in_bytes(SNAPSHOT_SPLIT):
        spark.conf.set(SPLIT_SETTING, SNAPSHOT_SPLIT)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, from the session.

    When the session names none and Spark runs in local mode (tests, a laptop), a
    fresh temporary folder is set. On a cluster a missing setting is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="airstrata-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has somewhere shared to write."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/airstrata/{label}-{uuid.uuid4().hex[:12]}"
