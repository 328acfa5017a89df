"""Session settings, table loading and shared scratch folders.

Jobs never change the settings of the session they are given. ``build_session`` is a
convenience for command-line use and tests; on a cluster, pass the cluster's session.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions (one renter owns a
# tenth of the rentals, one film a few percent of the copies). Streams keep their state on disk
# instead of in the executors' heap, since the ids of all payments stay in it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.csv.filterPushdown.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "kestrel",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with ``RECOMMENDED_CONF`` applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the export: ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark takes for it where it names none."""
    if ":/" in path:
        return path
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return default.rstrip("/") + path if default != "file:///" else f"file://{path}"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, saved models and side outputs under it, never under a
    machine-local temporary folder, so that a lost executor's work can be recomputed.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/kestrel/{label}-{uuid.uuid4().hex[:12]}"


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Several tables of the export, in the order named."""
    return [read_table(spark, root, name) for name in names]
