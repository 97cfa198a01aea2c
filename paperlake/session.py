"""Session settings and shared-storage helpers.

Jobs never pick machine-local folders on a cluster. Scratch tables and
checkpoints live under the folder the cluster names in ``spark.checkpoint.dir``;
a fallback temporary folder is created only for local-mode sessions that leave
it unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a "small" side is no longer broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on: UTC wall clock and AQE."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    # A JSON object with a repeated name is still an object; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> SparkSession:
    """Send this package to the executors' Python workers, once per application."""
    app = spark.sparkContext.applicationId
    if app not in _SHIPPED:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="paperlake-pkg-"), "paperlake.zip")
        with zipfile.ZipFile(archive, "w") as zipped:
            for folder, _, files in os.walk(package):
                for f in files:
                    if f.endswith(".py"):
                        path = os.path.join(folder, f)
                        zipped.write(path, os.path.relpath(path, os.path.dirname(package)))
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(app)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_root = spark.conf.get("spark.checkpoint.dir", None)
    if conf_root:
        sc.setCheckpointDir(conf_root)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paperlake-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/paperlake/{label}-{uuid.uuid4().hex[:12]}"


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive executor loss, unlike cached blocks. An eager
    checkpoint computes the frame once, in the job that writes its files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when a row count proves it small; else leave it to the planner."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_files(spark: SparkSession, root: str) -> list[str]:
    """Recursively list file paths under ``root`` (metadata only, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return out


# Bytes one task of a sorted write should handle.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
MAX_PARTITIONS = 200_000


def sized_partitions(df: DataFrame) -> int:
    """Task count for a range-partitioned write of ``df``: about 128 MB per task.

    Range partitions are not split by adaptive execution, so the count is
    taken from the optimizer's size estimate, never below the configured
    shuffle partitions.
    """
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return base
    return max(base, min(MAX_PARTITIONS, -(-size // TARGET_PARTITION_BYTES)))
