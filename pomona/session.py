"""Session helpers: scratch space on shared storage and safe broadcasting."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may hold to be broadcast after a counted check
# (about 100 MB for rows of a few hundred bytes).
DEFAULT_BROADCAST_ROWS = 500_000

# Rows per Arrow batch for operators whose output rows are larger than their
# input (a thumbnail resized to 224x224x3 is 150 KB): Spark bounds input
# batches by bytes, but a scalar UDF's output batch has as many rows.
IMAGE_BATCH_ROWS = 256

# Bytes per Arrow batch for operators that send whole texts to Python workers.
TEXT_BATCH_BYTES = 4 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables are written there so that a lost executor only costs
    a recomputation from the last written table. The folder must be on storage
    that every executor sees (HDFS, S3, a shared mount).
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root and re.match(r"local(\[|$)", sc.master):  # one machine: any folder of its own will do
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder with "
            "SparkContext.setCheckpointDir or the spark.checkpoint.dir setting"
        )
    return root.rstrip("/")


_MADE: set = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one intermediate table."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table, only if this process made it with :func:`scratch_path`."""
    if path not in _MADE:
        raise ValueError(f"{path} was not made by scratch_path in this process")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _MADE.discard(path)


def write_and_reload(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as Parquet on shared storage and read it back.

    This cuts the lineage (a lost executor does not re-run the upstream plan)
    and lets later stages reuse the result without recomputing it.
    """
    return write_scratch(df, name)[0]


def write_scratch(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Like :func:`write_and_reload`, also returning the path (for :func:`remove_scratch`)."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), path


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a narrow scan over the cluster's cores before heavy per-row work.

    A Parquet file with a single row group feeds a single task; Python pixel
    kernels after it would run on one core. Large inputs already arrive in
    many partitions and pass through unchanged, with no extra shuffle. Call
    this on a plain scan: the partition count is read from the file plan.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; otherwise leave the join to shuffle.

    Spark's own size estimate for an aggregated or filtered subplan is often
    far off, so the row count is checked explicitly.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``pomona`` importable by Python workers started from any directory.

    The package is zipped in memory once per application, written through
    Hadoop's file system API into the shared checkpoint folder (local,
    HDFS, S3 alike) and added with ``addPyFile``. Without a checkpoint folder
    the package is expected to be installed on the workers.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    try:
        target = scratch_path(spark, "pomona-package") + ".zip"
    except RuntimeError:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for root, _dirs, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(path.toUri().toString() if "://" in target else target)
    _SHIPPED.add(sc.applicationId)


def bound_text_batches(spark: SparkSession) -> None:
    """Send texts to Python workers :data:`TEXT_BATCH_BYTES` at a time, unless the session names another limit.

    Otherwise whole texts travel ten thousand at a time, and each task holds them
    several times over: beside Spark's heap while they are sent, and in its Python worker.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, f"{TEXT_BATCH_BYTES}b")


def compress_written_pixels(spark: SparkSession) -> None:
    """Write Parquet tables with Zstandard from now on, unless the session names another codec.

    Resized images are smooth, and Spark's default codec hardly shortens them.
    """
    key = "spark.sql.parquet.compression.codec"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, "zstd")


def bound_arrow_batches(spark: SparkSession, rows: int = IMAGE_BATCH_ROWS) -> None:
    """Lower ``spark.sql.execution.arrow.maxRecordsPerBatch`` to ``rows`` if it is larger."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(key))
    if current <= 0 or current > rows:
        spark.conf.set(key, str(rows))
