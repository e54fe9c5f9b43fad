"""File stores: listing into a manifest DataFrame and copying between stores.

Stores are named by path or URI, or given as objects of :mod:`pomona.sources.store`.

Listing is distributed: a task lists a bounded number of keys, page by page, and
hands the rest back as smaller parts (folders, or ranges of keys) for the tasks
of the next pass. One flat bucket of any size is thus shared by all cores.

Copying runs in tasks too. A file appears under its key only when it is whole, so
a retried or repeated task leaves the same file, and the status table is written
once and read back, so Spark never repeats the side effects by recomputing a lazy plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.session import ship_package, write_and_reload
from pomona.sources.store import file_store

MANIFEST_SCHEMA = "path string, key string, is_dir boolean, length bigint"
KEYS_PER_LISTING = 100_000  # keys that a task lists of one part before it hands back the rest
FILES_PER_COPY_TASK = 20_000  # keeps a retried copy task short
STATUS_SCHEMA = "key string, dest string, status string, bytes bigint"


def _lister(store, prefix: str, limit: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch["rest"]:
                for entries, rest in store.pages(part, prefix, limit):
                    yield pd.DataFrame([(k, n, None) for k, n in entries] + [(None, None, r) for r in rest],
                                       columns=["key", "length", "rest"]).astype({"length": "Int64"})
    return run


def list_files(spark: SparkSession, root, prefix: str = "", keys_per_listing: int = KEYS_PER_LISTING) -> DataFrame:
    """Manifest (path, key, is_dir, length) of every key under ``root``.

    Keys are relative to the root, '/'-separated, with a trailing '/' for
    folders; only keys starting with ``prefix`` are kept (case-sensitively).
    Zero-byte files and hidden or '_' names are listed like any other. A bucket
    has a folder only where it holds a key for it.
    """
    ship_package(spark)
    store = file_store(root)
    parts, waiting, passes = spark.createDataFrame([(store.start(prefix),)], "rest string"), 1, []
    while waiting:
        passes.append(write_and_reload(
            parts.repartition(min(waiting, 10_000)).mapInPandas(
                _lister(store, prefix, keys_per_listing), "key string, length bigint, rest string"), "listing"))
        parts = passes[-1].where("rest IS NOT NULL").select("rest")
        waiting = parts.count()
    folder = F.col("key").endswith("/")
    return reduce(DataFrame.union, passes).where("key IS NOT NULL").select(
        F.concat(F.lit(f"{store.uri}/"), "key").alias("path"), "key", folder.alias("is_dir"),
        F.when(folder, 0).otherwise(F.col("length")).cast("bigint").alias("length"))


def unsafe_key(key: str) -> bool:
    """A key that would land outside a target root: a '..' segment or a leading '/'."""
    return key.startswith("/") or ".." in key.split("/")


def _copier(source, target):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key in batch["key"]:
                allowed, size = not unsafe_key(key) and target.holds(key), 0
                if allowed:
                    with source.read(key) as stream:
                        size = target.write(key, stream)
                out.append((key, f"{target.root}/{key}", "ok" if allowed else "rejected", size))
            yield pd.DataFrame(out, columns=["key", "dest", "status", "bytes"])
    return run


def _folder_maker(target):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key in batch["key"]:
                if not unsafe_key(key) and target.holds(key):
                    target.make_folder(key)
            yield batch.iloc[0:0]
    return run


def copy_files(manifest: DataFrame, source, target, status_path: str, partitions: int | None = None) -> DataFrame:
    """Copy the manifest's files from ``source`` to ``target`` under the same keys.

    Folder rows create folders (empty ones included). Keys that would escape the
    target, or that it cannot spell, are rejected. Returns (key, dest, status,
    bytes), one row per distinct file key, read back from ``status_path``.
    """
    spark = manifest.sparkSession
    ship_package(spark)
    source, target = file_store(source), file_store(target)
    distinct = manifest.select("key", "is_dir").distinct()
    folders = distinct.where("is_dir").select("key")
    folders.mapInPandas(_folder_maker(target), "key string").write.format("noop").mode("overwrite").save()
    files = write_and_reload(distinct.where("NOT is_dir").select("key"), "copy_manifest")
    n = partitions or max(spark.sparkContext.defaultParallelism, -(-files.count() // FILES_PER_COPY_TASK))
    try:
        # In order of key, since stores serve neighbouring objects fastest one after the other.
        (files.repartitionByRange(n, "key").sortWithinPartitions("key").mapInPandas(_copier(source, target), STATUS_SCHEMA)
         .write.mode("overwrite").parquet(status_path))
    finally:
        target.finish()
    return spark.read.parquet(status_path)


def bucket_download(spark: SparkSession, bucket, target, status_path: str, prefix: str = "") -> DataFrame:
    """Copy every object under ``prefix`` of a bucket into a local or shared folder tree."""
    return copy_files(list_files(spark, bucket, prefix), bucket, target, status_path)


def tree_upload(spark: SparkSession, tree, bucket, status_path: str, pattern: str = ".jpg") -> DataFrame:
    """Upload files whose name contains ``pattern`` (case-sensitive) under their relative keys.

    Returns (rel_key, status, bytes), one row per selected file.
    """
    name = F.substring_index("key", "/", -1)
    chosen = list_files(spark, tree).where(~F.col("is_dir") & (F.instr(name, pattern) > 0))
    status = copy_files(chosen, tree, bucket, status_path)
    return status.select(F.col("key").alias("rel_key"), "status", "bytes")


def resume_download(spark: SparkSession, plan: DataFrame, bucket, target, status_path: str) -> DataFrame:
    """Copy only the keys of a resume plan (``key`` column); finished files are not touched."""
    keys = plan.select("key").distinct().withColumn("is_dir", F.col("key").endswith("/"))
    return copy_files(keys, bucket, target, status_path)
