"""Many small files as few large ones, and back.

File tables have ``path``, ``modificationTime`` and ``content``, as Spark's ``binaryFile`` source
gives them. An archive is a folder of versions; each has its packs, one Parquet file per
pack, and an index from path to pack. A version counts once it is listed, so packing
anew replaces the earlier packs in one step and a stopped run leaves them as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.operators.dedup import distinct_by_key
from pomona.session import broadcast_if_small, scratch_path, ship_package, write_and_reload
from pomona.sources.store import open_store
from pomona.tables import load_table

PACK_BYTES = 1 << 20


def assign_packs(sizes: DataFrame, limit: int) -> DataFrame:
    """Add ``pack`` to (path, bytes) rows: at most ``limit`` bytes a pack, or a single larger file.

    Files above half the limit get a pack each. The others stand in a row by path, and those that begin
    in the same half-limit stretch share one. That makes at most 2 * total / limit + 1 packs. Where
    each begins follows from sums per task, so no task sees all files.
    """
    by_path = sizes.repartitionByRange("path").sortWithinPartitions("path")
    rows = write_and_reload(by_path.withColumn("part", F.spark_partition_id()), "file-sizes")
    small = rows.where(F.col("bytes") <= limit / 2)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = small.groupBy("part").agg(F.sum("bytes").alias("n")).select(  # one row per task
        "part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum("bytes").over(earlier.partitionBy("part").orderBy("path")), F.lit(0))
    begins = F.floor((F.col("base") + F.col("inside")) * 2 / F.lit(limit)).cast("string")
    shared = small.withColumn("inside", inside).join(F.broadcast(parts), "part").select(
        "path", F.concat(F.lit("shared-"), F.lpad(begins, 12, "0")).alias("pack"))
    single = rows.where(F.col("bytes") > limit / 2).select("path", F.concat(F.lit("single-"), F.sha2("path", 256)).alias("pack"))
    return shared.union(single)


def pack_files(files: DataFrame, folder: str, limit: int = PACK_BYTES) -> None:
    """Write the files, one row per path, as a new version of the archive in ``folder``."""
    version = f"{folder}/{uuid.uuid4().hex}"
    spark = files.sparkSession
    packs = write_and_reload(assign_packs(files.select("path", F.octet_length("content").cast("bigint").alias("bytes")), limit), "packs")
    placed = files.select("path", "modificationTime", "content").join(broadcast_if_small(packs), "path")
    index = files.select("path", F.sha2("content", 256).alias("sha256")).join(broadcast_if_small(packs), "path")
    placed.repartition("pack").sortWithinPartitions("pack", "path").write.partitionBy("pack").parquet(f"{version}/packs")
    index.write.parquet(f"{version}/index")
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("at")).write.mode("append").parquet(f"{folder}/versions")


def _newest(spark: SparkSession, folder: str) -> str:
    return spark.read.parquet(f"{folder}/versions").agg(F.max(F.struct("at", "version")).alias("v")).first()["v"]["version"]


_PACKED = "path string, modificationTime timestamp, content binary, pack string"


def packed_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files of the archive's newest version: path, modificationTime, content and pack."""
    return spark.read.schema(_PACKED).parquet(f"{_newest(spark, folder)}/packs")


def pack_index(spark: SparkSession, folder: str) -> DataFrame:
    """Path, pack and the digest that each file had before it was packed."""
    return spark.read.parquet(f"{_newest(spark, folder)}/index")


def restore_file(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """The row of one file, reading only the pack that holds it; no row for an unknown path."""
    found = pack_index(spark, folder).where(F.col("path") == path).first()
    files = packed_files(spark, folder)
    return files.where((F.col("pack") == found["pack"]) & (F.col("path") == path)) if found else files.limit(0)


def damaged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths that are missing from their pack, unknown to the index, or restored with another digest."""
    restored = packed_files(spark, folder).select("path", "pack", F.sha2("content", 256).alias("restored"))
    both = pack_index(spark, folder).join(restored, ["path", "pack"], "full")
    return both.where(~F.col("sha256").eqNullSafe(F.col("restored"))).select("path")


def write_tree(files: DataFrame, root: str) -> None:
    """Write every file's content under ``root`` at its key, the path without scheme and bucket.

    ``root`` is on storage that all executors share. A repeated task writes the same files again.
    """
    ship_package(files.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(root)
        for batch in batches:
            for key, content in zip(batch["key"], batch["content"]):
                store.create_dir(f"{base}/{key}".rsplit("/", 1)[0], recursive=True)
                with store.open_output_stream(f"{base}/{key}") as out:
                    out.write(content)
            yield batch[["key"]]

    key = F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/", "")
    files.select(key.alias("key"), "content").mapInPandas(write, "key string").write.format("noop").mode("overwrite").save()


def photo_archive_job(spark: SparkSession, data_dir: str, limit: int = PACK_BYTES) -> DataFrame:
    """Pack the whole table of photo files and describe every file as restored from its pack."""
    folder = scratch_path(spark, "photo-archive")
    pack_files(distinct_by_key(load_table(spark, data_dir, "photo_files"), "path"), folder, limit)
    lost = damaged_files(spark, folder).count()
    if lost:
        raise RuntimeError(f"{lost} files differ from their originals after packing")
    return packed_files(spark, folder).select("path", "modificationTime", F.octet_length("content").cast("bigint").alias("bytes"),
                                              F.sha2("content", 256).alias("sha256"), "pack")
