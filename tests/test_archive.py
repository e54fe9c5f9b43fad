"""Packing many small files: nothing is lost, packs keep their limits, one file needs one pack."""

import datetime
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from pomona.sources import archive

AT = datetime.datetime(2026, 3, 1, 12)
SCHEMA = "path string, modificationTime timestamp, content binary"


def _files(spark, sizes):
    return spark.createDataFrame([(f"s3a://b/é %20/{i:03d}.jpg", AT, bytearray(bytes([i % 251]) * n)) for i, n in enumerate(sizes)],
                                 SCHEMA).repartition(4)


def test_packs_hold_every_file_once_within_the_limit(spark, tmp_dir):
    sizes = [0, 10, 100, 51, 50, 49, 300, 0, 1, 99] * 12
    archive.pack_files(_files(spark, sizes), tmp_dir, limit=100)
    rows = archive.packed_files(spark, tmp_dir).collect()
    assert sorted((r.path, bytes(r.content)) for r in rows) == [(f"s3a://b/é %20/{i:03d}.jpg", bytes([i % 251]) * n) for i, n in enumerate(sizes)]
    packs = {}
    for r in rows:
        packs.setdefault(r.pack, []).append(len(r.content))
    assert all(sum(p) <= 100 or len(p) == 1 for p in packs.values())
    assert len(packs) <= 2 * sum(sizes) / 100 + 1
    assert archive.damaged_files(spark, tmp_dir).collect() == []

    one = archive.restore_file(spark, tmp_dir, "s3a://b/é %20/006.jpg")
    assert [len(r.content) for r in one.collect()] == [300]
    assert "PartitionFilters: [isnotnull(pack" in one._jdf.queryExecution().executedPlan().toString()
    assert archive.restore_file(spark, tmp_dir, "unknown").collect() == []


def test_packing_again_replaces_the_packs(spark, tmp_dir):
    archive.pack_files(_files(spark, [5] * 9), tmp_dir)
    archive.pack_files(_files(spark, [7] * 4), tmp_dir)
    assert [len(r.content) for r in archive.packed_files(spark, tmp_dir).collect()] == [7] * 4


def test_packing_no_files(spark, tmp_dir):
    archive.pack_files(_files(spark, [1]).limit(0), tmp_dir)
    assert archive.packed_files(spark, tmp_dir).collect() == archive.damaged_files(spark, tmp_dir).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_photo_archive(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    want = {r.path: (r.modificationTime, len(r.content), hashlib.sha256(r.content).hexdigest())
            for r in spark.read.parquet(f"{data}/photo_files.parquet").collect()}
    got = archive.photo_archive_job(spark, data, limit=20_000).collect()
    assert len(got) == len(want) and {r.path: tuple(r)[1:4] for r in got} == want


def test_tree_of_files(spark, tmp_dir):
    archive.write_tree(_files(spark, [3, 0, 5]), tmp_dir)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tmp_dir)
    assert sorted(r.n for r in found.select(F.length("content").alias("n")).collect()) == [3, 5]  # the source skips empty files
    assert [os.path.getsize(os.path.join(tmp_dir, "é %20", f"00{i}.jpg")) for i in range(3)] == [3, 0, 5]
