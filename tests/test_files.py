"""Listing and copying a test-built tree with awkward names."""

import os

import pytest
from pyspark.sql import DataFrameReader

from pomona.sources import files, images
from pomona.sources.store import BucketStore, split_range


def _tree(root):
    paths = {"a/x.jpg": b"1234", "a/empty.jpg": b"", "a/_hidden.jpg.bak": b"zz",
             "a/.dot": b"d", "b/c/deep.JPG": b"abc", "top.jpg": b"t",
             "Red Apple/mango+1 %.jpg": b"ok"}
    for i in range(1100):
        paths[f"many/f{i:04d}.txt"] = b"m"
    for rel, body in paths.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(body)
    os.makedirs(os.path.join(root, "empty_folder"))
    return paths


def test_list_files_lists_everything(spark, tmp_dir):
    root = os.path.join(tmp_dir, "src")
    paths = _tree(root)
    got = {r["key"]: r for r in files.list_files(spark, root).collect()}
    assert {k for k, r in got.items() if not r["is_dir"]} == set(paths)
    assert got["empty_folder/"]["is_dir"] and got["a/empty.jpg"]["length"] == 0
    assert got["top.jpg"]["path"].startswith("file://")
    assert got["b/c/deep.JPG"]["length"] == 3
    assert set(files.list_files(spark, root, "b/").toPandas()["key"]) == {"b/", "b/c/", "b/c/deep.JPG"}
    assert files.list_files(spark, root, "nothing/").count() == 0


def test_copy_is_idempotent_and_rejects_escaping_keys(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    _tree(src)
    dst = os.path.join(tmp_dir, "dst")
    first = files.bucket_download(spark, src, dst, os.path.join(tmp_dir, "s1"))
    second = files.bucket_download(spark, src, dst, os.path.join(tmp_dir, "s2"))
    assert sorted(first.collect()) == sorted(second.collect())
    assert os.path.isdir(os.path.join(dst, "empty_folder"))
    with open(os.path.join(dst, "Red Apple/mango+1 %.jpg"), "rb") as fh:
        assert fh.read() == b"ok"
    manifest = spark.createDataFrame([("x", "../escape.jpg", False, 1), ("y", "/abs.jpg", False, 1)],
                                     files.MANIFEST_SCHEMA)
    out = files.copy_files(manifest, src, dst, os.path.join(tmp_dir, "s3")).collect()
    assert {r["status"] for r in out} == {"rejected"}
    assert not os.path.exists(os.path.join(tmp_dir, "escape.jpg"))


def test_tree_upload_selects_jpg_case_sensitively(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    _tree(src)
    bucket = os.path.join(tmp_dir, "bucket")
    out = {r["rel_key"]: r for r in files.tree_upload(spark, src, bucket,
                                                      os.path.join(tmp_dir, "s")).collect()}
    assert set(out) == {"a/x.jpg", "a/empty.jpg", "a/_hidden.jpg.bak", "top.jpg",
                        "Red Apple/mango+1 %.jpg"}
    assert out["a/empty.jpg"]["bytes"] == 0 and out["a/x.jpg"]["status"] == "ok"


def test_resume_copies_only_planned_keys(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    _tree(src)
    dst = os.path.join(tmp_dir, "dst")
    os.makedirs(os.path.join(dst, "a"))
    with open(os.path.join(dst, "a", "x.jpg"), "wb") as fh:
        fh.write(b"finished earlier")  # made up for the test: a file an earlier run finished
    plan = spark.createDataFrame([("top.jpg",), ("b/c/deep.JPG",)], "key string")
    out = files.resume_download(spark, plan, src, dst, os.path.join(tmp_dir, "s")).collect()
    assert sorted(r["key"] for r in out) == ["b/c/deep.JPG", "top.jpg"]
    with open(os.path.join(dst, "a", "x.jpg"), "rb") as fh:
        assert fh.read() == b"finished earlier"


@pytest.fixture
def bucket():
    """A made-up bucket of 4,207 objects that answers listing requests page by page."""
    keys = sorted([f"photos/img{i:05d}.jpg" for i in range(4200)]
                  + ["photos", "photos/", "photos//x.jpg", "photos/../y.jpg", "photos/" + "n" * 300, "\u00e9t\u00e9.jpg", "zoo/"])

    class Client:
        def list_objects_v2(self, Bucket, Prefix, StartAfter, MaxKeys):
            found = [k for k in keys if k.startswith(Prefix) and k > StartAfter]
            return {"Contents": [{"Key": k, "Size": len(k)} for k in found[:MaxKeys]], "IsTruncated": len(found) > MaxKeys}

    return BucketStore("s3a://made-up", Client), keys


@pytest.mark.parametrize("limit", [1000, 100_000])
def test_buckets_are_listed_key_by_key_over_all_pages(spark, bucket, limit):
    store, keys = bucket
    got = files.list_files(spark, store, keys_per_listing=limit).collect()
    assert sorted(r["key"] for r in got) == keys
    assert {r["key"] for r in got if r["is_dir"]} == {"photos/", "zoo/"}
    assert {r["key"] for r in files.list_files(spark, store, "photos/img041", limit).collect()} == \
        {k for k in keys if k.startswith("photos/img041")}


def test_ranges_cover_every_later_key_once():
    ranges = split_range("a/img0001", "a/img0420", "b/x")
    assert ranges[0][0] == "a/img0420" and ranges[-1][1] == "b/x" and len(ranges) > 5
    assert all(left[1] == right[0] and left[0] < left[1] for left, right in zip(ranges, ranges[1:]))


def test_image_listing_leaves_out_block_places(spark, tmp_dir, monkeypatch):
    key, seen = "spark.sql.sources.ignoreDataLocality", []
    load = DataFrameReader.load

    def watched(self, *args, **options):
        seen.append(spark.conf.get(key))
        return load(self, *args, **options)

    monkeypatch.setattr(DataFrameReader, "load", watched)
    before = spark.conf.get(key)
    assert images.read_images(spark, tmp_dir).count() == 0
    assert seen == ["true"] and spark.conf.get(key) == before
