"""Image operators on small made-up image rows, including odd ones."""

import glob

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pomona.functions import paths as P
from pomona.operators import images as im
from pomona.operators.dedup import distinct_by_key
from pomona.operators.inference import ImageModel, embed_images
from pomona.functions.onnx_graph import channel_mean_model
from tests.conftest import image_frame


def _img(origin, h, w, c, seed):
    rng = np.random.default_rng(seed)
    data = rng.integers(0, 256, size=h * w * c, dtype=np.uint8).tobytes()
    return (origin, h, w, c, {1: 0, 3: 16, 4: 24}[c], data)


@pytest.fixture
def rows(spark):
    return image_frame(spark, [
        _img("s3a://b/fruit-shots/Training/Red%20Apple/a.png", 5, 7, 3, 1),
        _img("s3a://b/fruit-shots/Training/a+b%25/b.png", 4, 9, 4, 2),
        _img("s3a://b/fruit-shots/Test/Grey/c.png", 6, 3, 1, 3),
        # Made up for the test: how the image source reports a file it cannot decode.
        ("s3a://b/fruit-shots/Test/Bad/bad.jpg", -1, -1, -1, -1, b""),
    ])


def test_bgr_to_rgb_twice_is_identity(rows):
    good = rows.where("height > 0")
    back = im.bgr_to_rgb(im.bgr_to_rgb(good)).select("origin", "data")
    assert sorted(back.collect()) == sorted(good.select("origin", "data").collect())
    bad = im.bgr_to_rgb(rows.where("height < 0")).first()
    assert bad["data"] is None and bad["height"] == -1


def test_bgr_to_rgb_pixel(spark):
    df = image_frame(spark, [("o", 1, 1, 3, 16, bytes([3, 2, 1]))])
    assert im.bgr_to_rgb(df).first()["data"] == bytes([1, 2, 3])


def test_drop_alpha(spark):
    df = image_frame(spark, [("o", 1, 1, 4, 24, bytes([30, 20, 10, 40])),
                             ("bad", -1, -1, -1, -1, b"")])
    out = {r["origin"]: r for r in im.drop_alpha(df).collect()}
    assert out["o"]["data"] == bytes([30, 20, 10]) and out["o"]["nChannels"] == 3
    assert out["o"]["mode"] == 16
    assert out["bad"]["data"] == b"" and out["bad"]["height"] == -1


def test_grey_and_undecodable(spark):
    df = image_frame(spark, [("o", 1, 2, 3, 16, bytes([200, 200, 200, 1, 1, 0])),
                             ("bad", -1, -1, -1, -1, b"")])
    out = {r["origin"]: r for r in im.to_grey(df).collect()}
    assert out["o"]["data"] == bytes([200, 0]) and out["o"]["nChannels"] == 1
    assert out["o"]["mode"] == 0
    assert out["bad"]["data"] is None and out["bad"]["height"] == -1


def test_grey_thumbnail_shape(rows):
    out = im.grey_then_resize(rows, 224, 224).where("height > 0").collect()
    assert all(len(r["data"]) == 224 * 224 and r["nChannels"] == 1 for r in out)


@pytest.mark.parametrize("thumbnails", [im.resize_then_grey, im.grey_then_resize, im.resize_images])
@pytest.mark.parametrize("named, written", [(None, "ZSTD"), ("gzip", "GZIP")])
def test_thumbnails_are_written_compressed(spark, rows, tmp_dir, thumbnails, named, written):
    key = "spark.sql.parquet.compression.codec"
    before = spark.conf.get(key, None)
    spark.conf.unset(key)
    try:
        if named:
            spark.conf.set(key, named)
        thumbnails(rows, 32, 32).coalesce(1).write.parquet(f"{tmp_dir}/thumbnails")
        part, = glob.glob(f"{tmp_dir}/thumbnails/*.parquet")
        assert pq.read_metadata(part).row_group(0).column(0).compression == written
    finally:
        spark.conf.set(key, before) if before else spark.conf.unset(key)


def test_resize_udf_equals_kernel(rows):
    from pomona.functions import pixels as px

    for r in im.resize_images(rows, 11, 13).where("height > 0").collect():
        src = rows.where(F.col("origin") == r["origin"]).first()
        img = px.as_image(src["data"], src["height"], src["width"], src["nChannels"])
        assert r["data"] == px.resize(img, 11, 13).tobytes()


def test_pixel_array_rgb_order(spark):
    df = image_frame(spark, [("o", 1, 1, 4, 24, bytes([30, 20, 10, 40])),
                             ("g", 1, 1, 1, 0, bytes([9]))])
    out = {r["origin"]: r["pixels"] for r in im.pixel_array(df).collect()}
    assert out == {"o": [10, 20, 30], "g": [9, 9, 9]}


def test_black_pixel_normalisation(spark):
    df = image_frame(spark, [("o", 1, 1, 3, 16, bytes([0, 0, 0]))])
    got = im.normalize(df).first()["normalized"]
    assert np.allclose(got, [-103.939, -116.779, -123.68], atol=1e-4)


def test_labels_are_decoded_and_plus_kept(rows):
    got = dict(rows.select("origin", P.label("origin").alias("l")).collect())
    assert got["s3a://b/fruit-shots/Training/Red%20Apple/a.png"] == "Red Apple"
    assert got["s3a://b/fruit-shots/Training/a+b%25/b.png"] == "a+b%"


def test_split_and_key(rows):
    got = rows.select(P.split_of("origin").alias("s"), P.object_key("origin").alias("k")).collect()
    assert ("Training", "fruit-shots/Training/Red Apple/a.png") in [tuple(r) for r in got]


def test_repeated_rows_are_kept_once(spark):
    a = _img("o1", 3, 3, 3, 7)
    twin = ("o2",) + a[1:]
    df = image_frame(spark, [a, a, twin, _img("o3", 2, 2, 1, 8)])
    out = distinct_by_key(df, "origin")
    assert sorted(r["origin"] for r in out.collect()) == ["o1", "o2", "o3"]


def test_byte_equal_images_give_one_row_each_and_equal_features(spark):
    a = _img("s3a://b/x/A/1.png", 3, 3, 3, 7)
    twin = ("s3a://b/x/B/2.png",) + a[1:]
    df = image_frame(spark, [a, twin, a])
    model = ImageModel(channel_mean_model())
    out = embed_images(im.distinct_images(df), model).collect()
    assert len(out) == 2
    assert out[0]["features"] == out[1]["features"]


def test_embedding_independent_of_batch_size(spark, rows):
    small = ImageModel(channel_mean_model(), batch_size=1)
    big = ImageModel(channel_mean_model(), batch_size=64)
    a = dict(embed_images(rows, small).collect())
    b = dict(embed_images(rows.repartition(3), big).collect())
    assert a.keys() == b.keys() and all(np.array_equal(a[k], b[k]) for k in a)


def test_checksums_detect_transpose(spark):
    data = bytes(range(6))
    transposed = bytes([0, 3, 1, 4, 2, 5])
    df = image_frame(spark, [("a", 2, 3, 1, 0, data), ("b", 3, 2, 1, 0, transposed)])
    out = {r["origin"]: r for r in im.pixel_checksums(df).collect()}
    assert out["a"]["byte_sum"] == out["b"]["byte_sum"]
    assert out["a"]["weighted_sum"] != out["b"]["weighted_sum"]


def test_bloom_path_keeps_one_row_per_key(spark, sf001):
    from pomona.tables import load_table

    rows = load_table(spark, sf001, "object_listing")
    exact = rows.dropDuplicates(["key"])
    via_bloom = distinct_by_key(rows, "key", max_broadcast_keys=0)
    assert via_bloom.count() == exact.count()
    assert sorted(r["key"] for r in via_bloom.select("key").collect()) == \
        sorted(r["key"] for r in exact.select("key").collect())


def test_bloom_filter_has_no_false_negatives(spark):
    from pomona.operators import dedup

    keys = spark.range(0, 50000).selectExpr("concat('k', id) AS key")
    table, bits = dedup.bloom_filter(keys, ["key"], 50000)
    bc = spark.sparkContext.broadcast(table)
    h1, h2 = dedup._hashes(["key"])
    probe = spark.range(0, 100000).selectExpr("concat('k', id) AS key", "id")
    flags = probe.select("id", dedup._member_udf(bc, bits)(h1, h2).alias("m"))
    members = flags.where("id < 50000")
    assert members.where("not m").count() == 0
    false_pos = flags.where("id >= 50000 and m").count() / 50000
    assert false_pos < 0.03


def test_stored_rows_are_deduplicated_in_one_pass_over_the_payload(spark, tmp_dir):
    path = f"{tmp_dir}/scan.parquet"
    rows = [(f"k{i % 90}", b"x" * (i % 90)) for i in range(100)] + [(None, b"a"), (None, b"a")]
    spark.createDataFrame(rows, "key string, data binary").repartition(5).write.parquet(path)
    stored = spark.read.parquet(path)
    out = distinct_by_key(stored, "key")
    got = sorted((r["key"] or "", bytes(r["data"])) for r in out.collect())
    assert got == [("", b"a"), ("", b"a")] + sorted((f"k{i}", b"x" * i) for i in range(90))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert sum("data#" in line and "Relation" in line for line in plan.splitlines()) == 1
    doubled = stored.selectExpr("key", "data", "explode(array(1, 2)) AS copy").drop("copy")
    assert distinct_by_key(doubled, "key").where("key IS NOT NULL").count() == 90
