"""Approximate jobs stay inside their stated error bounds."""


import duckdb
import numpy as np

from pomona.plans import image_reports, listing


def _con(data_dir):
    con = duckdb.connect()
    for t in ("image_scan", "object_listing", "embeddings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def test_size_quantiles_rank_within_one_percent(spark, sf01):
    con = _con(sf01)
    sizes = {}
    for sc, size in con.execute(
            "SELECT storage_class, arg_max_null(size, (last_modified, size)) FROM object_listing "
            "WHERE NOT ends_with(key, '/') GROUP BY key, storage_class").fetchall():
        sizes.setdefault(sc, []).append(size)
    for r in listing.approx_object_size_quantiles_job(spark, sf01).collect():
        group = np.array(sizes[r["storage_class"]])
        assert r["objects"] == len(group)
        below = (group < r["size_q"]).sum()
        at_most = (group <= r["size_q"]).sum()
        lo, hi = (r["q"] - 0.01) * len(group), (r["q"] + 0.01) * len(group)
        assert at_most >= lo and below <= hi


def test_distinct_estimates_within_bounds(spark, sf01):
    con = _con(sf01)
    exact = dict(con.execute(
        "SELECT url_decode(string_split(image.origin, '/')[-2]), "
        "count(DISTINCT (image.height, image.width, image.nChannels, md5(image.data))) "
        "FROM image_scan WHERE image.height > 0 GROUP BY 1").fetchall())
    for r in image_reports.approx_distinct_images_job(spark, sf01).collect():
        n = exact[r["label"]]
        err = abs(r["distinct_estimate"] - n)
        assert err <= 2 if n < 40 else err <= 0.05 * n


def test_distinct_images_counts_every_origin_once(spark):
    row = "s3a://b/Training/Plum/{}.jpg"
    images = spark.createDataFrame(
        [(row.format(1), 1, 1, 1, 0, b"a"), (row.format(1), 1, 1, 1, 0, b"a"),  # read twice
         (row.format(1), 1, 1, 1, 0, b"b"),  # changed between two reads
         (row.format(2), 1, 1, 1, 0, b"a"), (row.format(3), 1, 1, 1, 0, None), (row.format(4), -1, -1, -1, -1, b"")],
        "origin string, height int, width int, nChannels int, mode int, data binary")
    got = image_reports.approx_distinct_images(images).collect()
    assert [(r["label"], r["images"]) for r in got] == [("Plum", 3)]
    assert got[0]["distinct_estimate"] in (2, 3)
