"""The flagship projection on made-up images: one row per image, CSV round trip, class order."""

import glob
import os

import numpy as np

from pomona.functions.onnx_graph import small_conv_model
from pomona.operators.inference import ImageModel
from pomona.plans import projection
from tests.conftest import image_frame


def _rows():
    rng = np.random.default_rng(11)
    rows = []
    for i, folder in enumerate(["mango", "Mango", "Red%20Apple", "a+b%25", "mango"] * 4):
        h, w, c = 6 + i % 5, 9 + i % 3, [3, 1, 4][i % 3]
        data = rng.integers(0, 256, size=h * w * c, dtype=np.uint8).tobytes()
        rows.append((f"s3a://b/fruit-shots/Training/{folder}/{i}.png", h, w, c,
                     {1: 0, 3: 16, 4: 24}[c], data))
    twin = rows[0]
    rows.append(("s3a://b/fruit-shots/Training/mango/twin.png",) + twin[1:])
    rows.append(rows[3])  # the same file read twice
    # Made up for the test: an undecodable file as the image source reports it.
    rows.append(("s3a://b/fruit-shots/Training/mango/broken.jpg", -1, -1, -1, -1, b""))
    return rows


def test_flagship_rows_and_csv(spark, tmp_dir):
    images = image_frame(spark, _rows())
    model = ImageModel(small_conv_model())
    out_dir = os.path.join(tmp_dir, "result")
    fed = spark.sparkContext.accumulator(0)
    result = projection.image_projection(images, model, out_dir, counter=fed).collect()
    assert len(result) == 21  # 20 images and a byte-equal twin; no repeat, no broken file
    assert fed.value == 21  # the network ran once per image, not again for the fit
    assert len(glob.glob(os.path.join(out_dir, "part-*.csv"))) == 1
    by_origin = {r["origin"]: r for r in result}
    twin = by_origin["s3a://b/fruit-shots/Training/mango/twin.png"]["pca_features"]
    assert twin == by_origin["s3a://b/fruit-shots/Training/mango/0.png"]["pca_features"]
    values = [float(x) for x in twin.strip("[]").split(",")]
    assert len(values) == 2 and " " not in twin
    assert by_origin["s3a://b/fruit-shots/Training/a+b%25/3.png"]["label"] == "a+b%"
    # Writing again replaces the earlier output.
    again = projection.image_projection(images, model, out_dir).count()
    assert again == 21


def test_projection_points_class_order(spark):
    images = image_frame(spark, _rows())
    pts = projection.projection_points(images, ImageModel(small_conv_model())).collect()
    index = {r["label"]: r["class_index"] for r in pts}
    assert [l for l, _ in sorted(index.items(), key=lambda kv: kv[1])] == \
        ["Mango", "Red Apple", "a+b%", "mango"]
    assert all(r["feature1"] is not None for r in pts)
