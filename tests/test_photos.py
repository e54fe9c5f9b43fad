"""Photo recognition: exposure does not matter, odd files do no harm, stored photos are named well."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pomona.plans import photos

COLOURS = "path string, split string, label string, colour array<double>"


def _photo(colour, exposure, backdrop=200):
    img = np.full((40, 50, 3), backdrop * exposure)
    img[10:30, 12:40] = np.array(colour) * exposure
    return img.round().astype(np.uint8)


def test_colour_does_not_depend_on_exposure():
    dark, light = (photos.relative_colour(_photo((40, 120, 80), e)) for e in (0.5, 1.2))
    np.testing.assert_allclose(dark, light, atol=0.01)
    np.testing.assert_allclose(light, np.sqrt([0.2, 0.6, 0.4]), atol=0.01)


@pytest.mark.parametrize("img", [np.zeros((1, 1, 1), np.uint8), np.full((3, 9, 4), 7, np.uint8), np.full((2, 2, 3), 255, np.uint8)])
def test_plain_images_have_the_colour_of_their_backdrop(img):
    assert photos.relative_colour(img).tolist() == [1.0, 1.0, 1.0]


def test_model_equals_medians_and_nearest_class(spark, tmp_dir):
    rng = np.random.default_rng(3)
    centres = {"Apple": (0.2, 0.5, 0.9), " apple": (0.9, 0.2, 0.3), "桃": (0.5, 0.5, 0.5)}
    rows = [(f"{label}{i}", "Training", label, (np.array(c) + rng.normal(0, 0.02, 3)).round(3).tolist())
            for label, c in centres.items() for i in range(15)]
    rows += [("wrong folder", "Training", "Apple", [0.9, 0.2, 0.3]), ("no folder", "Training", None, [0.1, 0.1, 0.1])]
    table = spark.createDataFrame(rows, COLOURS)
    model = photos.fit_recogniser(table.repartition(5), f"{tmp_dir}/model")
    mid = {label: np.median([r[3] for r in rows if r[2] == label], axis=0) for label in centres}
    off = np.median([np.abs(np.array(r[3]) - mid[r[2]]) for r in rows if r[2]], axis=0)
    for r in model.collect():
        np.testing.assert_allclose(r.centre, mid[r.label], atol=1e-9)
        np.testing.assert_allclose(r.spread, 1.48 * off, atol=1e-4)
        spread = np.array(r.spread)
    for r in photos.recognise(table, spark.read.parquet(f"{tmp_dir}/model")).collect():
        far = {label: (((np.array(r.colour) - m) / spread) ** 2).sum() for label, m in mid.items()}
        assert r.prediction == min(far, key=far.get)
        assert r.probability == pytest.approx(np.exp(-far[r.prediction] / 2) / sum(np.exp(-f / 2) for f in far.values()))


@pytest.mark.parametrize("folder, least", [("sf0.1", 0.8), ("sf0.01", 0.5), ("odd", 0.5)])
def test_photos_are_named(spark, data_root, folder, least):
    data = os.path.join(data_root, folder)
    rows = photos.photo_recognition_job(spark, data).collect()
    stored = {r.path: r for r in spark.read.parquet(f"{data}/photo_files.parquet").withColumn("sum", F.sha2("content", 256)).collect()}
    learned = {p.split("/")[-2] for p in stored if "/Training/" in p}
    assert len({r.path for r in rows}) == len(rows) > 0.9 * sum("/Test/" in p for p in stored)
    assert all("/Test/" in r.path and r.label == r.path.split("/")[-2] and r.prediction in learned and 0 < r.probability <= 1 for r in rows)
    known = [r for r in rows if r.label in learned]
    assert sum(r.prediction == r.label for r in known) >= least * len(known)
    by_content = {}
    for r in rows:
        assert by_content.setdefault(stored[r.path].sum, (r.prediction, r.probability)) == (r.prediction, r.probability)


def test_without_training_photos_there_are_no_rows(spark, data_root, tmp_dir):
    files = spark.read.parquet(os.path.join(data_root, "sf0.01", "photo_files.parquet"))
    assert photos.photo_recognition(files.where("path LIKE '%/Test/%'"), f"{tmp_dir}/model").collect() == []
