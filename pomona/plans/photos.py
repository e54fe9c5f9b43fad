"""Naming the fruit on photos whose exposure differs.

A photo shows one fruit before a plain backdrop. Exposure scales both alike, so a
fruit is known by its colour relative to the backdrop. The classifier keeps the
median of these colours per class and one spread per channel; medians are not
moved by the odd photo filed in a wrong folder or stored in grey.

Fitting takes two aggregations with partial results in every task, whatever the
number of photos, and the stored model has one row per class.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions import pixels as px
from pomona.functions.paths import path_segment_from_end
from pomona.operators.dedup import distinct_by_key
from pomona.operators.metrics import precision_recall
from pomona.session import (bound_arrow_batches, broadcast_if_small, remove_scratch, scratch_path, ship_package,
                            write_and_reload)
from pomona.sources.archive import write_tree
from pomona.sources.images import read_images
from pomona.tables import load_table

CHANNELS = ("blue", "green", "red")
LEAST_SPREAD = 0.005  # classes of one photo each show no spread of their own
_CELLS = 1 << 22  # photos times classes compared at once


def relative_colour(img: np.ndarray) -> np.ndarray:
    """Square roots of the subject's B, G, R values as shares of the backdrop's.

    The backdrop is the median of the border; the subject is every pixel that differs
    from it by more than half of the largest difference. A plain image gives ones.
    Values are rounded to thousandths and end at 4, so few distinct ones exist.
    """
    img = px.three_channels(img).astype(np.float32)
    backdrop = np.median(np.concatenate([img[0], img[-1], img[:, 0], img[:, -1]]), axis=0)
    far = np.abs(img - backdrop).sum(axis=2)
    subject = img[far > far.max() / 2] if far.any() else backdrop[None, :]
    share = np.median(subject, axis=0) / np.maximum(backdrop, 1) if far.any() else np.ones(3)
    return np.minimum(np.sqrt(share), 4).round(3).astype(np.float64)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _colours(data: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
    images = (px.as_image(*row) for row in zip(data, height, width, channels))
    return pd.Series([None if img is None else relative_colour(img) for img in images], dtype=object)


_colours = _colours.asNondeterministic()  # evaluated once, never copied into filters


def photo_colours(files: DataFrame) -> DataFrame:
    """(path, split, label, colour) for every photo file that decodes as an image.

    ``files`` has ``path`` and ``content``. The class folder is the label, as spelled, and the
    folder above it the split. Spark's image source decodes files, not columns, so the bytes
    are laid out as a tree in the checkpoint folder first, named by a hash of their path:
    names of any length and in any letters survive. The tree is removed afterwards.
    """
    spark = files.sparkSession
    ship_package(spark)
    bound_arrow_batches(spark)
    root = scratch_path(spark, "photos")
    name = F.sha2("path", 256)
    one_each = distinct_by_key(files.select("path", "content"), "path")
    write_tree(one_each.select(F.concat(F.lit("photo://tree/"), F.substring(name, 1, 2), F.lit("/"), name).alias("path"), "content"), root)
    decoded = read_images(spark, root, drop_invalid=True)
    colours = decoded.select(path_segment_from_end("origin", 1).alias("name"), _colours("data", "height", "width", "nChannels").alias("colour"))
    paths = files.select("path", name.alias("name")).distinct()
    result = write_and_reload(
        colours.where("colour IS NOT NULL").join(paths, "name")
        .select("path", path_segment_from_end("path", 3).alias("split"), path_segment_from_end("path", 2).alias("label"), "colour"),
        "photo-colours")
    remove_scratch(spark, root)
    return result


def fit_recogniser(photos: DataFrame, path: str) -> DataFrame:
    """Fit on (label, colour) rows, store the model at ``path`` and return it.

    One row per label: ``photos``, ``centre`` (the median colour) and ``spread`` (the same for all
    labels: 1.48 times the median distance from the centre, per channel). Colours have few
    distinct values, so the exact medians need bounded memory and do not depend on partitions.
    """
    values = photos.where("label IS NOT NULL").select("label", *(F.col("colour")[i].alias(c) for i, c in enumerate(CHANNELS)))
    centres = write_and_reload(values.groupBy("label").agg(
        F.count("*").alias("photos"), *(F.percentile(c, F.lit(0.5)).alias(f"mid_{c}") for c in CHANNELS)), "photo-centres")
    off = values.join(broadcast_if_small(centres), "label").agg(
        *(F.percentile(F.round(F.abs(F.col(c) - F.col(f"mid_{c}")), 4), F.lit(0.5)).alias(c) for c in CHANNELS)).first()
    spread = [max(LEAST_SPREAD, 1.48 * (value or 0.0)) for value in off]
    (centres.select("label", "photos", F.array(*(f"mid_{c}" for c in CHANNELS)).alias("centre"),
                    F.array(*map(F.lit, spread)).alias("spread")).write.mode("errorifexists").parquet(path))
    return photos.sparkSession.read.parquet(path)


def recognise(photos: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``prediction`` and its ``probability`` to rows with a ``colour``.

    The nearest class wins, measured in spreads; of equally near ones, the first by name. A
    model without classes gives no rows. The model travels to every task: 1 MB for 10,000 classes.
    """
    classes = model.orderBy("label").collect()
    if not classes:
        return photos.limit(0).withColumns({"prediction": F.lit("").cast("string"), "probability": F.lit(0.0)})
    sent = photos.sparkSession.sparkContext.broadcast(
        (np.array([c.label for c in classes], object), np.array([c.centre for c in classes]), np.array(classes[0].spread)))

    @F.pandas_udf("prediction string, probability double")
    def nearest(colours: pd.Series) -> pd.DataFrame:
        labels, centres, spread = sent.value
        x, parts = np.stack(colours.to_numpy()), []
        step = max(1, _CELLS // len(labels))
        for at in range(0, len(x), step):
            far = sum(((x[at:at + step, None, i] - centres[None, :, i]) / spread[i]) ** 2 for i in range(len(spread)))
            best = far.argmin(axis=1)
            chance = 1 / np.exp((far.min(axis=1, keepdims=True) - far) / 2).sum(axis=1)
            parts.append(pd.DataFrame({"prediction": labels[best], "probability": chance}))
        return pd.concat(parts, ignore_index=True)

    return photos.withColumn("_found", nearest("colour")).select(*photos.columns, "_found.*")


def photo_recognition(files: DataFrame, model_path: str) -> DataFrame:
    """Learn every fruit from the Training photos, store the model and name the fruit on each Test photo.

    Returns (path, label, prediction, probability). Without Training photos there are no rows.
    """
    photos = photo_colours(files)
    model = fit_recogniser(photos.where("split = 'Training'"), model_path)
    return recognise(photos.where("split = 'Test'"), model).select("path", "label", "prediction", "probability")


def photo_recognition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fruit on every Test photo of the stored photo files."""
    return photo_recognition(load_table(spark, data_dir, "photo_files"), scratch_path(spark, "photo-model"))


def photo_recognition_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each fruit on the Test photos, and of all photos together."""
    return precision_recall(write_and_reload(photo_recognition_job(spark, data_dir), "recognised-photos"))
