"""Image operators: DataFrame -> DataFrame over image rows.

An image row has Spark's six image fields as top-level columns: ``origin``,
``height``, ``width``, ``nChannels``, ``mode`` and ``data`` (interleaved bytes,
B, G, R(, A) order). Operators that change the pixels update the size fields
and ``data`` together, in one Arrow-batched UDF per operator, so the image
never leaves the columnar path. Undecodable rows (height -1, empty data)
give null data and keep their -1 fields.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions import pixels as px
from pomona.operators.dedup import distinct_by_key
from pomona.session import bound_arrow_batches, compress_written_pixels, ship_package

MODE_OF_CHANNELS = {1: 0, 3: 16, 4: 24}  # OpenCV type codes used by Spark's image source

# Mean pixel values subtracted by the ImageNet "caffe" preprocessing, in B, G, R order.
IMAGENET_BGR_MEANS = (103.939, 116.779, 123.68)

_SHAPE = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("nChannels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])


def flatten_image(scan: DataFrame) -> DataFrame:
    """Expand the ``image`` struct of an image scan into its six fields."""
    return scan.select("image.*")


def distinct_images(images: DataFrame) -> DataFrame:
    """One row per origin (a file read twice is kept once)."""
    return distinct_by_key(images, "origin")


def decodable(images: DataFrame) -> DataFrame:
    """Rows that the image source could decode (height > 0)."""
    return images.where(F.col("height") > 0)


def _shape_udf(kernel):
    """Wrap ``kernel(img) -> new (h, w, c) image`` as a struct-returning Arrow UDF."""

    @F.pandas_udf(_SHAPE)
    def apply(data: pd.Series, height: pd.Series, width: pd.Series,
              channels: pd.Series, mode: pd.Series) -> pd.DataFrame:
        rows = []
        for d, h, w, c, m in zip(data, height, width, channels, mode):
            img = px.as_image(d, h, w, c)
            if img is None:
                rows.append((h, w, c, m, None))
                continue
            res = kernel(img)
            rh, rw, rc = res.shape
            rows.append((rh, rw, rc, m if rc == c else MODE_OF_CHANNELS[rc],
                         np.ascontiguousarray(res).tobytes()))
        return pd.DataFrame(rows, columns=["height", "width", "nChannels", "mode", "data"])

    apply = apply.asNondeterministic()  # evaluated once, never copied into filters
    return apply


def map_images(images: DataFrame, kernel) -> DataFrame:
    """Apply ``kernel``, a NumPy function (h, w, c) uint8 -> (h', w', c') uint8, to every image.

    Size fields and data are updated together; the mode follows the new
    channel count. Undecodable rows keep their fields and get null data.
    """
    return _apply_shape(images, kernel)


def _apply_shape(images: DataFrame, kernel) -> DataFrame:
    ship_package(images.sparkSession)
    bound_arrow_batches(images.sparkSession)
    compress_written_pixels(images.sparkSession)
    s = _shape_udf(kernel)(F.col("data"), F.col("height"), F.col("width"),
                           F.col("nChannels"), F.col("mode")).alias("_s")
    rest = [c for c in images.columns if c not in ("height", "width", "nChannels", "mode", "data")]
    out = images.select(*rest, s)
    return out.select(*rest, "_s.height", "_s.width", "_s.nChannels", "_s.mode", "_s.data")


def bgr_to_rgb(images: DataFrame) -> DataFrame:
    """Reverse the colour channels of every pixel; alpha stays last, grey is unchanged."""
    return _apply_shape(images, px.reverse_colour)


def drop_alpha(images: DataFrame) -> DataFrame:
    """Drop the fourth channel of B,G,R,A images (no blending); nChannels 3, mode 16.

    Other rows, including undecodable ones, keep their fields and data.
    """
    out = _apply_shape(images, lambda img: img[:, :, :3] if img.shape[2] == 4 else img)
    return out.withColumn("data", F.coalesce(F.col("data"), F.lit(b"")))


def resize_images(images: DataFrame, height: int = 224, width: int = 224) -> DataFrame:
    """Bicubic resize of every channel to height x width, ignoring aspect ratio."""
    return _apply_shape(images, lambda img: px.resize(img, height, width))


def to_grey(images: DataFrame) -> DataFrame:
    """One grey channel at native size: floor((B+G+R)/3), alpha ignored."""
    return _apply_shape(images, px.grey)


def grey_then_resize(images: DataFrame, height: int = 224, width: int = 224) -> DataFrame:
    """Grey thumbnails: grey at native size first, then a one-channel bicubic resize."""
    return _apply_shape(images, lambda img: px.resize(px.grey(img), height, width))


def resize_then_grey(images: DataFrame, height: int = 224, width: int = 224) -> DataFrame:
    """Grey thumbnails: drop alpha, resize the colour image, then take the grey mean."""
    return _apply_shape(images, lambda img: px.grey(px.resize(img[:, :, :3], height, width)))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _rgb_ints(data: pd.Series, height: pd.Series, width: pd.Series,
              channels: pd.Series) -> pd.Series:
    out = []
    for d, h, w, c in zip(data, height, width, channels):
        img = px.as_image(d, h, w, c)
        out.append(None if img is None
                   else px.three_channels(img)[:, :, ::-1].reshape(-1).astype(np.int32))
    return pd.Series(out, dtype=object)


_rgb_ints = _rgb_ints.asNondeterministic()  # evaluated once, never copied into filters


def pixel_array(images: DataFrame, column: str = "pixels") -> DataFrame:
    """Add a flat row-major integer array in R, G, B order (alpha dropped, grey repeated)."""
    ship_package(images.sparkSession)
    bound_arrow_batches(images.sparkSession)
    return images.withColumn(column, _rgb_ints("data", "height", "width", "nChannels"))


def normalize(images: DataFrame, means=IMAGENET_BGR_MEANS, scale: float = 1.0,
              column: str = "normalized") -> DataFrame:
    """Add float32 ``(byte - mean) * scale`` per channel, B, G, R order, native size."""
    mean = np.asarray(means, dtype=np.float64)
    ship_package(images.sparkSession)
    bound_arrow_batches(images.sparkSession)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def norm(data: pd.Series, height: pd.Series, width: pd.Series,
             channels: pd.Series) -> pd.Series:
        out = []
        for d, h, w, c in zip(data, height, width, channels):
            img = px.as_image(d, h, w, c)
            out.append(None if img is None else
                       ((px.three_channels(img) - mean) * scale).astype(np.float32).reshape(-1))
        return pd.Series(out, dtype=object)

    norm = norm.asNondeterministic()  # evaluated once, never copied into filters
    return images.withColumn(column, norm("data", "height", "width", "nChannels"))


_CHECKSUM = T.StructType([
    T.StructField("length", T.LongType()),
    T.StructField("byte_sum", T.LongType()),
    T.StructField("weighted_sum", T.LongType()),
])


@F.pandas_udf(_CHECKSUM)
def _checksum(data: pd.Series) -> pd.DataFrame:
    lengths, sums, weighted = [], [], []
    for d in data:
        b = np.frombuffer(d or b"", dtype=np.uint8).astype(np.int64)
        lengths.append(b.size)
        sums.append(int(b.sum()))
        weighted.append(int(b @ np.arange(1, b.size + 1, dtype=np.int64)))
    return pd.DataFrame({"length": lengths, "byte_sum": sums, "weighted_sum": weighted})


_checksum = _checksum.asNondeterministic()  # evaluated once, never copied into filters


def pixel_checksums(images: DataFrame) -> DataFrame:
    """Length, byte sum and position-weighted byte sum of every image's data."""
    ship_package(images.sparkSession)
    return images.select("origin", _checksum("data").alias("_c")).select("origin", "_c.*")


_CHANNEL_SUMS = T.StructType([
    T.StructField("pixels", T.LongType()),
    T.StructField("sum_b", T.LongType()),
    T.StructField("sum_g", T.LongType()),
    T.StructField("sum_r", T.LongType()),
    T.StructField("sq_b", T.LongType()),
    T.StructField("sq_g", T.LongType()),
    T.StructField("sq_r", T.LongType()),
])


@F.pandas_udf(_CHANNEL_SUMS)
def _channel_sums(data: pd.Series, height: pd.Series, width: pd.Series,
                  channels: pd.Series) -> pd.DataFrame:
    rows = []
    for d, h, w, c in zip(data, height, width, channels):
        img = px.as_image(d, h, w, c)
        if img is None or c < 3:
            rows.append((None,) * 7)
            continue
        bgr = img[:, :, :3].reshape(-1, 3).astype(np.int64)
        s = bgr.sum(axis=0)
        q = (bgr * bgr).sum(axis=0)
        rows.append((h * w, int(s[0]), int(s[1]), int(s[2]), int(q[0]), int(q[1]), int(q[2])))
    return pd.DataFrame(rows, columns=[f.name for f in _CHANNEL_SUMS.fields])


_channel_sums = _channel_sums.asNondeterministic()  # evaluated once, never copied into filters


def channel_sums(images: DataFrame) -> DataFrame:
    """Per image: pixel count and per-channel sums and sums of squares (colour images)."""
    ship_package(images.sparkSession)
    s = _channel_sums("data", "height", "width", "nChannels").alias("_s")
    rest = [c for c in images.columns if c != "data"]
    return images.select(*rest, s).select(*rest, "_s.*")


@F.pandas_udf(T.ArrayType(T.LongType()))
def _grey_histogram(data: pd.Series, height: pd.Series, width: pd.Series,
                    channels: pd.Series) -> pd.Series:
    out = []
    for d, h, w, c in zip(data, height, width, channels):
        img = px.as_image(d, h, w, c)
        out.append(None if img is None else
                   np.bincount(px.grey(img).reshape(-1), minlength=256).astype(np.int64))
    return pd.Series(out, dtype=object)


_grey_histogram = _grey_histogram.asNondeterministic()  # evaluated once, never copied into filters


def grey_histogram(images: DataFrame, column: str = "grey_counts") -> DataFrame:
    """Add a 256-element count of grey levels per image (null when undecodable)."""
    ship_package(images.sparkSession)
    return images.withColumn(column, _grey_histogram("data", "height", "width", "nChannels"))


@F.pandas_udf(T.LongType())
def _average_hash(data: pd.Series, height: pd.Series, width: pd.Series,
                  channels: pd.Series) -> pd.Series:
    out = []
    for d, h, w, c in zip(data, height, width, channels):
        img = px.as_image(d, h, w, c)
        out.append(None if img is None else px.average_hash(img))
    return pd.Series(out, dtype="Int64")


_average_hash = _average_hash.asNondeterministic()  # evaluated once, never copied into filters


def average_hash(images: DataFrame, column: str = "ahash") -> DataFrame:
    """Add the 64-bit 8x8 average hash of each image's grey version."""
    ship_package(images.sparkSession)
    return images.withColumn(column, _average_hash("data", "height", "width", "nChannels"))


def content_key(prefix: str = "") -> F.Column:
    """A key equal for images with equal height, width, nChannels and data."""
    return F.concat_ws(":", F.col(prefix + "height").cast("string"),
                       F.col(prefix + "width").cast("string"),
                       F.col(prefix + "nChannels").cast("string"),
                       F.sha2(F.col(prefix + "data"), 256))
