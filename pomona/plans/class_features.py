"""How the classes of a collection lie in feature space, in numbers instead of a scatter plot.

All functions take (origin, label, features) rows, one per image, with features of
any length: a network's pooled output, or the mean colours of :func:`mean_colours`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions import pixels as px
from pomona.functions.paths import label, split_of
from pomona.session import ship_package, write_and_reload
from pomona.tables import image_rows

# Squared distances below this are rounding errors of equal features.
SAME = 1e-18


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _means(data: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
    out = []
    for d, h, w, c in zip(data, height, width, channels):
        image = px.as_image(d, h, w, c)
        if image is None:
            out.append(None)
            continue
        colours = image[:, :, :3] if c >= 3 else image[:, :, [0, 0, 0]]
        out.append(colours.reshape(-1, 3).sum(axis=0, dtype=np.int64) / (h * w))
    return pd.Series(out, dtype=object)


_means = _means.asNondeterministic()  # evaluated once, never copied into filters


def mean_colours(images: DataFrame) -> DataFrame:
    """(origin, label, features) of decodable images: the means of their B, G and R bytes.

    Alpha is ignored, a grey image gives its mean three times. Repeated reads need not
    be removed beforehand; call :func:`one_per_origin` on the result, which moves no pixels.
    """
    ship_package(images.sparkSession)
    found = images.where("height > 0").select("origin", _means("data", "height", "width", "nChannels").alias("features"))
    return found.where(F.col("features").isNotNull()).select("origin", label("origin").alias("label"), "features")


def one_per_origin(features: DataFrame) -> DataFrame:
    return features.dropDuplicates(["origin"])


def class_separation(features: DataFrame) -> DataFrame:
    """How well each class stands apart: mean silhouette by squared distances, and the nearest other class.

    An image's mean squared distance to a class follows from the class's count, mean and
    variance, so images are compared with classes and never with each other. Only these
    numbers, one row per class, pass the driver. An image alone in its class, and all images if there is one
    class, have silhouette 0; so have those with no distance to any neighbour. The null label is a class.
    """
    spark = features.sparkSession
    ship_package(spark)
    vectors = features.select("label", array_to_vector("features").alias("v"))
    stats = vectors.groupBy("label").agg(Summarizer.metrics("count", "mean", "variance").summary(F.col("v")).alias("s"))
    rows = sorted(stats.select("label", "s.*").collect(), key=lambda r: (r["label"] is None, (r["label"] or "").encode()))
    if not rows:
        return spark.createDataFrame([], "label string, images bigint, silhouette double, nearest_label string")
    names, counts = [r["label"] for r in rows], np.array([r["count"] for r in rows], float)
    means = np.stack([r["mean"].toArray() for r in rows])
    spread = np.array([r["variance"].toArray().sum() for r in rows]) * (counts - 1) / counts
    place = {name: i for i, name in enumerate(names)}
    shared = spark.sparkContext.broadcast((place, counts, means, spread))

    @F.pandas_udf("double")
    def silhouette(labels: pd.Series, found: pd.Series) -> pd.Series:
        place, counts, means, spread = shared.value
        x, own = np.stack(found.to_numpy()), labels.map(lambda v: place[v if isinstance(v, str) else None]).to_numpy(int)
        apart = np.stack([((x - m) ** 2).sum(axis=1) for m in means], axis=1) + spread
        each = np.arange(len(x))
        n = counts[own]
        a = np.where(n > 1, apart[each, own] * n / np.maximum(n - 1, 1), 0)
        apart[each, own] = np.inf
        b = apart.min(axis=1)
        a, b = np.where(a < SAME, 0, a), np.where(b < SAME, 0, b)
        top = np.maximum(a, b)
        sound = (n > 1) & (top > 0) & np.isfinite(b)
        return pd.Series(np.where(sound, (np.where(sound, b, 0) - a) / np.where(sound, top, 1), 0))

    nearest = []
    for i in range(len(names)):
        far = ((means - means[i]) ** 2).sum(axis=1)
        far[i] = np.inf
        nearest.append((names[i], names[int(np.argmin(far))] if len(names) > 1 else None))
    scored = features.select("label", silhouette("label", "features").alias("s")).groupBy("label").agg(
        F.count("*").alias("images"), F.avg("s").alias("silhouette"))
    others = spark.createDataFrame(nearest, "other string, nearest_label string")
    return scored.join(F.broadcast(others), F.col("label").eqNullSafe(F.col("other"))).select(
        "label", "images", "silhouette", "nearest_label")


def class_drift(run_a: DataFrame, run_b: DataFrame) -> DataFrame:
    """Per class, how far its mean features lie apart in two runs; null where a run lacks the class.

    Features are summed as decimals, whose sums don't depend on the order of the rows: a
    run compared with itself gives exactly 0, and swapping the runs changes no distance.
    """
    rows = run_a.select("label", "features", F.lit("a").alias("run")).union(run_b.select("label", "features", F.lit("b")))
    values = rows.select("label", "run", F.posexplode("features").alias("i", "value"))
    mean = {run: F.sum(F.when(F.col("run") == run, F.col("value").cast("decimal(28,12)"))).cast("double")
            / F.count(F.when(F.col("run") == run, 1)) for run in "ab"}
    means = values.groupBy("label", "i").agg(*(F.count(F.when(F.col("run") == run, 1)).alias(f"images_{run}") for run in "ab"),
                                             ((mean["a"] - mean["b"]) ** 2).alias("apart"))
    return means.groupBy("label").agg(
        F.max("images_a").alias("images_a"), F.max("images_b").alias("images_b"),
        F.when(F.min(F.least("images_a", "images_b")) > 0, F.sqrt(F.sum("apart"))).alias("distance"))


def _stored_means(spark, data_dir: str) -> DataFrame:
    return write_and_reload(one_per_origin(mean_colours(image_rows(spark, data_dir))), "mean-colours")


def class_separation_job(spark, data_dir: str) -> DataFrame:
    """Separation of the class folders of the whole image scan by their images' mean colours."""
    return class_separation(_stored_means(spark, data_dir))


def class_feature_drift_job(spark, data_dir: str) -> DataFrame:
    """Drift of the class folders' mean colours from the training to the test images."""
    means = _stored_means(spark, data_dir)
    return class_drift(means.where(split_of("origin") == "Training"), means.where(split_of("origin") == "Test"))


_MEAN_COLOURS = """
imgs AS (SELECT DISTINCT image.origin AS origin, image.height * image.width AS px, image.nChannels AS nc,
                hex(image.data) AS hx, octet_length(image.data) AS len
         FROM image_scan WHERE image.height > 0),
bytes AS (SELECT origin, px, nc, i, CAST('0x' || substr(hx, 2 * i + 1, 2) AS BIGINT) AS v
          FROM imgs JOIN range(0, 1048576) r(i) ON i < len),
feats AS (SELECT origin, url_decode(string_split(origin, '/')[-2]) AS label,
                 sum(v) FILTER (WHERE i % nc = 0) / px AS b, sum(v) FILTER (WHERE i % nc = least(1, nc - 1)) / px AS g,
                 sum(v) FILTER (WHERE i % nc = least(2, nc - 1)) / px AS r
          FROM bytes GROUP BY origin, px)"""

# Straight from the definition, by all pairs of images.
CLASS_SEPARATION_SQL = f"""
WITH {_MEAN_COLOURS},
apart AS (SELECT x.origin, x.label, y.label AS other,
                 avg((x.b - y.b) ** 2 + (x.g - y.g) ** 2 + (x.r - y.r) ** 2) AS d
          FROM feats x JOIN feats y ON x.origin <> y.origin GROUP BY ALL),
ab AS (SELECT f.origin, f.label, min(d) FILTER (WHERE other = f.label) AS a, min(d) FILTER (WHERE other <> f.label) AS b
       FROM feats f LEFT JOIN apart USING (origin) GROUP BY ALL),
s AS (SELECT label, CASE WHEN a IS NULL OR b IS NULL OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END AS s FROM ab),
m AS (SELECT label, avg(b) AS b, avg(g) AS g, avg(r) AS r FROM feats GROUP BY label),
near AS (SELECT x.label, arg_min(y.label, ((x.b - y.b) ** 2 + (x.g - y.g) ** 2 + (x.r - y.r) ** 2, y.label)) AS nearest_label
         FROM m x JOIN m y ON x.label <> y.label GROUP BY x.label)
SELECT label, count(*) AS images, avg(s) AS silhouette, any_value(nearest_label) AS nearest_label
FROM s LEFT JOIN near USING (label) GROUP BY label
"""

CLASS_FEATURE_DRIFT_SQL = f"""
WITH {_MEAN_COLOURS},
runs AS (SELECT *, string_split(origin, '/')[list_position(string_split(origin, '/'), 'fruit-shots') + 1] AS run FROM feats),
m AS (SELECT label, run, count(*) AS n, avg(b) AS b, avg(g) AS g, avg(r) AS r FROM runs GROUP BY label, run)
SELECT coalesce(x.label, y.label) AS label, coalesce(x.n, 0) AS images_a, coalesce(y.n, 0) AS images_b,
       sqrt((x.b - y.b) ** 2 + (x.g - y.g) ** 2 + (x.r - y.r) ** 2) AS distance
FROM (FROM m WHERE run = 'Training') x FULL JOIN (FROM m WHERE run = 'Test') y ON x.label = y.label
"""
