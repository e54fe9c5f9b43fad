"""Jobs over the hand-written digits table: features, subsets, quality and models.

Rows of ``digit_samples`` that share a ``sample_id`` are copies, so each job
keeps one row per sample_id (a shuffle of 800-byte rows, or of ids only
where the pixels are not needed). Pixel buffers that are not 784 bytes are
truncated records and are left out of every feature table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions import mlp
from pomona.functions.vectors import argmax, one_hot
from pomona.operators import learning, metrics
from pomona.operators.dedup import distinct_by_key
from pomona.operators.pca import fit_pca, project
from pomona.operators.tensors import byte_doubles, unit_doubles, unit_floats
from pomona.session import bound_arrow_batches, ship_package
from pomona.tables import load_table

PIXELS = 784  # 28 x 28 grey bytes, row-major


def samples(spark, data_dir: str) -> DataFrame:
    """One row per sample_id of the digits table."""
    ship_package(spark)
    bound_arrow_batches(spark, learning.BATCH_ROWS)
    return distinct_by_key(load_table(spark, data_dir, "digit_samples"), "sample_id")


def complete(df: DataFrame) -> DataFrame:
    """Samples whose pixel buffer holds all 784 bytes."""
    return df.where(F.octet_length("pixels") == PIXELS)


def scale_pixels_job(spark, data_dir: str) -> DataFrame:
    """(sample_id, features): bytes / 255 as float32, null for truncated buffers."""
    return samples(spark, data_dir).select("sample_id", unit_floats("pixels", PIXELS).alias("features"))


SCALE_PIXELS_SQL = """
WITH d AS (SELECT DISTINCT sample_id, label, split, hex(pixels) AS hx, octet_length(pixels) AS len
      FROM digit_samples),
b AS (SELECT sample_id, label, split, i, CAST('0x' || substr(hx, 2 * i + 1, 2) AS INTEGER) AS v
      FROM d JOIN range(0, 784) r(i) ON d.len = 784),
f AS (SELECT sample_id, list(CAST(v AS FLOAT) / CAST(255 AS FLOAT) ORDER BY i) AS features
      FROM b GROUP BY sample_id)
SELECT d.sample_id, f.features FROM d LEFT JOIN f USING (sample_id)
"""


def one_hot_job(spark, data_dir: str, n_classes: int = 10) -> DataFrame:
    d = load_table(spark, data_dir, "digit_samples").select("sample_id", "label").dropDuplicates(["sample_id"])
    return d.select("sample_id", "label", one_hot("label", n_classes).alias("one_hot"))


ONE_HOT_SQL = """
SELECT DISTINCT sample_id, label,
       CASE WHEN label BETWEEN 0 AND 9 THEN
         list_transform(range(10), lambda i: CAST(CASE WHEN i = label THEN 1 ELSE 0 END AS FLOAT))
       END AS one_hot
FROM digit_samples
"""


def labeled_vectors(df: DataFrame, n_classes: int = 10) -> DataFrame:
    """(sample_id, split, features array<double>, label double) for complete samples.

    The label is recovered as the position of the largest one-hot element.
    """
    enc = complete(df).select("sample_id", "split", unit_doubles("pixels", PIXELS).alias("features"),
                              one_hot("label", n_classes).alias("target"))
    return enc.select("sample_id", "split", "features", argmax("target").cast("double").alias("label"))


def labeled_vectors_job(spark, data_dir: str) -> DataFrame:
    """(sample_id, split, features array<double>, label double) for complete samples.

    Reads the tables stored in ``data_dir``.
    """
    return labeled_vectors(samples(spark, data_dir))


LABELED_VECTORS_SQL = """
WITH d AS (SELECT DISTINCT sample_id, label, split, hex(pixels) AS hx, octet_length(pixels) AS len
      FROM digit_samples),
b AS (SELECT sample_id, label, split, i, CAST('0x' || substr(hx, 2 * i + 1, 2) AS INTEGER) AS v
      FROM d JOIN range(0, 784) r(i) ON d.len = 784)
SELECT sample_id, split, list(v / 255.0 ORDER BY i) AS features, CAST(label AS DOUBLE) AS label
FROM b GROUP BY sample_id, split, label
"""


def take_rows(df: DataFrame, n_train: int = 5000, n_test: int = 1000) -> DataFrame:
    """The n_train smallest 'train' and n_test smallest 'test' sample_ids.

    Each part is an ordered limit, which Spark runs as a top-n per task
    followed by a merge of those small lists, never a full sort.
    """
    part = [df.where(F.col("split") == split).orderBy("sample_id").limit(n)
            for split, n in (("train", n_train), ("test", n_test))]
    return part[0].unionByName(part[1]).select("sample_id", "split", "label")


TAKE_ROWS_SQL = """
WITH d AS (SELECT DISTINCT sample_id, split, label FROM digit_samples),
r AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY sample_id) AS rn FROM d)
SELECT sample_id, split, label FROM r
WHERE (split = 'train' AND rn <= 5000) OR (split = 'test' AND rn <= 1000)
"""


def take_rows_job(spark, data_dir: str) -> DataFrame:
    """The n_train smallest 'train' and n_test smallest 'test' sample_ids.

    Reads the tables stored in ``data_dir``.
    """
    d = load_table(spark, data_dir, "digit_samples").select("sample_id", "split", "label")
    return take_rows(d.dropDuplicates(["sample_id"]))


def digit_data_quality(df: DataFrame) -> DataFrame:
    """(sample_id, copies, truncated, repeated) for samples that are truncated or repeated."""
    q = df.groupBy("sample_id").agg(
        F.count("*").alias("copies"),
        F.max(F.octet_length("pixels") != PIXELS).alias("truncated"))
    q = q.withColumn("repeated", F.col("copies") > 1)
    return q.where(F.col("truncated") | F.col("repeated"))


DIGIT_DATA_QUALITY_SQL = """
SELECT sample_id, count(*) AS copies, bool_or(octet_length(pixels) <> 784) AS truncated,
       count(*) > 1 AS repeated
FROM digit_samples GROUP BY sample_id
HAVING bool_or(octet_length(pixels) <> 784) OR count(*) > 1
"""


def digit_data_quality_job(spark, data_dir: str) -> DataFrame:
    """(sample_id, copies, truncated, repeated) for samples that are truncated or repeated.

    Reads the tables stored in ``data_dir``.
    """
    return digit_data_quality(load_table(spark, data_dir, "digit_samples"))


def digit_mean_images(df: DataFrame) -> DataFrame:
    """(label, samples, mean_image): per class mean of each byte over training samples."""
    train = complete(df).where(F.col("split") == "train")
    vec = train.select("label", array_to_vector(byte_doubles("pixels", PIXELS)).alias("v"))
    return (vec.groupBy("label").agg(F.count("*").alias("samples"),
                                     Summarizer.mean(F.col("v")).alias("m"))
            .select("label", "samples", vector_to_array("m").alias("mean_image")))


def digit_mean_images_job(spark, data_dir: str) -> DataFrame:
    """(label, samples, mean_image): per class mean of each byte over training samples.

    Reads the tables stored in ``data_dir``.
    """
    return digit_mean_images(samples(spark, data_dir))


DIGIT_MEAN_IMAGES_SQL = """
WITH d AS (SELECT DISTINCT sample_id, label, split, hex(pixels) AS hx, octet_length(pixels) AS len
      FROM digit_samples),
b AS (SELECT sample_id, label, split, i, CAST('0x' || substr(hx, 2 * i + 1, 2) AS INTEGER) AS v
      FROM d JOIN range(0, 784) r(i) ON d.len = 784),
m AS (SELECT label, i, count(*) AS n, avg(v) AS a FROM b WHERE split = 'train' GROUP BY label, i)
SELECT label, max(n) AS samples, list(a ORDER BY i) AS mean_image FROM m GROUP BY label
"""


def nearest_class_mean(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the class of the nearest mean of ``train`` (``prediction``) and its ``distance``; ties go to the smaller class.

    The class means (one 784-vector per class) are the only thing collected;
    distances are computed per Arrow batch with NumPy.
    """
    bound_arrow_batches(train.sparkSession, learning.BATCH_ROWS)
    cents = (complete(train).select("label", array_to_vector(unit_doubles("pixels", PIXELS)).alias("v"))
             .groupBy("label").agg(Summarizer.mean(F.col("v")).alias("m")).collect())
    classes = np.array(sorted(r["label"] for r in cents))
    by_label = {r["label"]: r["m"].toArray() for r in cents}
    bc = train.sparkSession.sparkContext.broadcast((classes, np.array([by_label[c] for c in classes])))
    out_type = T.StructType([T.StructField("prediction", T.IntegerType()),
                             T.StructField("distance", T.DoubleType())])

    @F.pandas_udf(out_type)
    def nearest(xs: pd.Series) -> pd.DataFrame:
        cls, cen = bc.value
        x = np.stack(xs.to_numpy())
        d2 = np.concatenate([((x[i:i + 256, None, :] - cen[None, :, :]) ** 2).sum(-1)
                             for i in range(0, len(x), 256)])
        best = np.argmin(d2, axis=1)
        dist = np.sqrt(d2[np.arange(len(x)), best])
        return pd.DataFrame({"prediction": cls[best].astype(np.int32), "distance": dist})

    return complete(rows).withColumn("n", nearest(unit_doubles("pixels", PIXELS))).select(
        *rows.columns, "n.prediction", "n.distance")


def nearest_centroid(df: DataFrame) -> DataFrame:
    """(sample_id, label, prediction, distance) for test samples, nearest class mean wins."""
    return nearest_class_mean(df.where("split = 'train'"), df.where("split = 'test'")).select(
        "sample_id", "label", "prediction", "distance")


def nearest_centroid_digits_job(spark, data_dir: str) -> DataFrame:
    """(sample_id, label, prediction, distance) for test samples, nearest class mean wins.

    Reads the tables stored in ``data_dir``.
    """
    return nearest_centroid(samples(spark, data_dir))


NEAREST_CENTROID_DIGITS_SQL = """
WITH d AS (SELECT DISTINCT sample_id, label, split, hex(pixels) AS hx, octet_length(pixels) AS len
      FROM digit_samples),
b AS (SELECT sample_id, label, split, i, CAST('0x' || substr(hx, 2 * i + 1, 2) AS INTEGER) AS v
      FROM d JOIN range(0, 784) r(i) ON d.len = 784),
c AS (SELECT label AS c, i, avg(v / 255.0) AS m FROM b WHERE split = 'train' GROUP BY label, i),
t AS (SELECT sample_id, label, i, v / 255.0 AS x FROM b WHERE split = 'test'),
dist AS (SELECT t.sample_id, t.label, c.c, sqrt(sum((t.x - c.m) * (t.x - c.m))) AS distance
         FROM t JOIN c USING (i) GROUP BY t.sample_id, t.label, c.c),
r AS (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY distance, c) AS rn FROM dist)
SELECT sample_id, label, CAST(c AS INTEGER) AS prediction, distance FROM r WHERE rn = 1
"""


def digit_pca(df: DataFrame) -> DataFrame:
    """(sample_id, label, pc1, pc2): uncentred scores on the first two components."""
    feats = complete(df).select("sample_id", "label", unit_doubles("pixels", PIXELS).alias("x"))
    fit = fit_pca(feats, "x", 2)
    return project(feats, "x", fit, "p").select(
        "sample_id", "label", F.col("p")[0].alias("pc1"), F.col("p")[1].alias("pc2"))


def digit_pca_job(spark, data_dir: str) -> DataFrame:
    """(sample_id, label, pc1, pc2): uncentred scores on the first two components.

    Reads the tables stored in ``data_dir``.
    """
    return digit_pca(samples(spark, data_dir))


@F.pandas_udf(T.IntegerType())
def _bright_count_mod10(buffers: pd.Series) -> pd.Series:
    return pd.Series([int((np.frombuffer(b, dtype=np.uint8) > 127).sum()) % 10 for b in buffers],
                     dtype="int32")


def threshold_pairs(df: DataFrame) -> DataFrame:
    """(label, prediction) with a fixed rule: bytes above 127, counted, modulo 10."""
    return df.select("sample_id", "label", _bright_count_mod10("pixels").alias("prediction"))


def precision_recall_job(spark, data_dir: str) -> DataFrame:
    """(label, prediction) with a fixed rule: bytes above 127, counted, modulo 10.

    Reads the tables stored in ``data_dir``.
    """
    return metrics.precision_recall(threshold_pairs(samples(spark, data_dir)))


def confusion_matrix_job(spark, data_dir: str) -> DataFrame:
    """(label, prediction) with a fixed rule: bytes above 127, counted, modulo 10.

    Reads the tables stored in ``data_dir``.
    """
    return metrics.confusion_matrix(threshold_pairs(samples(spark, data_dir)))


_THRESHOLD_PAIRS_SQL = """d AS (SELECT DISTINCT sample_id, label, hex(pixels) AS hx, octet_length(pixels) AS len
      FROM digit_samples),
p AS (SELECT d.sample_id, d.label,
             CAST(count(r.i) FILTER (WHERE CAST('0x' || substr(hx, 2 * r.i + 1, 2) AS INTEGER) > 127) % 10
                  AS INTEGER) AS prediction
      FROM d LEFT JOIN range(0, 1048576) r(i) ON r.i < d.len GROUP BY d.sample_id, d.label)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_THRESHOLD_PAIRS_SQL}
SELECT label, prediction, count(*) AS pairs FROM p GROUP BY label, prediction
"""

PRECISION_RECALL_SQL = f"""
WITH {_THRESHOLD_PAIRS_SQL},
c AS (SELECT label AS class_id FROM p UNION SELECT prediction FROM p),
k AS (SELECT c.class_id, CAST(count(*) FILTER (WHERE p.label = c.class_id AND p.prediction = c.class_id) AS BIGINT) AS tp,
             CAST(count(*) FILTER (WHERE p.prediction = c.class_id) AS BIGINT) AS predicted,
             CAST(count(*) FILTER (WHERE p.label = c.class_id) AS BIGINT) AS actual
      FROM c, p GROUP BY c.class_id
      UNION ALL
      SELECT NULL, CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT), count(*), count(*) FROM p)
SELECT class_id, tp, predicted, actual,
       CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
       CASE WHEN actual > 0 THEN tp / actual END AS recall
FROM k
"""


def validation_split(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """(sample_id, is_validation) for training rows, decided by a hash of sample_id and seed."""
    ids = df.where(F.col("split") == "train").select("sample_id").distinct()
    return ids.select("sample_id", learning.validation_flag("sample_id", fraction, seed)
                      .alias("is_validation"))


def validation_split_job(spark, data_dir: str) -> DataFrame:
    """(sample_id, is_validation) for training rows, decided by a hash of sample_id and seed.

    Reads the tables stored in ``data_dir``.
    """
    return validation_split(load_table(spark, data_dir, "digit_samples").select("sample_id", "split"))


DIGIT_NETWORK = mlp.MlpSpec(layers=(784, 128, 128, 10), dropout=0.2, learning_rate=0.01,
                            momentum=0.9, nesterov=True, decay=1e-6, epochs=20, batch_size=64)


def digit_mlp_training(df: DataFrame, spec: mlp.MlpSpec = DIGIT_NETWORK,
                       n_shards: int | None = None, validation: float = 0.1):
    """Train the digits network on 'train' samples; (predictions, report, history).

    predictions: (sample_id, label, prediction) per 'test' sample;
    report: precision and recall per class and micro-averaged on them.
    """
    feats = complete(df).select("sample_id", "label", "split",
                                unit_floats("pixels", PIXELS).alias("features"))
    train = (feats.where(F.col("split") == "train")
             .withColumn("is_validation", learning.validation_flag("sample_id", validation, spec.seed)))
    if n_shards is None:
        n_shards = learning.shard_count(train.count(), 256)
    weights, history = learning.train_data_parallel(
        train, spec, n_shards, key="sample_id", is_validation="is_validation")
    test = feats.where(F.col("split") == "test")
    scored = learning.predict_probabilities(test, weights, spec)
    preds = scored.select("sample_id", "label", learning.argmax_prediction().alias("prediction"))
    return preds, metrics.precision_recall(preds), history


def digit_mlp_training_job(spark, data_dir: str) -> DataFrame:
    """Predictions per test sample; the precision/recall report is written beside them."""
    from pomona.session import scratch_path, write_and_reload

    preds, report, _history = digit_mlp_training(samples(spark, data_dir))
    preds = write_and_reload(preds, "digit_predictions")
    metrics.precision_recall(preds).write.parquet(scratch_path(spark, "digit_report"))
    return preds
