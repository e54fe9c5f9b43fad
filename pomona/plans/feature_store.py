"""A persistent per-image feature table keyed by origin, maintained incrementally.

The table is a folder of runs, each a folder of Parquet files that holds one row per
origin, and a list of the runs that count.

* :func:`merge_features` upserts a batch of (origin, features) by writing the batch as a
  new run, without touching the rows already there. A run counts once it is listed, so a
  stopped merge leaves the table as it was and can be repeated.
* Newer runs are folded into older ones while these are not much larger. So run sizes
  fall off quickly: a table of n rows has about log(n) runs, and each row is rewritten
  about as often, however small the merges.
* :func:`read_feature_table` gives the newest features of each origin. Only the keys are
  aggregated; features stay where they are unless many origins have changed.
* :func:`embed_missing` computes features only for origins the table lacks. Each finished
  task's rows are kept at once, so a stop loses at most the tasks that were running.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions import pixels as px
from pomona.operators import images as im
from pomona.session import broadcast_if_small, scratch_path, ship_package
from pomona.tables import image_rows

FOLD = 2  # a run is folded with the newer ones when it has at most this many times their rows


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def listed_runs(spark: SparkSession, table: str) -> list:
    """The runs that make up the table, oldest first: (step, name, rows, replaces)."""
    if not _exists(spark, f"{table}/runs"):
        return []
    runs = sorted(spark.read.parquet(f"{table}/runs").collect(), key=lambda r: r["step"])  # one row a merge
    gone = {name for r in runs for name in r["replaces"]}
    return [r for r in runs if r["name"] not in gone]


def _add_run(spark: SparkSession, table: str, rows: DataFrame, step: int, replaces: list[str]) -> None:
    name = f"run-{step:08d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{table}/{name}")
    count = spark.read.parquet(f"{table}/{name}").count()
    (spark.createDataFrame([(step, name, count, replaces)], "step long, name string, rows long, replaces array<string>")
     .coalesce(1).write.mode("append").parquet(f"{table}/runs"))


def _newest(spark: SparkSession, table: str, names: list[str]) -> DataFrame:
    """One row per origin of the named runs: its newest features, first run and last run."""
    rows = spark.read.parquet(*(f"{table}/{name}" for name in names))
    if len(names) == 1:
        return rows
    changed = rows.groupBy("origin").agg(F.min("first_run").alias("first"), F.max("last_run").alias("last"),
                                         F.max("step").alias("newest"), F.count("*").alias("n")).where("n > 1")
    return (rows.join(broadcast_if_small(changed), "origin", "left").where("newest IS NULL OR step = newest")
            .select("origin", "features", F.coalesce("first", "first_run").alias("first_run"),
                    F.coalesce("last", "last_run").alias("last_run"), "step"))


def merge_features(spark: SparkSession, table: str, updates: DataFrame, run_id: int) -> None:
    """Insert unseen origins and replace the features of existing ones.

    ``updates`` holds (origin, features); repeated origins count once, and rows without an
    origin are left out. The table gains (first_run, last_run): the run that inserted a row
    and the last run that wrote it. One merge runs at a time. Runs that were folded into
    others stay on disk for readers that still use them, but are no longer listed.
    """
    runs = listed_runs(spark, table)
    step = runs[-1]["step"] + 1 if runs else 0
    run = F.lit(run_id)
    _add_run(spark, table, updates.where("origin IS NOT NULL").select("origin", "features").dropDuplicates(["origin"]).select(
        "origin", "features", run.alias("first_run"), run.alias("last_run"), F.lit(step).cast("long").alias("step")), step, [])
    runs = listed_runs(spark, table)
    folded = [runs.pop()]
    while runs and runs[-1]["rows"] <= FOLD * sum(r["rows"] for r in folded):
        folded.append(runs.pop())
    if len(folded) > 1:
        names = [r["name"] for r in folded]
        _add_run(spark, table, _newest(spark, table, names), step + 1, names)


def read_feature_table(spark: SparkSession, table: str) -> DataFrame:
    """(origin, features, first_run, last_run), one row per origin."""
    return _newest(spark, table, [r["name"] for r in listed_runs(spark, table)]).drop("step")


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def mean_bgr(data: pd.Series, height: pd.Series, width: pd.Series,
             channels: pd.Series) -> pd.Series:
    """Stand-in features: mean B, G, R over all pixels (a grey mean repeated three times)."""
    out = []
    for d, h, w, c in zip(data, height, width, channels):
        img = px.as_image(d, h, w, c)
        out.append(None if img is None else
                   px.three_channels(img).reshape(-1, 3).astype(np.float64).mean(axis=0))
    return pd.Series(out, dtype=object)


mean_bgr = mean_bgr.asNondeterministic()  # evaluated once, never copied into filters


def channel_mean_features(images: DataFrame) -> DataFrame:
    """(origin, features) with the mean-colour stand-in features of decodable images."""
    return (im.decodable(images)
            .select("origin", mean_bgr("data", "height", "width", "nChannels").alias("features")))


def feature_table_upsert_job(spark, data_dir: str) -> DataFrame:
    """Two merges into an empty table: Training images first, then every image."""
    ship_package(spark)
    images = image_rows(spark, data_dir)
    table = scratch_path(spark, "feature_table")
    training = images.where(F.col("origin").contains("/Training/"))
    merge_features(spark, table, channel_mean_features(training), 1)
    merge_features(spark, table, channel_mean_features(images), 2)
    return read_feature_table(spark, table)


FEATURE_TABLE_UPSERT_SQL = """
WITH imgs AS (SELECT DISTINCT image.origin AS origin, image.height AS h, image.width AS w,
                     image.nChannels AS nc, image."mode" AS m, image.data AS data,
                     hex(image.data) AS hx,
                     image.height > 0 AND octet_length(image.data) = image.height * image.width * image.nChannels
                       AS ok
              FROM image_scan),
a AS (SELECT origin, j,
             CAST('0x' || substr(hx, 2 * ((j // 3) * nc + CASE WHEN nc = 1 THEN 0 ELSE j % 3 END) + 1, 2)
                  AS INTEGER) AS v
      FROM imgs JOIN range(0, 1048576) r(j) ON ok AND j < h * w * 3),
m AS (SELECT origin, j % 3 AS k, avg(v) AS mean FROM a GROUP BY ALL)
SELECT origin, list(mean ORDER BY k) AS features,
       CASE WHEN contains(origin, '/Training/') THEN 1 ELSE 2 END AS first_run, 2 AS last_run
FROM m GROUP BY origin
"""


def embed_missing(images: DataFrame, model, table: str, output: str = "pooled") -> None:
    """Embed the origins absent from ``table`` and append them, reading pixels once.

    Which origins are missing is found on keys alone. Every task adds its rows to the table
    when it finishes, not when the job does: a stop loses at most the running tasks, and a
    later run only sees origins the table still lacks.
    """
    from pomona.operators.inference import embed_images

    spark = images.sparkSession
    todo = images
    if _exists(spark, table):
        done = spark.read.parquet(table).select("origin")
        todo = images.join(broadcast_if_small(done), "origin", "left_anti")
    (embed_images(im.decodable(im.distinct_images(todo)), model, output).write.mode("append")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(table))
