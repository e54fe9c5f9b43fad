"""Structured Streaming jobs over files landing in a folder.

Every job follows the same pattern:

* ``readStream`` over a folder of Parquet files, at most
  ``max_files_per_trigger`` of them per micro-batch, in arrival order;
* stateful operators (``dropDuplicates`` on the row key, streaming
  aggregations) keep their state in the checkpoint folder, so a stopped job
  resumes where it stopped;
* the sink is ``foreachBatch`` writing batch ``b`` into ``<table>/batch_id=b``
  with overwrite: a batch replayed after a failure rewrites the same folder,
  so every row lands exactly once.

With ``available_now`` the query processes everything present and stops,
which suits scheduled runs; without it the query keeps running.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions.paths import label as label_expr, split_of
from pomona.operators.pca import fit_pca, project, stored_fit
from pomona.plans.class_features import mean_colours, one_per_origin
from pomona.plans.image_reports import invalid_reason
from pomona.plans.transfers import utc_hour
from pomona.session import scratch_path
from pomona.tables import image_rows

IMAGE_SCAN_SCHEMA = T.StructType([T.StructField("image", T.StructType([
    T.StructField("origin", T.StringType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("nChannels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()), T.StructField("data", T.BinaryType())]))])

TRANSFER_LOG_SCHEMA = ("attempt_id bigint, run_id string, direction string, object_key string, "
                       "dest string, status string, bytes bigint, started_at timestamp, "
                       "finished_at timestamp")


FILES_PER_BATCH = 1000


@contextmanager
def _rocksdb(spark: SparkSession) -> Iterator[None]:
    """Start a stream whose keyed state lives on local disk instead of the executor heap.

    A stream copies the session's settings when it starts, so the caller's own
    state-store provider is put back afterwards.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _source(spark: SparkSession, folder: str, schema, max_files: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(folder))


def _batch_writer(table: str, quarantine: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        if quarantine is None:
            batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
            return
        batch = batch.persist()
        batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite") \
            .parquet(f"{table}/batch_id={batch_id}")
        batch.where(F.col("reason").isNotNull()).drop("data").write.mode("overwrite") \
            .parquet(f"{quarantine}/batch_id={batch_id}")
        batch.unpersist()

    return write


def _run(stream: DataFrame, writer, checkpoint: str, mode: str, available_now: bool):
    w = stream.writeStream.foreachBatch(writer).outputMode(mode).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    with _rocksdb(stream.sparkSession):
        query = w.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_images(spark: SparkSession, landing: str, table: str, quarantine: str,
                  checkpoint: str, available_now: bool = True, max_files_per_trigger: int = FILES_PER_BATCH):
    """Append each newly arrived, valid image row to ``table`` exactly once per origin.

    Rows failing validation go to ``quarantine`` with their reason. Repeated
    files are dropped by origin with state kept in the checkpoint.
    """
    rows = (_source(spark, landing, IMAGE_SCAN_SCHEMA, max_files_per_trigger)
            .select("image.*").dropDuplicates(["origin"])
            .withColumn("label", label_expr("origin"))
            .withColumn("reason", invalid_reason()))
    return _run(rows, _batch_writer(table, quarantine), checkpoint, "append", available_now)


def ingested_images(spark: SparkSession, table: str) -> DataFrame:
    """The image table written by :func:`ingest_images`."""
    return spark.read.parquet(table).select("origin", "label", "height", "width", "nChannels",
                                            "mode", "data")


def count_classes(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int = FILES_PER_BATCH):
    """Live count of distinct decodable origins per label; updated counts per batch."""
    counts = (_source(spark, landing, IMAGE_SCAN_SCHEMA, max_files_per_trigger)
              .select("image.origin", "image.height").where(F.col("height") > 0)
              .dropDuplicates(["origin"])
              .groupBy(label_expr("origin").alias("label")).agg(F.count("*").alias("images")))
    return _run(counts, _batch_writer(table), checkpoint, "update", available_now)


def project_arrivals(spark: SparkSession, landing: str, components: str, table: str, checkpoint: str,
                     features: Callable[[DataFrame], DataFrame] = mean_colours, available_now: bool = True,
                     max_files_per_trigger: int = FILES_PER_BATCH):
    """Place each newly arrived image on the stored principal components, once per origin.

    ``components`` is the Parquet table of an earlier fit (see ``PcaFit.to_frame``); nothing is
    fitted here, so images placed before never move. ``features`` turns image rows into the
    (origin, label, features) that the components were fitted on.
    """
    fit = stored_fit(spark, components)
    images = _source(spark, landing, IMAGE_SCAN_SCHEMA, max_files_per_trigger).select("image.*")
    points = project(features(images).dropDuplicates(["origin"]), "features", fit, "point")
    rows = points.select("origin", "label", *[F.col("point")[i].alias(f"feature{i + 1}") for i in range(fit.k)])
    return _run(rows, _batch_writer(table), checkpoint, "append", available_now)


def projected_images(spark: SparkSession, table: str) -> DataFrame:
    """The points written by :func:`project_arrivals`."""
    return spark.read.parquet(table).drop("batch_id")


def project_new_images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mean colours of the training images once, then stream the test images onto the stored components.

    Without two training images there is nothing to project on, so there are no points.
    """
    existing = mean_colours(image_rows(spark, data_dir).where(split_of("origin") == "Training"))
    fit = fit_pca(one_per_origin(existing), "features", 2)
    if fit is None:
        return spark.createDataFrame([], "origin string, label string, feature1 double, feature2 double")
    components, table = scratch_path(spark, "components"), scratch_path(spark, "projected-images")
    fit.to_frame(spark).write.parquet(components)
    # a pattern, since the table may be a single file and a stream takes only folders or patterns
    project_arrivals(spark, f"{data_dir}/image_scan.parquet*", components, table, scratch_path(spark, "projection-checkpoint"),
                     lambda images: mean_colours(images.where(split_of("origin") == "Test")))
    return projected_images(spark, table)


def latest_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The newest row per key of a table of per-batch updates."""
    t = spark.read.parquet(table)
    values = [c for c in t.columns if c not in keys and c != "batch_id"]
    newest = F.max(F.struct("batch_id", *values)).alias("n")
    return t.groupBy(*keys).agg(newest).select(*keys, *[f"n.{c}" for c in values])


def class_counts(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(spark, table, ["label"])


def monitor_transfers(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int = FILES_PER_BATCH,
                      allowed_lateness: str | None = None):
    """Hourly attempts, successes, failures and bytes per direction, from a log stream.

    Repeated attempts are dropped by attempt_id. By default late rows are
    always counted (state is kept for every hour); ``allowed_lateness`` (for
    example ``"2 days"``) bounds the state with a watermark on started_at.
    """
    log = _source(spark, landing, TRANSFER_LOG_SCHEMA, max_files_per_trigger)
    if allowed_lateness:
        log = log.withWatermark("started_at", allowed_lateness)
        log = log.dropDuplicatesWithinWatermark(["attempt_id"])
    else:
        log = log.dropDuplicates(["attempt_id"])
    hourly = (log.groupBy("direction", utc_hour("started_at").alias("hour"))
              .agg(F.count("*").alias("attempts"),
                   F.sum((F.col("status") == "ok").cast("long")).alias("ok"),
                   F.sum((F.col("status") == "failed").cast("long")).alias("failed"),
                   F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes")))
    return _run(hourly, _batch_writer(table), checkpoint, "update", available_now)


def transfer_monitor(spark: SparkSession, table: str) -> DataFrame:
    out = latest_rows(spark, table, ["direction", "hour"])
    return out.select("direction", "hour", "attempts", F.coalesce("ok", F.lit(0)).alias("ok"),
                      F.coalesce("failed", F.lit(0)).alias("failed"), "bytes")
