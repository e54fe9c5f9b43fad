"""Streaming jobs on test-built landing folders give the batch answers across a restart."""

import os

from pyspark.sql import functions as F

from pomona.functions.paths import split_of
from pomona.operators.pca import fit_pca
from pomona.plans import image_reports, transfers
from pomona.plans.class_features import mean_colours, one_per_origin
from pomona.streaming import jobs
from pomona.tables import image_rows, load_table


def _land_in_pieces(spark, data_dir, table, landing, pieces=4):
    """Write the table as `pieces` files; returns a function landing the next ones."""
    t = load_table(spark, data_dir, table)
    parts = t.randomSplit([1.0] * pieces, seed=3)
    staged = []
    for i, p in enumerate(parts):
        folder = os.path.join(landing + "-staging", str(i))
        p.coalesce(1).write.parquet(folder)
        staged += [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]
    os.makedirs(landing, exist_ok=True)

    def land(start, stop):
        for i in range(start, stop):
            target = os.path.join(landing, f"{i:04d}.parquet")
            os.link(staged[i], target)
            os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))

    return land, len(staged)


def test_ingest_equals_batch_validation(spark, sf001, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    land, n = _land_in_pieces(spark, sf001, "image_scan", landing)
    table, quarantine = os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "q")
    cp = os.path.join(tmp_dir, "cp")
    land(0, 2)
    jobs.ingest_images(spark, landing, table, quarantine, cp)
    land(0, 0)
    land(2, n)
    jobs.ingest_images(spark, landing, table, quarantine, cp)
    got = jobs.ingested_images(spark, table).select("origin").collect()
    want = (image_reports.invalid_image_quarantine_job(spark, sf001)
            .where("valid").select("origin").collect())
    assert len(got) == len({r[0] for r in got})
    assert sorted(got) == sorted(want)


def test_class_counts_equal_batch_counts(spark, sf001, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    land, n = _land_in_pieces(spark, sf001, "image_scan", landing)
    table, cp = os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "cp")
    land(0, 1)
    jobs.count_classes(spark, landing, table, cp)
    land(1, n)
    jobs.count_classes(spark, landing, table, cp)
    got = sorted(tuple(r) for r in jobs.class_counts(spark, table).collect())
    batch = (image_reports.class_balance(image_reports._scan(spark, sf001))
             .groupBy("label").agg(F.sum("images").alias("images")).collect())
    assert got == sorted(tuple(r) for r in batch)


def test_transfer_monitor_counts_late_and_repeated_rows(spark, sf001, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    land, n = _land_in_pieces(spark, sf001, "transfer_log", landing)
    table, cp = os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "cp")
    land(0, 2)
    jobs.monitor_transfers(spark, landing, table, cp)
    land(2, n)
    jobs.monitor_transfers(spark, landing, table, cp)
    got = sorted(tuple(r) for r in jobs.transfer_monitor(spark, table).collect())
    log = transfers.attempts(load_table(spark, sf001, "transfer_log"))
    want = (log.groupBy("direction", F.date_trunc("hour", "started_at").alias("hour"))
            .agg(F.count("*"), F.sum((F.col("status") == "ok").cast("long")),
                 F.sum((F.col("status") == "failed").cast("long")),
                 F.sum(F.coalesce("bytes", F.lit(0)))).collect())
    assert got == sorted(tuple(r) for r in want)


def test_replayed_batch_lands_once(spark, tmp_dir):
    table = os.path.join(tmp_dir, "t")
    write = jobs._batch_writer(table)
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "label string, images long")
    write(batch, 3)
    write(batch, 3)  # the same micro-batch run again after a failure
    write(spark.createDataFrame([("a", 5)], "label string, images long"), 4)
    got = sorted(tuple(r) for r in jobs.latest_rows(spark, table, ["label"]).collect())
    assert got == [("a", 5), ("b", 2)]
    assert spark.read.parquet(table).count() == 3


def test_the_callers_state_store_setting_is_kept(spark, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    landing = str(tmp_path / "landing")
    spark.createDataFrame([], jobs.TRANSFER_LOG_SCHEMA).write.parquet(landing)
    jobs.monitor_transfers(spark, landing, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert spark.conf.get(key) == before


def test_new_images_are_placed_once_on_stored_components(spark, sf001, tmp_dir):
    want = {r.origin: tuple(r) for r in jobs.project_new_images_job(spark, sf001).collect()}
    existing = mean_colours(image_rows(spark, sf001).where(split_of("origin") == "Training"))
    components = os.path.join(tmp_dir, "components")
    fit_pca(one_per_origin(existing), "features", 2).to_frame(spark).write.parquet(components)

    landing = os.path.join(tmp_dir, "landing")
    land, n = _land_in_pieces(spark, sf001, "image_scan", landing, pieces=5)
    table, cp = os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "cp")
    for start, stop in ((0, 1), (1, 4), (4, n)):
        land(start, stop)
        if stop == n:  # a file that lands again under another name
            os.link(os.path.join(landing, "0000.parquet"), os.path.join(landing, "again.parquet"))
        jobs.project_arrivals(spark, landing, components, table, cp,
                              lambda images: mean_colours(images.where(split_of("origin") == "Test")))
    got = jobs.projected_images(spark, table).collect()
    assert len(got) == len(want) > 10
    assert {r.origin: tuple(r) for r in got} == want
