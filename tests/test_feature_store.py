"""Merging into the persistent feature table, and resuming an interrupted embedding."""

import os

import pytest
from pyspark.sql import functions as F

from pomona.functions.onnx_graph import channel_mean_model
from pomona.operators.inference import ImageModel, embed_images
from pomona.plans import feature_store
from tests.conftest import image_frame


def _updates(spark, rows):
    return spark.createDataFrame(rows, "origin string, features array<double>")


def test_merge_inserts_and_replaces(spark, tmp_dir):
    table = os.path.join(tmp_dir, "features")
    feature_store.merge_features(spark, table, _updates(spark, [("a", [1.0]), ("b", [2.0]),
                                                                 ("a", [1.0])]), 1)
    feature_store.merge_features(spark, table, _updates(spark, [("b", [3.0]), ("c", [4.0])]), 2)
    got = {r["origin"]: r for r in feature_store.read_feature_table(spark, table).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"]["features"] == [1.0] and (got["a"]["first_run"], got["a"]["last_run"]) == (1, 1)
    assert got["b"]["features"] == [3.0] and (got["b"]["first_run"], got["b"]["last_run"]) == (1, 2)
    assert (got["c"]["first_run"], got["c"]["last_run"]) == (2, 2)


def test_repeating_a_merge_changes_nothing(spark, tmp_dir):
    table = os.path.join(tmp_dir, "features")
    up = _updates(spark, [("a", [1.0]), ("b", [2.0])])
    feature_store.merge_features(spark, table, up, 1)
    feature_store.merge_features(spark, table, up, 2)
    once = sorted(feature_store.read_feature_table(spark, table).collect())
    feature_store.merge_features(spark, table, up, 2)
    assert sorted(feature_store.read_feature_table(spark, table).collect()) == once


def test_small_merges_write_only_their_own_rows(spark, tmp_dir):
    table, want = os.path.join(tmp_dir, "features"), {}
    for run, origins in enumerate([range(200), [3, 500], [3, 7], *([i, 600 + i] for i in range(5))], 1):
        before = {r["name"] for r in feature_store.listed_runs(spark, table)}
        feature_store.merge_features(spark, table, _updates(spark, [(str(o), [float(run), float(o)]) for o in origins]), run)
        for o in origins:
            want[str(o)] = ([float(run), float(o)], want.get(str(o), (0, run))[1], run)
        runs = feature_store.listed_runs(spark, table)
        assert len(runs) <= 5 and sum(r["rows"] for r in runs if r["name"] not in before) < (201 if run == 1 else 50)
    rows = feature_store.read_feature_table(spark, table).collect()
    assert len(rows) == len(want) and {r["origin"]: (r["features"], r["first_run"], r["last_run"]) for r in rows} == want


def test_feature_table_upsert_job(spark, sf001):
    out = feature_store.feature_table_upsert_job(spark, sf001)
    assert out.where(F.col("last_run") != 2).count() == 0
    training = out.where(F.col("origin").contains("/Training/"))
    assert training.where(F.col("first_run") != 1).count() == 0
    assert out.count() == out.select("origin").distinct().count()


def test_embed_missing_keeps_finished_rows(spark, tmp_dir):
    rows = [(f"o{i}", 2, 2, 3, 16, bytes([i, i + 1, i + 2] * 4)) for i in range(12)]
    images = image_frame(spark, rows)
    model = ImageModel(channel_mean_model())
    table = os.path.join(tmp_dir, "emb")
    # A stopped earlier run left these rows, with marker features.
    spark.createDataFrame([("o1", [9.0, 9.0, 9.0]), ("o5", [8.0, 8.0, 8.0])],
                          "origin string, features array<float>").write.parquet(table)
    feature_store.embed_missing(images, model, table)
    got = {r["origin"]: r["features"] for r in spark.read.parquet(table).collect()}
    assert len(got) == 12 and got["o1"] == [9.0, 9.0, 9.0]
    fresh = dict(embed_images(images.where("origin = 'o2'"), model).collect())
    assert got["o2"] == fresh["o2"]


def test_a_stopped_embedding_keeps_its_finished_tasks(spark, tmp_dir):
    images = image_frame(spark, [(f"o{i:02d}", 2, 2, 3, 16, bytes([i, i + 1, i + 2] * 4)) for i in range(64)])
    images = images.repartitionByRange(64, "origin")
    broken = images.withColumn("data", F.when(F.col("origin") == "o63", F.raise_error(F.lit("stopped")).cast("binary"))
                               .otherwise(F.col("data")))
    model, table = ImageModel(channel_mean_model()), os.path.join(tmp_dir, "emb")
    with pytest.raises(Exception, match="stopped"):
        feature_store.embed_missing(broken, model, table)
    kept = spark.read.parquet(table).select("origin").collect()
    assert 0 < len(kept) < 64
    feature_store.embed_missing(images, model, table)
    assert sorted(r.origin for r in spark.read.parquet(table).collect()) == [f"o{i:02d}" for i in range(64)]
