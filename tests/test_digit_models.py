"""Label audit, tuning and component choice on the stored digits, against their stated targets and NumPy."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pomona.operators import learning
from pomona.plans import digit_models, digits
from pomona.session import write_and_reload


@pytest.fixture(scope="module")
def rows(spark, data_root):
    return digits.samples(spark, os.path.join(data_root, "sf0.1"))


def test_audit_finds_changed_labels(spark, rows):
    changed = F.pmod(F.xxhash64(F.lit(5), "sample_id"), F.lit(50)) == 0  # about 2 percent, wrong on purpose
    other = ((F.col("label") + 1 + F.pmod("sample_id", F.lit(9))) % 10).cast("int")
    wrong = write_and_reload(rows.withColumn("label", F.when(changed, other).otherwise(F.col("label"))), "wrong-labels")
    found = {r.sample_id for r in digit_models.label_audit(wrong).collect()}
    every = {r.sample_id: r.c for r in digits.complete(wrong).where("split = 'train'").select("sample_id", changed.alias("c")).collect()}
    bad = {k for k, c in every.items() if c}
    assert len(bad) > 10 and len(found & bad) >= 0.8 * len(bad)
    assert len(found - bad) <= 0.06 * (len(every) - len(bad))


def test_tuning_chooses_a_good_rate_and_stores_the_network(spark, rows, tmp_dir):
    result = digit_models.tune_learning_rate(rows, tmp_dir, (0.0001, 0.05)).collect()
    train = digits.complete(rows).where("split = 'train'").count()
    assert [(r.learning_rate, r.samples, r.chosen) for r in result] == [(0.0001, train, False), (0.05, train, True)]
    assert result[1].accuracy >= 0.9 > result[0].accuracy
    weights, spec = digit_models.stored_network(spark, tmp_dir)
    test = digit_models._features(rows.where("split = 'test'"))
    right = learning.predict_probabilities(test, weights, spec).where(learning.argmax_prediction() == F.col("label")).count()
    stored = spark.read.parquet(f"{tmp_dir}/test_accuracy").first()
    assert spec.learning_rate == 0.05 and stored.accuracy == pytest.approx(right / stored.samples) and stored.accuracy > 0.9


def test_no_training_digits(spark, rows, tmp_dir):
    none = rows.where("split = 'test'")
    assert digit_models.label_audit(none).collect() == []
    assert [r.chosen for r in digit_models.tune_learning_rate(none, tmp_dir, (0.01,)).collect()] == [False]
    assert digit_models.component_choice(none, tmp_dir).collect() == []


def test_component_choice_equals_numpy(spark, rows, tmp_dir):
    got = digit_models.component_choice(rows, tmp_dir).orderBy("components").collect()
    x = {s: np.stack([np.frombuffer(r.pixels, np.uint8) for r in digits.complete(rows).where(f"split = '{s}'").collect()]) / 255
         for s in ("train", "test")}
    mean = x["train"].mean(axis=0)
    _, sizes, basis = np.linalg.svd(x["train"] - mean, full_matrices=False)
    share = sizes ** 2 / (sizes ** 2).sum()
    apart = x["test"] - mean
    kept = ((apart @ basis.T) ** 2).sum(axis=0).cumsum() / (apart ** 2).sum()
    n = int((share > 1e-9).sum())
    assert [r.components for r in got] == list(range(1, n + 1))
    assert np.allclose([r.explained for r in got], share.cumsum()[:n]) and np.allclose([r.kept for r in got], kept[:n])
    best = int(np.argmax(kept >= 0.9))
    assert [r.components for r in got if r.chosen] == [best + 1]
    assert spark.read.parquet(f"{tmp_dir}/components").count() == best + 2


def test_digits_reach_the_workers_in_small_batches(spark, sf001):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    digits.samples(spark, sf001)
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1024
