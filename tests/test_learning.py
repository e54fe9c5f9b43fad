"""Network training: gradient check, determinism and held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from pomona.functions import mlp
from pomona.operators import learning, metrics
from pomona.plans import digits, training


def test_gradient_matches_finite_differences():
    spec = mlp.MlpSpec(layers=(5, 4, 3), dropout=0.0, learning_rate=1.0, momentum=0.0,
                       nesterov=False, decay=0.0, batch_size=8, seed=1)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(8, 5))
    y = rng.integers(0, 3, 8)
    w = mlp.init_weights(spec)

    def loss(flat):
        return mlp.loss_and_accuracy(flat, spec, x, y)[0] / len(y)

    # One plain SGD step with rate 1 over the whole batch moves by -gradient.
    stepped, _v, _s = mlp.train_epoch(w, np.zeros_like(w), spec, x, y,
                                      np.random.default_rng(0), 0)
    grad = w - stepped
    eps = 1e-6
    num = np.array([(loss(w + eps * e) - loss(w - eps * e)) / (2 * eps)
                    for e in np.eye(w.size)])
    assert np.allclose(grad, num, atol=1e-6)


def test_train_mlp_accuracy(spark, sf01):
    rows = training.feature_rows(spark, sf01)
    preds = training.train_mlp(rows)
    assert metrics.accuracy(preds) >= 0.85


def test_train_mlp_is_repeatable(spark, sf001):
    rows = training.feature_rows(spark, sf001)
    a = training.train_mlp(rows).select("vec_id", "prediction").collect()
    b = training.train_mlp(rows.repartition(5)).select("vec_id", "prediction").collect()
    assert sorted(a) == sorted(b)


def test_train_head_accuracy(spark, sf01):
    preds = training.train_head(training.feature_rows(spark, sf01))
    assert metrics.accuracy(preds) >= 0.85


def test_digit_network_accuracy(spark, sf01):
    preds, report, history = digits.digit_mlp_training(digits.samples(spark, sf01))
    assert metrics.accuracy(preds) >= 0.90
    assert report.where(F.col("class_id").isNull()).count() == 1
    assert len(history) == 20


def test_fit_score_evaluate(spark, sf01, tmp_dir):
    out = training.fit_score_evaluate(training.feature_rows(spark, sf01), tmp_dir + "/model")
    rows = {r["class_id"]: r for r in out.collect()}
    assert rows[None]["precision"] >= 0.85
    assert all(rows[c]["precision"] > 0.5 and rows[c]["recall"] > 0.5 for c in range(4))


def test_transfer_learning_head(spark, sf01):
    preds = training.transfer_learning_head_job(spark, sf01)
    acc = preds.select((F.col("label") == F.col("prediction")).cast("double").alias("a")) \
        .agg(F.avg("a")).first()[0]
    assert acc >= 0.85


def test_shards_and_sums_do_not_depend_on_the_cluster(spark):
    assert [learning.shard_count(n, 256) for n in (10, 10_000, 100_000, 10**10)] == [1, 39, 316, 100_000]
    parts = spark.createDataFrame([(p, c, bytearray(np.array([0.1 * p, 1.0 / (p + c + 1)]).tobytes())) for p in range(40) for c in range(2)],
                                  learning._SUMS)
    sums = [learning._sum_chunks(parts.repartition(n), 40) for n in (1, 3, 8)]
    assert all((s == sums[0]).all() for s in sums)
    np.testing.assert_allclose(sums[0][0], 0.1 * 780)


def test_many_shards_send_few_copies_of_the_weights(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(900, 4)), rng.integers(0, 2, 900)
    rows = spark.createDataFrame([(i, a.tolist(), int(b)) for i, (a, b) in enumerate(zip(x, y))],
                                 "key long, features array<double>, label int")
    copies, add_up = [], learning._sum_chunks

    def counted(parts, *args):
        copies.append(parts.select("part").distinct().count())
        return add_up(parts, *args)

    monkeypatch.setattr(learning, "_sum_chunks", counted)
    spec = mlp.MlpSpec(layers=(4, 3, 2), epochs=1, batch_size=8)
    weights, _ = learning.train_data_parallel(rows, spec, 200)
    learning.cross_validate(rows, [spec], 200)
    assert max(copies) <= 24

    shard = np.array([r[0] for r in rows.orderBy("key").select(F.expr(f"pmod(xxhash64({spec.seed}, key), 200)")).collect()])
    start, total = mlp.init_weights(spec), 0
    for s in np.unique(shard):
        mine = shard == s
        total = total + mine.sum() * mlp.train_epoch(start, np.zeros_like(start), spec, x[mine], y[mine],
                                                     np.random.default_rng([spec.seed, 0, int(s)]), 0)[0]
    np.testing.assert_allclose(weights, total / len(x), rtol=1e-9)


def test_workers_read_features_in_small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    rows = spark.range(3).selectExpr("id AS key", "array(1D, 2D) AS features", "0 AS label")
    spec = mlp.MlpSpec(layers=(2, 2), epochs=1)
    learning.predict_probabilities(rows, mlp.init_weights(spec), spec).collect()
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1024
