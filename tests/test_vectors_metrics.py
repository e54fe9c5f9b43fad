"""PCA, metrics and vector expressions on small made-up inputs."""

import numpy as np

from pomona.functions.vectors import one_hot, vector_to_string
from pomona.operators import metrics
from pomona.operators.pca import fit_pca, fit_randomized_pca, project


def test_pca_example_and_sign_rule(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [3.0, 6.0]), (4, [3.0, 6.0])],
                               "id int, v array<double>")
    fit = fit_pca(df, "v", 1)
    assert np.allclose(fit.components[0], [0.447214, 0.894427], atol=1e-6)
    got = [r["p"][0] for r in project(df, "v", fit, "p").orderBy("id").collect()]
    assert np.allclose(got, [2.236068, 4.472136, 6.708204, 6.708204], atol=1e-6)


def test_pca_needs_two_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0])], "id int, v array<double>")
    assert fit_pca(df, "v", 1) is None


def test_feature_maps_of_a_real_network_fit(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(30, 4)) * [9, 5, 3, 1] @ rng.normal(size=(4, 100_352)) / 100
    df = spark.createDataFrame([(v.tolist(),) for v in x], "v array<float>").repartition(20)
    fit = fit_pca(df, "v", 3)
    _, sizes, basis = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    assert np.allclose(fit.variances, sizes[:3] ** 2 / 29, rtol=1e-4)
    assert np.allclose(np.abs((fit.components * basis[:3]).sum(axis=1)), 1, atol=1e-5)


def test_randomized_pca_matches_exact(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 40)) + 0.01 * rng.normal(size=(300, 40))
    df = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(base)],
                               "id int, v array<double>")
    exact = fit_pca(df, "v", 3)
    approx = fit_randomized_pca(df, "v", 3, chunk=17)
    assert np.allclose(np.abs(exact.components @ approx.components.T), np.eye(3), atol=1e-6)
    assert np.allclose(exact.variances, approx.variances, rtol=1e-6)


def test_precision_recall_example(spark):
    pairs = spark.createDataFrame([(0, 0), (1, 0), (1, 1), (1, 0)], "label int, prediction int")
    rows = {r["class_id"]: r for r in metrics.precision_recall(pairs).collect()}
    assert abs(rows[0]["precision"] - 1 / 3) < 1e-12 and rows[0]["recall"] == 1.0
    assert rows[1]["precision"] == 1.0 and abs(rows[1]["recall"] - 1 / 3) < 1e-12
    assert rows[None]["precision"] == 0.5 and rows[None]["recall"] == 0.5


def test_precision_null_when_never_predicted(spark):
    pairs = spark.createDataFrame([(0, 1), (1, 1)], "label int, prediction int")
    rows = {r["class_id"]: r for r in metrics.precision_recall(pairs).collect()}
    assert rows[0]["precision"] is None and rows[0]["recall"] == 0.0


def test_one_hot_keeps_every_class(spark):
    df = spark.createDataFrame([(2,), (5,), (None,)], "c int")
    got = [r["h"] for r in df.select(one_hot("c", 3).alias("h")).collect()]
    assert got[0] == [0.0, 0.0, 1.0] and got[1] is None and got[2] is None


def test_vector_text_round_trips(spark):
    df = spark.createDataFrame([([1e-5, -2.5, 3.0],), ([],), (None,)], "v array<float>")
    got = [r["t"] for r in df.select(vector_to_string("v").alias("t")).collect()]
    assert got[1] == "[]" and got[2] is None
    back = np.array([float(x) for x in got[0][1:-1].split(",")], dtype=np.float32)
    assert np.array_equal(back, np.array([1e-5, -2.5, 3.0], dtype=np.float32))
    assert " " not in got[0]
