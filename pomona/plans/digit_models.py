"""Choosing and checking models of the digits: wrong labels, learning rate, number of components."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions import mlp
from pomona.operators import learning
from pomona.operators.pca import fit_pca
from pomona.operators.tensors import unit_doubles, unit_floats
from pomona.plans.digits import DIGIT_NETWORK, PIXELS, complete, nearest_class_mean, samples
from pomona.session import scratch_path, write_and_reload

RATES = (0.001, 0.01, 0.1)
SHARD_ROWS = 256


def _features(df: DataFrame) -> DataFrame:
    return complete(df).select("sample_id", "label", unit_floats("pixels", PIXELS).alias("features"))


def _train(rows: DataFrame, spec: mlp.MlpSpec) -> np.ndarray:
    shards = learning.shard_count(rows.count(), SHARD_ROWS)
    return learning.train_data_parallel(rows, spec, shards, key="sample_id")[0]


def label_audit(df: DataFrame, spec: mlp.MlpSpec = DIGIT_NETWORK) -> DataFrame:
    """Training samples whose label two classifiers, fitted on these very samples, both reject.

    (sample_id, label, centroid_label, network_label): the class of the nearest class mean and
    the one the network predicts. A wrong label hardly moves its class's mean, and the network
    can't fit a lone one without giving up its neighbours, so both tend to name the right class.
    """
    train = df.where("split = 'train'")
    if complete(train).isEmpty():
        return df.sparkSession.createDataFrame([], "sample_id bigint, label int, centroid_label int, network_label int")
    near = nearest_class_mean(train, train).where("prediction <> label").select(
        "sample_id", "label", F.col("prediction").alias("centroid_label"), unit_floats("pixels", PIXELS).alias("features"))
    scored = learning.predict_probabilities(near, _train(_features(train), spec), spec)
    return scored.select("sample_id", "label", "centroid_label", learning.argmax_prediction().alias("network_label")).where(
        "network_label <> label")


def tune_learning_rate(df: DataFrame, folder: str, rates: tuple[float, ...] = RATES, spec: mlp.MlpSpec = DIGIT_NETWORK) -> DataFrame:
    """Cross-validate the digits network for every rate and train the final one with the best.

    Returns one row per rate: ``learning_rate``, ``samples`` predicted, ``accuracy`` and ``chosen``. Only training
    samples take part. The final network is stored in ``folder`` as ``network`` (see :func:`stored_network`), its
    accuracy on the test samples as ``test_accuracy``. Without training samples no rate is chosen or network stored.
    """
    spark = df.sparkSession
    train = write_and_reload(_features(df.where("split = 'train'")), "training-digits")
    rates = sorted(set(rates))
    counts = learning.cross_validate(train, [replace(spec, learning_rate=rate) for rate in rates],
                                     learning.shard_count(train.count(), SHARD_ROWS), key="sample_id")
    accuracy = [right / n if n else None for n, right in counts]
    best = max(range(len(rates)), key=lambda i: accuracy[i]) if counts[0][0] else None  # the first, smallest rate of equals
    if best is not None:
        final = replace(spec, learning_rate=rates[best])
        weights = _train(train, final)
        spark.createDataFrame([(list(final.layers), final.learning_rate, weights.tolist())],
                              "layers array<int>, learning_rate double, weights array<double>").write.parquet(f"{folder}/network")
        test = learning.predict_probabilities(_features(df.where("split = 'test'")), weights, final)
        right = (learning.argmax_prediction() == F.col("label")).cast("int")
        test.agg(F.count("*").alias("samples"), F.avg(right).alias("accuracy")).write.parquet(f"{folder}/test_accuracy")
    return spark.createDataFrame([(rate, counts[i][0], accuracy[i], i == best) for i, rate in enumerate(rates)],
                                 "learning_rate double, samples bigint, accuracy double, chosen boolean")


def stored_network(spark: SparkSession, folder: str) -> tuple[np.ndarray, mlp.MlpSpec]:
    """The weights and spec that :func:`tune_learning_rate` stored, for ``predict_probabilities``."""
    row = spark.read.parquet(f"{folder}/network").first()
    return np.array(row["weights"]), replace(DIGIT_NETWORK, layers=tuple(row["layers"]), learning_rate=row["learning_rate"])


def component_choice(df: DataFrame, folder: str, target: float = 0.9) -> DataFrame:
    """How much of the training and of unseen samples the first k principal components describe, for every k.

    (components, explained, kept, chosen): the share of the training samples' variance, the share of the test
    samples' squared distances from the training mean, and true for the smallest k that keeps ``target``. The mean
    and the chosen components are stored in ``folder``. Fewer than two training samples give no rows.
    """
    spark = df.sparkSession
    rows = write_and_reload(complete(df).select("split", unit_doubles("pixels", PIXELS).alias("x")), "digit-vectors")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    schema = "components int, explained double, kept double, chosen boolean"
    fit = fit_pca(train, "x", PIXELS)
    if fit is None:
        return spark.createDataFrame([], schema)
    n = int((fit.explained_ratio > 1e-9).sum())
    mean = train.select(Summarizer.mean(array_to_vector("x")).alias("m")).first()["m"].toArray()
    # the sum over samples of the squared length along each component: a diagonal of the scatter about the mean
    shared = spark.sparkContext.broadcast((mean, fit.components))

    def along(batches):
        mean, components = shared.value
        total = np.zeros(len(components))
        for batch in batches:
            total += (((np.stack(batch["x"].to_numpy()) - mean) @ components.T) ** 2).sum(axis=0)
        yield pd.DataFrame({"along": [total]})

    sums = test.select("x").mapInPandas(along, "along array<double>").select(Summarizer.sum(array_to_vector("along")).alias("s")).first()
    parts = sums["s"].toArray() if sums["s"] is not None and sums["s"].size else np.zeros(PIXELS)
    explained = np.minimum(1, np.cumsum(fit.explained_ratio[:n]))
    kept = np.minimum(1, np.cumsum(parts[:n]) / parts.sum()) if parts.sum() > 0 else None
    best = int(np.argmax(kept >= target)) if kept is not None and (kept >= target).any() else None
    if best is not None:
        spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(fit.components[:best + 1])] + [(-1, mean.tolist())],
                              "component int, loadings array<double>").write.parquet(f"{folder}/components")
    return spark.createDataFrame([(k + 1, float(explained[k]), None if kept is None else float(kept[k]), k == best) for k in range(n)], schema)


def digit_label_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doubtful labels among all training digits."""
    return write_and_reload(label_audit(samples(spark, data_dir)), "label-audit")


def digit_network_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digits network's learning rates compared by cross-validation; the final network is stored beside the scratch tables."""
    return tune_learning_rate(samples(spark, data_dir), scratch_path(spark, "digit-network"))


def digit_component_choice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each number of principal components describes unseen digits."""
    return component_choice(samples(spark, data_dir), scratch_path(spark, "digit-components"))
