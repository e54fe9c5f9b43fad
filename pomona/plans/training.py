"""Classifier jobs over feature vectors: dense networks, softmax heads, scoring.

The feature table is ``embeddings`` (vec_id, embedding, label). The target
class is derived from the vector itself, ``int(x0 > 0) + 2*int(x1 > 0)``, so
that held-out accuracy measures the training path; rows with vec_id % 5 = 0
are held out.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.functions import mlp
from pomona.operators import learning, metrics
from pomona.operators.images import decodable, distinct_images
from pomona.session import scratch_path, ship_package
from pomona.tables import image_rows, load_table

QUADRANTS = 4


def quadrant_class(vec: str = "embedding") -> F.Column:
    """int(x0 > 0) + 2*int(x1 > 0) from the first two elements."""
    v = F.col(vec)
    return ((v[0] > 0).cast("int") + 2 * (v[1] > 0).cast("int")).alias("label")


def feature_rows(spark, data_dir: str) -> DataFrame:
    """(vec_id, features, label, held_out): one row per vec_id with a vector."""
    ship_package(spark)
    e = (load_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull())
         .dropDuplicates(["vec_id"]))
    return e.select("vec_id", F.col("embedding").alias("features"),
                    quadrant_class("embedding"), (F.col("vec_id") % 5 == 0).alias("held_out"))


def _shards(df: DataFrame, rows_per_shard: int = 256) -> int:
    return learning.shard_count(df.count(), rows_per_shard)


def network_spec(dim: int, hidden=(16,), classes: int = QUADRANTS, epochs: int = 50,
                 learning_rate: float = 0.05, batch_size: int = 16, seed: int = 42) -> mlp.MlpSpec:
    """ReLU/dropout(0.2) hidden layers, softmax output, plain momentum SGD."""
    return mlp.MlpSpec(layers=(dim, *hidden, classes), dropout=0.2, learning_rate=learning_rate,
                       momentum=0.9, nesterov=False, decay=0.0, epochs=epochs,
                       batch_size=batch_size, seed=seed)


def head_spec(dim: int, classes: int, epochs: int = 500, learning_rate: float = 1e-4,
              seed: int = 42) -> mlp.MlpSpec:
    """One dense softmax layer, per-sample momentum SGD."""
    return mlp.MlpSpec(layers=(dim, classes), dropout=0.0, learning_rate=learning_rate,
                       momentum=0.9, nesterov=False, decay=0.0, epochs=epochs, batch_size=1,
                       seed=seed)


def train_mlp(rows: DataFrame, spec: mlp.MlpSpec | None = None, n_shards: int | None = None):
    """Fit on the training rows (weights averaged after each epoch) and predict the held-out ones."""
    dim = len(rows.select("features").first()["features"])
    spec = spec or network_spec(dim)
    train = rows.where(~F.col("held_out"))
    weights, _ = learning.train_data_parallel(train, spec, n_shards or _shards(train), key="vec_id")
    scored = learning.predict_probabilities(rows.where(F.col("held_out")), weights, spec)
    return scored.withColumn("prediction", learning.argmax_prediction())


def train_mlp_job(spark, data_dir: str) -> DataFrame:
    """Fit on the training rows (weights averaged after each epoch) and predict the held-out ones.

    Reads the tables stored in ``data_dir``.
    """
    return train_mlp(feature_rows(spark, data_dir)).select("vec_id", "label", "prediction")


HEAD_ROWS_PER_SHARD = 2048


def train_head(rows: DataFrame, classes: int = QUADRANTS, epochs: int = 500,
               learning_rate: float = 1e-4, sync_epochs: int = 25, n_shards: int | None = None):
    """Softmax layer on frozen vectors; shard copies are averaged every ``sync_epochs``.

    At rate 1e-4 a layer converges slowly, and averaging many small shards
    slows it further, so shards hold about 2,048 training rows each.
    """
    dim = len(rows.select("features").first()["features"])
    spec = head_spec(dim, classes, epochs, learning_rate)
    train = rows.where(~F.col("held_out"))
    weights, _ = learning.train_data_parallel(
        train, spec, n_shards or _shards(train, HEAD_ROWS_PER_SHARD), key=_key(rows),
        weights=np.zeros(spec.size), local_epochs=sync_epochs)
    scored = learning.predict_probabilities(rows.where(F.col("held_out")), weights, spec)
    pred = learning.argmax_prediction()
    return (scored.withColumn("prediction", pred)
            .withColumn("probability", F.col("probabilities")[F.col("prediction")]))


def _key(rows: DataFrame) -> str:
    return "vec_id" if "vec_id" in rows.columns else "origin"


def train_head_job(spark, data_dir: str) -> DataFrame:
    """Softmax layer on frozen vectors; shard copies are averaged every ``sync_epochs``.

    Reads the tables stored in ``data_dir``.
    """
    return train_head(feature_rows(spark, data_dir), learning_rate=0.01).select("vec_id", "label", "prediction",
                                                                                  "probability")


def quadrant_logits_model(x: F.Column) -> F.Column:
    """Logits of a fixed model: class b0 + 2*b1 scores (2*b0-1)*x0 + (2*b1-1)*x1."""
    x0, x1 = x[0].cast("double"), x[1].cast("double")
    return F.array(*[(2 * (c % 2) - 1) * x0 + (2 * (c // 2) - 1) * x1 for c in range(QUADRANTS)])


def softmax(logits: F.Column) -> F.Column:
    """Softmax of a numeric array, shifted by its maximum for stability."""
    m = F.array_max(logits)
    e = F.transform(logits, lambda z: F.exp(z - m))
    total = F.aggregate(e, F.lit(0.0), lambda a, b: a + b)
    return F.transform(e, lambda z: z / total)


def predict_job(spark, data_dir: str) -> DataFrame:
    """Scores with the fixed quadrant model, entirely in Spark expressions."""
    e = (load_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull())
         .dropDuplicates(["vec_id"]))
    probs = softmax(quadrant_logits_model(F.col("embedding")))
    return (e.select("vec_id", probs.alias("probabilities"))
            .withColumn("prediction", learning.argmax_prediction()))


PREDICT_SQL = """
WITH e AS (SELECT DISTINCT vec_id, CAST(embedding[1] AS DOUBLE) AS x0, CAST(embedding[2] AS DOUBLE) AS x1
           FROM embeddings WHERE embedding IS NOT NULL),
z AS (SELECT vec_id, [-x0 - x1, x0 - x1, -x0 + x1, x0 + x1] AS z FROM e),
p AS (SELECT vec_id, list_transform(z, lambda v: exp(v - list_max(z))) AS ez FROM z)
SELECT vec_id, list_transform(ez, lambda v: v / list_sum(ez)) AS probabilities,
       CAST(list_position(ez, list_max(ez)) - 1 AS INTEGER) AS prediction
FROM p
"""


# -- staged model --------------------------------------------------------------------

class ArrayToVector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: an array<float|double> column to an MLlib dense vector."""

    inputCol = Param(Params._dummy(), "inputCol", "array column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column", TypeConverters.toString)

    def __init__(self, inputCol: str = "features", outputCol: str = "vector"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        src = F.col(self.getOrDefault("inputCol")).cast("array<double>")
        return df.withColumn(self.getOrDefault("outputCol"), array_to_vector(src))


class _NetworkParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "vector column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "class index column", TypeConverters.toString)
    keyCol = Param(Params._dummy(), "keyCol", "row key, for shards", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output", TypeConverters.toString)
    layers = Param(Params._dummy(), "layers", "layer widths", TypeConverters.toListInt)
    dropout = Param(Params._dummy(), "dropout", "dropout rate", TypeConverters.toFloat)
    learningRate = Param(Params._dummy(), "learningRate", "SGD rate", TypeConverters.toFloat)
    momentum = Param(Params._dummy(), "momentum", "SGD momentum", TypeConverters.toFloat)
    epochs = Param(Params._dummy(), "epochs", "passes", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "minibatch", TypeConverters.toInt)
    numShards = Param(Params._dummy(), "numShards", "data shards (0: by size)", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)

    def spec(self) -> mlp.MlpSpec:
        g = self.getOrDefault
        return mlp.MlpSpec(layers=tuple(g("layers")), dropout=g("dropout"),
                           learning_rate=g("learningRate"), momentum=g("momentum"),
                           nesterov=False, decay=0.0, epochs=g("epochs"),
                           batch_size=g("batchSize"), seed=g("seed"))


class DenseNetworkModel(Model, _NetworkParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted network: adds ``probabilities`` and the arg-max ``prediction``."""

    weights = Param(Params._dummy(), "weights", "flat weights", TypeConverters.toListFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        w = np.asarray(self.getOrDefault("weights"), dtype=np.float64)
        arr = df.withColumn("_x", vector_to_array(self.getOrDefault("featuresCol")))
        scored = learning.predict_probabilities(arr, w, self.spec(), "_x", "probabilities")
        return scored.withColumn(self.getOrDefault("predictionCol"),
                                 learning.argmax_prediction()).drop("_x")


class DenseNetworkClassifier(Estimator, _NetworkParams, DefaultParamsReadable,
                             DefaultParamsWritable):
    """Estimator training a ReLU/dropout network by synchronous data-parallel SGD."""

    def __init__(self, featuresCol="vector", labelCol="label", keyCol="vec_id",
                 predictionCol="prediction", layers=(64, 16, 4), dropout=0.2, learningRate=0.05,
                 momentum=0.9, epochs=50, batchSize=16, numShards=0, seed=42):
        super().__init__()
        self._set(featuresCol=featuresCol, labelCol=labelCol, keyCol=keyCol,
                  predictionCol=predictionCol, layers=list(layers), dropout=dropout,
                  learningRate=learningRate, momentum=momentum, epochs=epochs,
                  batchSize=batchSize, numShards=numShards, seed=seed)

    def _fit(self, df: DataFrame) -> DenseNetworkModel:
        g = self.getOrDefault
        rows = df.select(F.col(g("keyCol")).alias("key"),
                         vector_to_array(g("featuresCol")).alias("features"),
                         F.col(g("labelCol")).alias("label"))
        shards = g("numShards") or _shards(rows)
        weights, _ = learning.train_data_parallel(rows, self.spec(), shards)
        model = DenseNetworkModel()
        for p in _NetworkParams.__dict__.values():
            if isinstance(p, Param):
                model._set(**{p.name: g(p.name)})
        return model._set(weights=[float(x) for x in weights])


def fit_score_evaluate(rows: DataFrame, model_path: str) -> DataFrame:
    """Fit the staged model on training rows, save it, reload it and evaluate held-out rows."""
    dim = len(rows.select("features").first()["features"])
    pipeline = Pipeline(stages=[ArrayToVector("features", "vector"),
                                DenseNetworkClassifier(layers=(dim, 16, QUADRANTS))])
    fitted = pipeline.fit(rows.where(~F.col("held_out")))
    fitted.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(rows.where(F.col("held_out")))
    return metrics.precision_recall(scored.select("label", "prediction"))


def fit_score_evaluate_job(spark, data_dir: str) -> DataFrame:
    """Fit the staged model on training rows, save it, reload it and evaluate held-out rows.

    Reads the tables stored in ``data_dir``.
    """
    return fit_score_evaluate(feature_rows(spark, data_dir), scratch_path(spark, "mlp_pipeline"))


# -- transfer learning on images ---------------------------------------------------

def transfer_learning_head(images: DataFrame, model, label_a: str, label_b: str,
                           epochs: int = 500, learning_rate: float = 1e-4) -> DataFrame:
    """Two-class softmax head on frozen pooled features: Training rows fit, Test rows scored."""
    from pomona.functions.paths import label as label_expr, split_of
    from pomona.operators.inference import run_model
    from pomona.session import write_and_reload

    chosen = (decodable(distinct_images(images))
              .withColumn("label", label_expr("origin"))
              .where(F.col("label").isin(label_a, label_b))
              .withColumn("split", split_of("origin")))
    # Label and split ride along with the features; no join back is needed.
    feats = run_model(chosen, model, "pooled", "features").select("origin", "label", "split",
                                                                 "features")
    feats = write_and_reload(feats, "head_features")
    rows = feats.select("origin", "features", "label", "split",
                        (F.col("label") == label_b).cast("int").alias("label_index"))
    fit_rows = rows.where(F.col("split") == "Training")
    dim = len(fit_rows.select("features").first()["features"])
    spec = head_spec(dim, 2, epochs, learning_rate)
    weights, _ = learning.train_data_parallel(
        fit_rows, spec, _shards(fit_rows, HEAD_ROWS_PER_SHARD), key="origin", label="label_index",
        weights=np.zeros(spec.size), local_epochs=25)
    test = rows.where(F.col("split") == "Test")
    scored = learning.predict_probabilities(test, weights, spec)
    idx = learning.argmax_prediction()
    return scored.select(
        "origin", "label",
        F.when(idx == 0, F.lit(label_a)).otherwise(F.lit(label_b)).alias("prediction"),
        F.array_max("probabilities").alias("probability"))


def transfer_learning_head_job(spark, data_dir: str) -> DataFrame:
    """Two-class softmax head on frozen pooled features: Training rows fit, Test rows scored.

    Reads the tables stored in ``data_dir``.
    """
    from pomona.functions.onnx_graph import channel_mean_model
    from pomona.operators.inference import ImageModel

    ship_package(spark)
    return transfer_learning_head(image_rows(spark, data_dir), ImageModel(channel_mean_model()),
                                  "Apple Crimson", "Banana Red")
