"""Batch inference of a user-supplied ONNX network over image rows.

The model file's bytes are broadcast once; each Python worker builds one
ONNX Runtime session per model and reuses it for every task it runs. Inside a
task the images of an Arrow batch are preprocessed (alpha dropped, grey
repeated, bicubic resize to the model's input size, mean subtraction in
B, G, R order) and fed to the network ``batch_size`` at a time, so the
224x224x3 float tensors never become Spark rows.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions import pixels as px
from pomona.operators.images import IMAGENET_BGR_MEANS
from pomona.session import bound_arrow_batches, ship_package

_SESSIONS: dict = {}
_LOCK = threading.Lock()


@dataclass(frozen=True)
class ImageModel:
    """An ONNX network and the preprocessing it expects.

    ``layout`` is the input layout, ``"NCHW"`` or ``"NHWC"``; channels are fed
    in B, G, R order after subtracting ``means`` and multiplying by ``scale``.
    ``map_layout`` tells how 4-d outputs are laid out, so that feature maps can
    be flattened in height, width, channel order.
    """

    model_bytes: bytes = field(repr=False)
    height: int = 224
    width: int = 224
    layout: str = "NCHW"
    means: tuple = IMAGENET_BGR_MEANS
    scale: float = 1.0
    map_layout: str = "NCHW"
    batch_size: int = 32

    @classmethod
    def from_file(cls, path: str, **kwargs) -> "ImageModel":
        with open(path, "rb") as fh:
            return cls(fh.read(), **kwargs)


def _session(bc, key: str):
    """The worker's ONNX Runtime session for a model, built on first use."""
    sess = _SESSIONS.get(key)
    if sess is None:
        with _LOCK:
            sess = _SESSIONS.get(key)
            if sess is None:
                import onnxruntime as ort

                opts = ort.SessionOptions()
                opts.intra_op_num_threads = 1
                opts.inter_op_num_threads = 1
                sess = ort.InferenceSession(bc.value, opts, providers=["CPUExecutionProvider"])
                _SESSIONS[key] = sess
    return sess


def preprocess(img: np.ndarray, model: ImageModel) -> np.ndarray:
    """(h, w, c) bytes -> float32 (H, W, 3) network input, B, G, R order."""
    rgbless = px.three_channels(img)
    resized = px.resize(rgbless, model.height, model.width).astype(np.float32)
    return (resized - np.asarray(model.means, dtype=np.float32)) * np.float32(model.scale)


def _flatten_output(out: np.ndarray, map_layout: str) -> np.ndarray:
    if out.ndim == 4 and map_layout == "NCHW":
        out = out.transpose(0, 2, 3, 1)
    return out.reshape(out.shape[0], -1)


def inference_udf(spark: SparkSession, model: ImageModel, output: str, counter=None):
    """An iterator Arrow UDF (data, height, width, nChannels) -> array<float>.

    ``counter``, an optional Spark accumulator, is increased by the number of
    images fed to the network (a task retried after a failure counts again).
    """
    bc = spark.sparkContext.broadcast(model.model_bytes)
    digest = hashlib.sha256(model.model_bytes).hexdigest()
    cfg = ImageModel(b"", model.height, model.width, model.layout, tuple(model.means),
                     model.scale, model.map_layout, model.batch_size)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def infer(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]
              ) -> Iterator[pd.Series]:
        sess = _session(bc, digest)
        input_name = sess.get_inputs()[0].name
        for data, height, width, channels in batches:
            result = [None] * len(data)
            pending_idx, pending = [], []

            def flush():
                x = np.stack(pending)
                if cfg.layout == "NCHW":
                    x = x.transpose(0, 3, 1, 2)
                y = sess.run([output], {input_name: np.ascontiguousarray(x)})[0]
                for i, row in zip(pending_idx, _flatten_output(y, cfg.map_layout)):
                    result[i] = row.astype(np.float32)
                if counter is not None:
                    counter.add(len(pending))
                pending_idx.clear()
                pending.clear()

            for i, (d, h, w, c) in enumerate(zip(data, height, width, channels)):
                img = px.as_image(d, h, w, c)
                if img is None:
                    continue
                pending_idx.append(i)
                pending.append(preprocess(img, cfg))
                if len(pending) >= cfg.batch_size:
                    flush()
            if pending:
                flush()
            yield pd.Series(result, dtype=object)

    infer = infer.asNondeterministic()  # evaluated once, never copied into filters
    return infer


def run_model(images: DataFrame, model: ImageModel, output: str,
              column: str = "features", counter=None) -> DataFrame:
    """Add the network output ``output`` for every decodable image as ``column``.

    Undecodable rows get null; drop them first to give no row.
    """
    ship_package(images.sparkSession)
    bound_arrow_batches(images.sparkSession)
    udf = inference_udf(images.sparkSession, model, output, counter)
    return images.withColumn(column, udf("data", "height", "width", "nChannels"))


def embed_images(images: DataFrame, model: ImageModel, output: str = "pooled",
                 counter=None) -> DataFrame:
    """(origin, features): the pooled feature vector of every decodable image."""
    out = run_model(images.where(F.col("height") > 0), model, output, "features", counter)
    return out.select("origin", "features")


def feature_maps(images: DataFrame, model: ImageModel, output: str = "feature_map") -> DataFrame:
    """(origin, feature_map): a 4-d output flattened in height, width, channel order."""
    out = run_model(images.where(F.col("height") > 0), model, output, "feature_map")
    return out.select("origin", "feature_map")


def class_probabilities(images: DataFrame, model: ImageModel,
                        output: str = "probabilities") -> DataFrame:
    """(origin, probabilities, top_class, top_probability) per decodable image.

    ``top_class`` is the first index of the largest probability.
    """
    out = run_model(images.where(F.col("height") > 0), model, output, "probabilities")
    top = F.array_max("probabilities")
    return out.select(
        "origin", "probabilities",
        (F.array_position("probabilities", top) - 1).cast("int").alias("top_class"),
        top.alias("top_probability"),
    )
