"""Document quality by a factorisation machine.

A document is a sparse vector of hashed words, structure statistics of its
text, and metadata columns. The model adds a low-rank interaction of every
pair of features, computed in linear time: half of the squared sums less the
sums of squares, per factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.labelled import fold, labelled_sample
from pomona.llm.words import byte_class_counts, segment_sums, split_words, text_slices
from pomona.session import bound_text_batches, ship_package

BUCKETS_BITS = 12
FACTORS = 8
MAX_TRAINING_ROWS = 12_000

_UPPER, _LOWER, _DIGIT, _BLANK, _NEWLINE, _STOP, _LOUD, _SYMBOL, _OTHER = range(9)


def _byte_class(b: int) -> int:
    c = chr(b)
    if b >= 128:
        return _OTHER
    for kind, chars in ((_NEWLINE, "\n"), (_BLANK, " \t\r\v\f"), (_STOP, ".,;:'\"-()"), (_LOUD, "!?")):
        if c in chars:
            return kind
    return _UPPER if c.isupper() else _LOWER if c.islower() else _DIGIT if c.isdigit() else _SYMBOL


_CLASSES = bytes(_byte_class(b) for b in range(256))


def document_features(texts: pa.Array, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sparse hashed words (offsets, buckets, values) and dense statistics of each text."""
    words = split_words(texts)
    n = len(words.offsets) - 1
    text = np.repeat(np.arange(n), words.counts)
    key, count = np.unique((text << BUCKETS_BITS) | (words.hashes >> np.uint64(64 - BUCKETS_BITS)).astype(np.int64),
                           return_counts=True)
    offsets = np.searchsorted(key, np.arange(n + 1) << BUCKETS_BITS)
    value = np.log1p(count.astype(np.float32))
    norm = np.sqrt(segment_sums(value * value, offsets)) + np.float32(1e-6)
    value /= np.repeat(norm, np.diff(offsets))

    counts = byte_class_counts(texts, _CLASSES, 9).astype(np.float64)
    size = counts.sum(axis=1)
    shares = counts / np.maximum(size, 1)[:, None]
    total = np.maximum(words.counts, 1)
    again = np.zeros(len(words.hashes), np.int64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    dense = np.column_stack([
        shares, np.log1p(size), np.log1p(words.counts), (words.ends - words.starts).sum() and
        segment_sums(words.ends - words.starts, words.offsets) / total,
        segment_sums(again, words.offsets) / total, np.diff(offsets) / total,
        np.log1p(counts[:, _NEWLINE]), counts[:, _UPPER] / np.maximum(counts[:, _UPPER] + counts[:, _LOWER], 1),
        np.log1p(np.maximum(metadata, 0))])
    return offsets, (key & ((1 << BUCKETS_BITS) - 1)), value, dense


@dataclass
class FactorisationMachine:
    """Weights over hashed words followed by dense features, which are standardised first."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def scaled(self, dense: np.ndarray) -> np.ndarray:
        return np.clip((dense - self.mean) / self.spread, -4, 4).astype(np.float32) / np.float32(np.sqrt(dense.shape[1]))

    def sums(self, offsets, buckets, values, dense):
        """Linear terms, per-factor sums and per-factor sums of squares."""
        d = 1 << BUCKETS_BITS
        v = self.factors[buckets] * values[:, None]
        linear = segment_sums(self.weights[buckets] * values, offsets) + dense @ self.weights[d:]
        total = segment_sums(v, offsets) + dense @ self.factors[d:]
        return linear, total, segment_sums(v * v, offsets) + (dense * dense) @ (self.factors[d:] ** 2)

    def probability(self, offsets, buckets, values, dense) -> np.ndarray:
        linear, total, squares = self.sums(offsets, buckets, values, dense)
        margin = self.bias + linear + 0.5 * (total * total - squares).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(margin.astype(np.float64), -30, 30)))


def fit(offsets: np.ndarray, buckets: np.ndarray, values: np.ndarray, dense: np.ndarray, labels: np.ndarray,
        epochs: int = 15, batch: int = 256, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by Adam on mini-batches of the log loss, in a fixed order of rows."""
    rng = np.random.default_rng(7)
    size = (1 << BUCKETS_BITS) + dense.shape[1]
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(size, np.float32),
                                 rng.normal(0, 0.05, (size, FACTORS)).astype(np.float32),
                                 dense.mean(axis=0) if len(dense) else np.zeros(dense.shape[1]),
                                 (dense.std(axis=0) if len(dense) else np.zeros(dense.shape[1])) + 1e-3)
    dense = model.scaled(dense)
    state = [np.zeros((2, size), np.float32), np.zeros((2, size, FACTORS), np.float32)]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            lengths = offsets[rows + 1] - offsets[rows]
            part = np.concatenate([[0], np.cumsum(lengths)])
            take = np.repeat(offsets[rows] - part[:-1], lengths) + np.arange(part[-1])
            b, x, d = buckets[take], values[take], dense[rows]
            error = (model.probability(part, b, x, d) - labels[rows]).astype(np.float32) / len(rows)
            _, total, _ = model.sums(part, b, x, d)
            each = np.repeat(np.arange(len(rows)), lengths)
            g = np.concatenate([np.bincount(b, error[each] * x, 1 << BUCKETS_BITS), error @ d]).astype(np.float32)
            ex = error[each] * x
            pair = ex[:, None] * (total[each] - model.factors[b] * x[:, None])
            gv = np.empty_like(model.factors)
            for f in range(FACTORS):
                gv[:1 << BUCKETS_BITS, f] = np.bincount(b, pair[:, f], 1 << BUCKETS_BITS)
            own = model.factors[1 << BUCKETS_BITS:]
            gv[1 << BUCKETS_BITS:] = d.T @ (error[:, None] * total) - own * (error @ (d * d))[:, None]
            step += 1
            model.bias -= rate * float(error.sum())
            for param, grad, (m, v) in ((model.weights, g, state[0]), (model.factors, gv, state[1])):
                grad += decay * param
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                param -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def _metadata(part: pa.RecordBatch) -> np.ndarray:
    columns = [pc.fill_null(part.column(i).cast(pa.float64()), 0).to_numpy(zero_copy_only=False)
               for i, name in enumerate(part.schema.names) if name.startswith("meta_")]
    return np.nan_to_num(np.column_stack(columns)) if columns else np.zeros((part.num_rows, 0))


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        offsets, buckets, values, dense = document_features(part.column("text"), _metadata(part))
        pieces = [(buckets[a:b].astype(np.uint16).tobytes(), values[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [part.column("label"), pa.array([p[0] for p in pieces], pa.binary()), pa.array([p[1] for p in pieces], pa.binary()),
             pa.array([d.tobytes() for d in dense], pa.binary())], names=["label", "buckets", "values", "dense"])


def _with_metadata(docs: DataFrame, metadata: list[str], *more: str) -> DataFrame:
    return docs.select("doc_id", "text", *more, *(F.col(c).cast("double").alias(f"meta_{i}") for i, c in enumerate(metadata)))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                metadata: list[str], max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold."""
    ship_package(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    chosen = labelled_sample(docs, labels, label, folds, held_out, max_rows)
    if metadata:
        extra = docs.select("doc_id", *(F.col(c).cast("double").alias(f"meta_{i}") for i, c in enumerate(metadata)))
        chosen = chosen.join(extra.dropDuplicates(["doc_id"]), "doc_id")
    rows = chosen.mapInArrow(_featurise, "label double, buckets binary, values binary, dense binary").toArrow()
    buckets = [np.frombuffer(b.as_py(), np.uint16) for b in rows["buckets"]]
    dense = np.frombuffer(b"".join(rows["dense"].to_pylist()), np.float64)
    width = document_features(pa.array([""]), np.zeros((1, len(metadata))))[3].shape[1]
    return fit(np.concatenate([[0], np.cumsum([len(b) for b in buckets], dtype=np.int64)]),
               np.concatenate([np.zeros(0, np.int64), *buckets]).astype(np.int64),
               np.frombuffer(b"".join(rows["values"].to_pylist()), np.float32), dense.reshape(-1, width),
               rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: list[str]) -> DataFrame:
    """Score every document; returns ``doc_id``, ``score`` (0 to 1, higher is better).

    ``docs`` needs ``doc_id``, ``text`` and the metadata columns. Null texts
    count as empty, null metadata as zero; repeated rows are scored each.
    """
    ship_package(docs.sparkSession)
    bound_text_batches(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            offsets, buckets, values, dense = document_features(part.column("text"), _metadata(part))
            p = model.probability(offsets, buckets, values, model.scaled(dense))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_metadata(docs, metadata).mapInArrow(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels.quality``.

    A third of the documents, by crc32 of the id, is held out from training.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(docs, labels, "quality", folds=3, held_out=1, metadata=["n_chars"])
    return (score_quality(docs, model, ["n_chars"])
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
