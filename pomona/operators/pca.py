"""Principal components of feature-vector columns.

The exact fit uses MLlib's PCA: executors aggregate the d x d covariance
(a tree aggregation whose size depends on the vector length, not on the row
count) and the driver decomposes it. Component signs are arbitrary in any
eigen-solver, so each component is signed to make its largest-magnitude
loading positive. Projections are the plain dot products ``x . pc`` with no
centring, as MLlib computes them.

For vectors too wide for a d x d covariance (more than ``WIDEST_EXACT`` values, as the
feature maps of real networks), :func:`fit_randomized_pca` runs a randomised
subspace iteration whose per-pass aggregate is d x (k + p).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.session import ship_package


WIDEST_EXACT = 8192  # a covariance of 512 MB on the driver


@dataclass
class PcaFit:
    """Fitted components (k x d, rows unit length), their variances and ratios."""

    components: np.ndarray
    variances: np.ndarray
    explained_ratio: np.ndarray
    signs: np.ndarray | None = None
    model: object = None  # the MLlib PCAModel, when fitted exactly

    @property
    def k(self) -> int:
        return int(self.components.shape[0])

    def to_frame(self, spark) -> DataFrame:
        rows = [(i, [float(v) for v in self.components[i]], float(self.variances[i]),
                 float(self.explained_ratio[i])) for i in range(self.k)]
        schema = ("component int, loadings array<double>, variance double, "
                  "explained_ratio double")
        return spark.createDataFrame(rows, schema)


def stored_fit(spark, path: str) -> PcaFit:
    """The components that ``fit.to_frame(spark).write.parquet(path)`` stored; one row each."""
    rows = sorted(spark.read.parquet(path).collect())
    return PcaFit(np.array([r["loadings"] for r in rows]), np.array([r["variance"] for r in rows]),
                  np.array([r["explained_ratio"] for r in rows]))


def sign_rule(components: np.ndarray) -> np.ndarray:
    """+1/-1 per row so that each row's largest-magnitude loading becomes positive."""
    idx = np.argmax(np.abs(components), axis=1)
    lead = components[np.arange(components.shape[0]), idx]
    return np.where(lead < 0, -1.0, 1.0)


def _as_vectors(df: DataFrame, column: str) -> DataFrame:
    return df.select(array_to_vector(F.col(column).cast("array<double>")).alias("_v"))


def fit_pca(df: DataFrame, column: str, k: int = 2) -> PcaFit | None:
    """Fit k principal components of an array column; None for fewer than two rows.

    Pass each sample once (one row per key); the covariance uses divisor n - 1.
    Vectors wider than ``WIDEST_EXACT`` are fitted by :func:`fit_randomized_pca`.
    """
    vectors = _as_vectors(df.where(F.col(column).isNotNull()), column)
    if vectors.isEmpty():
        return None
    stats = vectors.select(Summarizer.metrics("count", "variance").summary(F.col("_v")).alias("s"))
    row = stats.select("s.count", "s.variance").first()
    if row is None or row["count"] is None or row["count"] < 2:
        return None
    if row["variance"].size > WIDEST_EXACT:
        return fit_randomized_pca(df, column, k)
    trace = float(np.sum(row["variance"].toArray()))
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(vectors)
    pc = model.pc.toArray().T  # k x d
    signs = sign_rule(pc)
    ratio = np.asarray(model.explainedVariance.toArray())
    return PcaFit(pc * signs[:, None], ratio * trace, ratio, signs, model)


def project(df: DataFrame, column: str, fit: PcaFit, output: str = "projection") -> DataFrame:
    """Add the k uncentred projections of ``column`` as an array<double> ``output``."""
    if fit.model is not None:
        signs = F.array(*[F.lit(float(s)) for s in fit.signs])
        model = fit.model.setInputCol("_v").setOutputCol("_p")
        with_vec = df.withColumn("_v", array_to_vector(F.col(column).cast("array<double>")))
        out = model.transform(with_vec).withColumn(
            output, F.zip_with(vector_to_array("_p"), signs, lambda x, s: x * s))
        return out.drop("_v", "_p")
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast(fit.components)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def dot(vectors: pd.Series) -> pd.Series:
        comps = bc.value
        out = [None] * len(vectors)
        idx = [i for i, v in enumerate(vectors) if v is not None]
        if idx:
            x = np.stack([np.asarray(vectors.iloc[i], dtype=np.float64) for i in idx])
            # summed row by row: a matrix product's last bits depend on the rows beside it
            for i, row in zip(idx, np.stack([(x * c).sum(axis=1) for c in comps], axis=1)):
                out[i] = row
        return pd.Series(out, dtype=object)

    return df.withColumn(output, dot(F.col(column)))


def _partial_products(bc_q, bc_mean, dim: int, chunk: int):
    """mapInPandas body: per partition, (X - mean)^T ((X - mean) Q), in row chunks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        q = bc_q.value
        mean = bc_mean.value
        acc = np.zeros((dim, q.shape[1]))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["v"].to_numpy()).astype(np.float64) - mean
            acc += x.T @ (x @ q)
        flat = acc.reshape(-1)
        for start in range(0, flat.size, chunk):
            yield pd.DataFrame({"chunk": [start // chunk],
                                "values": [flat[start:start + chunk]]})

    return run


def fit_randomized_pca(df: DataFrame, column: str, k: int = 50, oversample: int = 10,
                       iterations: int = 6, seed: int = 7, chunk: int = 1 << 16) -> PcaFit | None:
    """Leading k components of very wide vectors by randomised subspace iteration.

    Each pass aggregates ``C Q`` (C the sample covariance, Q a d x (k+p) basis)
    in fixed-size chunks, so no d x d matrix is ever formed. A task reads many input
    partitions and adds up their products before it sends one block, so at most one
    per core is shuffled however large the table, each chunk to a task of its own;
    the driver only orthonormalises the summed d x (k+p) block. A final Rayleigh-Ritz
    step on the subspace gives the components and their variances.
    """
    spark = df.sparkSession
    ship_package(spark)
    vectors = df.where(F.col(column).isNotNull()).select(
        F.col(column).cast("array<double>").alias("v"))
    stats = _as_vectors(vectors, "v").select(
        Summarizer.metrics("count", "mean", "variance").summary(F.col("_v")).alias("s")
    ).select("s.count", "s.mean", "s.variance").first()
    if stats is None or stats["count"] is None or stats["count"] < 2:
        return None
    n = int(stats["count"])
    mean = stats["mean"].toArray()
    trace = float(np.sum(stats["variance"].toArray()))
    dim = mean.size
    width = min(k + oversample, dim)
    rng = np.random.default_rng(seed)
    q, _ = np.linalg.qr(rng.standard_normal((dim, width)))
    bc_mean = spark.sparkContext.broadcast(mean)
    schema = "chunk long, values array<double>"

    def covariance_times(basis: np.ndarray) -> np.ndarray:
        bc_q = spark.sparkContext.broadcast(basis)
        parts = vectors.coalesce(spark.sparkContext.defaultParallelism).mapInPandas(_partial_products(bc_q, bc_mean, dim, chunk), schema)
        summed = (parts.select("chunk", array_to_vector("values").alias("v"))
                  .groupBy("chunk").agg(Summarizer.sum(F.col("v")).alias("v"))
                  .orderBy("chunk").collect())
        flat = np.concatenate([r["v"].toArray() for r in summed])
        bc_q.unpersist()
        return flat.reshape(dim, basis.shape[1]) / (n - 1)

    for _ in range(iterations):
        q, _ = np.linalg.qr(covariance_times(q))
    cq = covariance_times(q)
    small = q.T @ cq
    evals, evecs = np.linalg.eigh((small + small.T) / 2)
    order = np.argsort(evals)[::-1][:k]
    comps = (q @ evecs[:, order]).T
    comps /= np.linalg.norm(comps, axis=1, keepdims=True)
    signs = sign_rule(comps)
    variances = evals[order]
    return PcaFit(comps * signs[:, None], variances, variances / trace, signs, None)
