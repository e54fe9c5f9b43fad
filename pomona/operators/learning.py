"""Data-parallel training of small dense networks, and scoring with them.

Training is synchronous model averaging: each epoch the driver broadcasts the
current weights (and momentum state); every data shard trains a copy for one
pass over its rows; the copies are averaged weighted by shard size. A task
trains many shards, one after the other, and adds their copies up, so one
weighted sum per task leaves it and only one shard's rows are in its memory.
The sums are added in a fixed order, sixteen at a time, until at most sixteen
reach the driver, however many shards there are.
Shards are assigned by a hash of the row key and rows are sorted by key
inside each shard, so the same data, seed and shard count give the same
model regardless of input order.

The rows held out for validation are scored with the incoming weights of each
epoch inside the same job, so validation costs no extra pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions import mlp
from pomona.session import bound_arrow_batches, ship_package

_CHUNK = 1 << 15
BATCH_ROWS = 1024  # rows of features that a worker holds at once when it scores or reads them


def key_fraction(key, seed: int) -> F.Column:
    """A number in [0, 1) that depends only on the key and the seed."""
    h = F.xxhash64(F.lit(seed), F.col(key) if isinstance(key, str) else key)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def validation_flag(key: str, fraction: float = 0.1, seed: int = 42) -> F.Column:
    """True for about ``fraction`` of the keys, the same for every run and partitioning."""
    return key_fraction(key, seed) < F.lit(fraction)


def _by_shard(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """The rows of each shard, from batches in order of shard; holds one shard at a time."""
    current, parts = None, []
    for batch in batches:
        for shard, part in batch.groupby("shard"):
            if parts and shard != current:
                yield current, pd.concat(parts, ignore_index=True)
                parts = []
            current = shard
            parts.append(part)
    if parts:
        yield current, pd.concat(parts, ignore_index=True)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _epoch_fn(bc_state, spec: mlp.MlpSpec, epoch: int, chunk: int, local_epochs: int = 1):
    """mapInPandas body: train every shard of the partition, emit their weighted sum once."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, velocity = bc_state.value
        total = None
        for shard, part in _by_shard(batches):
            val = part[part["is_validation"]]
            trn = part[~part["is_validation"]]
            vx = _matrix(val["features"]) if len(val) else np.zeros((0, spec.layers[0]))
            v_loss, v_correct = mlp.loss_and_accuracy(weights, spec, vx, val["label"].to_numpy())
            n = len(trn)
            w, v = weights, velocity
            if n:
                x = _matrix(trn["features"])
                y = trn["label"].to_numpy().astype(np.int64)
                rng = np.random.default_rng([spec.seed, epoch, int(shard)])
                steps_per_epoch = -(-n // spec.batch_size)
                for local in range(local_epochs):
                    w, v, _ = mlp.train_epoch(w, v, spec, x, y, rng,
                                              (epoch * local_epochs + local) * steps_per_epoch)
            flat = np.concatenate([w * n, v * n, [n, v_loss, v_correct, len(val)]])
            total = flat if total is None else total + flat
        if total is None:
            return
        ids = np.arange(0, total.size, chunk)
        yield pd.DataFrame({"part": TaskContext.get().partitionId(), "chunk": ids // chunk, "values": [total[i:i + chunk].tobytes() for i in ids]})

    return run


_SUMS = "part long, chunk long, values binary"  # doubles, as NumPy stores them

# Sums are added this many at a time, in order of their task, so equal runs give
# equal weights and the driver never receives more than this many copies.
SUM_FAN_IN = 16


def _add_in_order(pdf: pd.DataFrame) -> pd.DataFrame:
    total = None
    for values in pdf.sort_values("part")["values"]:
        total = np.frombuffer(values) if total is None else total + np.frombuffer(values)
    return pd.DataFrame({"part": [pdf["part"].iloc[0] // SUM_FAN_IN], "chunk": [pdf["chunk"].iloc[0]],
                         "values": [total.tobytes()]})


def _sum_chunks(parts: DataFrame, n_parts: int, most: int = SUM_FAN_IN) -> np.ndarray:
    """Sum the copies of all tasks; at most ``most`` of them reach the driver."""
    while n_parts > most:
        parts = (parts.groupBy("chunk", F.floor(F.col("part") / SUM_FAN_IN).alias("_group"))
                 .applyInPandas(_add_in_order, _SUMS))
        n_parts = -(-n_parts // SUM_FAN_IN)
    out: dict[int, np.ndarray] = {}
    for r in sorted(parts.collect(), key=lambda r: (r["chunk"], r["part"])):
        v = np.frombuffer(r["values"])
        out[r["chunk"]] = out[r["chunk"]] + v if r["chunk"] in out else v
    return np.concatenate([out[c] for c in sorted(out)])


def shard_count(rows: int, rows_per_shard: int) -> int:
    """About ``rows_per_shard`` rows per shard, at least one shard, whatever the cluster.

    Each shard trains a copy of the weights, so beyond ``rows_per_shard`` squared rows
    shards and their number grow alike.
    """
    return int(max(1, rows // max(rows_per_shard, math.isqrt(rows))))


def task_count(n_shards: int) -> int:
    """Tasks that train ``n_shards`` shards, whatever the cluster.

    Every pass shuffles one copy of the weights per task, which soon outweighs the rows
    if each shard has a task of its own.
    """
    return min(n_shards, max(24, n_shards // 16))


def _in_shards(data: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Deal the rows to shards by key and the shards evenly to tasks, in order of shard and key; kept for all passes."""
    tasks = task_count(n_shards)
    bound_arrow_batches(data.sparkSession, BATCH_ROWS)
    return (data.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(n_shards)).cast("int"))
            .repartitionById(tasks, F.col("shard") % tasks)
            .sortWithinPartitions("shard", F.col("key").asc_nulls_last())
            .persist(StorageLevel.MEMORY_AND_DISK))


def train_data_parallel(rows: DataFrame, spec: mlp.MlpSpec, n_shards: int,
                        key: str = "key", features: str = "features", label: str = "label",
                        is_validation: str | None = None, weights: np.ndarray | None = None,
                        local_epochs: int = 1):
    """Train the network of ``spec`` on (key, features, label) rows.

    ``spec.epochs`` passes are made in total; the shard copies are averaged
    after every ``local_epochs`` passes (1: after each epoch).

    Returns (weights, history): the flat weight vector and, per averaging
    round, the validation (loss, accuracy) of the weights entering the round.
    """
    spark = rows.sparkSession
    ship_package(spark)
    sc = spark.sparkContext
    val_col = F.col(is_validation) if is_validation else F.lit(False)
    data = _in_shards(rows.select(F.col(key).alias("key"), F.col(features).alias("features"),
                                  F.col(label).cast("int").alias("label"), val_col.alias("is_validation")),
                      n_shards, spec.seed)
    w = mlp.init_weights(spec) if weights is None else weights
    v = np.zeros_like(w)
    size = w.size
    history = []
    try:
        for epoch in range(-(-spec.epochs // local_epochs)):
            bc = sc.broadcast((w, v))
            fn = _epoch_fn(bc, spec, epoch, _CHUNK, local_epochs)
            total = _sum_chunks(data.mapInPandas(fn, _SUMS), task_count(n_shards))
            bc.unpersist()
            n, v_loss, v_correct, v_n = total[2 * size:2 * size + 4]
            if n > 0:
                w = total[:size] / n
                v = total[size:2 * size] / n
            history.append((v_loss / v_n if v_n else None, v_correct / v_n if v_n else None))
    finally:
        data.unpersist()
    return w, history


def fold_of(key: str, folds: int, seed: int = 42) -> F.Column:
    """A fold from 0 for each key, the same for every run and partitioning."""
    return F.floor(key_fraction(key, seed + 1) * folds).cast("int")


def cross_validate(rows: DataFrame, specs: list[mlp.MlpSpec], n_shards: int, folds: int = 3, key: str = "key",
                   features: str = "features", label: str = "label") -> list[tuple[int, int]]:
    """Samples predicted and predicted rightly for every spec, each fold by a network trained on the others.

    All networks train side by side: a pass is one job in which every shard trains a copy
    of each. The specs share their layers and number of epochs.
    """
    spark = rows.sparkSession
    ship_package(spark)
    if rows.isEmpty():
        return [(0, 0)] * len(specs)
    size, models = specs[0].size, [(spec, fold) for spec in specs for fold in range(folds)]
    data = _in_shards(rows.select(F.col(key).alias("key"), F.col(features).alias("features"),
                                  F.col(label).cast("int").alias("label"), fold_of(key, folds).alias("fold")),
                      n_shards, specs[0].seed)

    def train(state, epoch: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for shard, part in _by_shard(batches):
                found = []
                x, y, fold = _matrix(part["features"]), part["label"].to_numpy(np.int64), part["fold"].to_numpy()
                for (spec, left_out), (w, v) in zip(models, state.value):
                    use = fold != left_out
                    n = int(use.sum())
                    if n:
                        rng = np.random.default_rng([spec.seed, epoch, int(shard)])
                        w, v, _ = mlp.train_epoch(w, v, spec, x[use], y[use], rng, epoch * -(-n // spec.batch_size))
                    found += [w * n, v * n, [n]]
                found = np.concatenate(found)
                total = found if total is None else total + found
            if total is None:
                return
            ids = np.arange(0, total.size, _CHUNK)
            yield pd.DataFrame({"part": TaskContext.get().partitionId(), "chunk": ids // _CHUNK,
                                "values": [total[i:i + _CHUNK].tobytes() for i in ids]})
        return run

    def count(state):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i, ((spec, fold), (w, _)) in enumerate(zip(models, state.value)):
                    part = batch[batch["fold"] == fold]
                    if len(part):
                        right = mlp.loss_and_accuracy(w, spec, _matrix(part["features"]), part["label"].to_numpy())[1]
                        yield pd.DataFrame({"spec": [i // folds], "samples": [len(part)], "right": [right]})
        return run

    state = [(mlp.init_weights(spec), np.zeros(size)) for spec, _ in models]
    try:
        for epoch in range(specs[0].epochs):
            shared = spark.sparkContext.broadcast(state)
            total = _sum_chunks(data.mapInPandas(train(shared, epoch), _SUMS), task_count(n_shards), max(2, SUM_FAN_IN // len(models)))
            shared.unpersist()
            state = [(t[:size] / t[-1], t[size:-1] / t[-1]) if t[-1] else old
                     for t, old in zip(total.reshape(len(models), 2 * size + 1), state)]
        shared = spark.sparkContext.broadcast(state)
        counts = data.mapInPandas(count(shared), "spec int, samples bigint, right bigint").groupBy("spec").agg(
            F.sum("samples").alias("samples"), F.sum("right").alias("right")).collect()
    finally:
        data.unpersist()
    found = {r["spec"]: (r["samples"], r["right"]) for r in counts}
    return [found.get(i, (0, 0)) for i in range(len(specs))]


def predict_probabilities(df: DataFrame, weights: np.ndarray, spec: mlp.MlpSpec,
                          features: str = "features", output: str = "probabilities") -> DataFrame:
    """Add the network's class probabilities (array<double>) for each row's features."""
    ship_package(df.sparkSession)
    bound_arrow_batches(df.sparkSession, BATCH_ROWS)
    bc = df.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def score(vectors: pd.Series) -> pd.Series:
        out = [None] * len(vectors)
        idx = [i for i, v in enumerate(vectors) if v is not None]
        if idx:
            x = np.stack([np.asarray(vectors.iloc[i], dtype=np.float64) for i in idx])
            for i, p in zip(idx, mlp.predict_proba(bc.value, spec, x)):
                out[i] = p
        return pd.Series(out, dtype=object)

    return df.withColumn(output, score(F.col(features)))


def argmax_prediction(column: str = "probabilities") -> F.Column:
    """0-based index of the largest probability; ties go to the smaller index."""
    arr = F.col(column)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")
