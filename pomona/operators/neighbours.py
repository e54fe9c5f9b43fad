"""Nearest-neighbour search and k-means over feature-vector columns.

Both searches partition the vectors into cells around P pivots (the rows with
the smallest seeded hash of their key, so the choice does not depend on
partitioning). Each vector is assigned to its nearest pivot; each cell's
radius R (largest member-to-pivot distance) and size are aggregated.

* Exact k-NN: for a query q the triangle inequality bounds every member x of
  cell c by ``d(q, p_c) - R_c <= d(q, x) <= d(q, p_c) + R_c``. Taking cells in
  order of the upper bound until they hold k other vectors gives an upper
  bound on q's k-th distance; only cells whose lower bound does not exceed it
  are searched. The result is exact; the pruning pays off on clustered data.
* Approximate k-NN: each query searches only its ``n_probe`` nearest cells.

Distances are computed with NumPy per block of (group of cells, part of its
members, part of its queries), each bounded in size; the best k per query over all its blocks
are kept with ``row_number() <= k``, which Spark limits per task before the
shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.session import ship_package, write_and_reload

_PAIRS = 1 << 20  # pairs of vectors compared at once inside a block
_DIFFERENCES = 1 << 21  # coordinate differences held at once when vectors are compared one by one
_PROBED_AT_ONCE = 1024  # vectors whose cells are chosen at once
_BLOCK_VALUES = 1 << 22  # coordinates in a block of vectors, some 100 MB in a worker
_NOBODY = np.iinfo(np.int64).max


def _pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot, a few vectors at a time, whatever the number of pivots."""
    step = max(1, _DIFFERENCES // max(1, pivots.size))
    out = np.empty((len(x), len(pivots)))
    for i in range(0, len(x), step):
        out[i:i + step] = np.sqrt(((x[i:i + step, None, :] - pivots[None, :, :]) ** 2).sum(-1))
    return out


def _pivots(df: DataFrame, key: str, vec: str, n_pivots: int, seed: int) -> np.ndarray:
    rows = (df.select(F.xxhash64(F.lit(seed), F.col(key)).alias("_h"), key, vec)
            .orderBy("_h", key).limit(n_pivots).collect())
    return np.array([np.asarray(r[vec], dtype=np.float64) for r in rows])


def _cell_udf(bc):
    out = T.StructType([T.StructField("cell", T.IntegerType()),
                        T.StructField("radius", T.DoubleType())])

    @F.pandas_udf(out)
    def assign(vectors: pd.Series) -> pd.DataFrame:
        piv = bc.value
        x = np.stack(vectors.to_numpy()).astype(np.float64)
        d = _pivot_distances(x, piv)
        cell = np.argmin(d, axis=1)
        return pd.DataFrame({"cell": cell.astype(np.int32), "radius": d[np.arange(len(x)), cell]})

    return assign


def cells(df: DataFrame, key: str = "vec_id", vec: str = "embedding", n_pivots: int | None = None,
          seed: int = 17):
    """Assign vectors to pivot cells. Returns (members, pivots, cell stats as arrays)."""
    ship_package(df.sparkSession)
    n = df.count()
    if n_pivots is None:
        n_pivots = int(min(1024, max(1, round(np.sqrt(n) / 2))))
    pivots = _pivots(df, key, vec, n_pivots, seed)
    bc = df.sparkSession.sparkContext.broadcast(pivots)
    members = (df.select(F.col(key).alias("id"), F.col(vec).alias("v"))
               .withColumn("_c", _cell_udf(bc)("v"))
               .select("id", "v", "_c.cell", "_c.radius"))
    stats = members.groupBy("cell").agg(F.count("*").alias("n"), F.max("radius").alias("r")).collect()
    size = np.zeros(len(pivots), dtype=np.int64)
    radius = np.zeros(len(pivots))
    for r in stats:
        size[r["cell"]] = r["n"]
        radius[r["cell"]] = r["r"]
    return members, pivots, size, radius


def _groups(pivots: np.ndarray, size: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack neighbouring cells into groups of at most ``rows`` members: each cell's group and place in it.

    A cell that is larger by itself has a group of its own.
    """
    group, place = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
    current, cells_in, held = -1, 0, rows
    for c in np.argsort(_pivot_distances(pivots[:1], pivots)[0], kind="stable"):
        if current < 0 or held + size[c] > rows:
            current, cells_in, held = current + 1, 0, 0
        group[c], place[c] = current, cells_in
        cells_in, held = cells_in + 1, held + size[c]
    return group, place


def _probe_udf(bc, k: int, n_probe: int | None):
    """The cells that each vector must search, one bit each, at the places named by the broadcast."""

    @F.pandas_udf(T.BinaryType())
    def probe(vectors: pd.Series, own: pd.Series) -> pd.Series:
        piv, size, radius, bit, n_bytes = bc.value
        x, own = np.stack(vectors.to_numpy()).astype(np.float64), own.to_numpy()
        out = []
        for at in range(0, len(x), _PROBED_AT_ONCE):
            d = _pivot_distances(x[at:at + _PROBED_AT_ONCE], piv)
            rows = np.arange(len(d))
            if n_probe is not None:
                search = np.zeros(d.shape, bool)
                np.put_along_axis(search, np.argsort(d, axis=1, kind="stable")[:, :n_probe], True, axis=1)
            else:
                counts = np.tile(size, (len(d), 1))
                counts[rows, own[at:at + len(d)]] -= 1  # the query itself is not its own neighbour
                upper = d + radius
                order = np.argsort(upper, axis=1, kind="stable")
                hit = (np.cumsum(np.take_along_axis(counts, order, axis=1), axis=1) < k).sum(axis=1)
                bound = upper[rows, order[rows, np.minimum(hit, len(size) - 1)]]
                bound += 1e-9 * (1.0 + bound)
                search = (np.maximum(d - radius, 0.0) <= bound[:, None]) & (counts > 0)
            bits = np.zeros((len(d), 8 * n_bytes), bool)
            bits[:, bit] = search
            out += [b.tobytes() for b in np.packbits(bits, axis=1)]
        return pd.Series(out, dtype=object)

    return probe


def _keep_nearest(distance: np.ndarray, neighbour: np.ndarray, row: np.ndarray, d: np.ndarray, ids: np.ndarray) -> None:
    """Add candidates to the k nearest known of each row, in place; equal distances go to the smaller id."""
    k = distance.shape[1]
    touched, at = np.unique(row, return_inverse=True)
    of = np.concatenate([np.repeat(np.arange(len(touched)), k), at])
    d, ids = np.concatenate([distance[touched].ravel(), d]), np.concatenate([neighbour[touched].ravel(), ids])
    order = np.lexsort((ids, d, of))
    best = order[np.searchsorted(of[order], np.arange(len(touched)))[:, None] + np.arange(k)]
    distance[touched], neighbour[touched] = d[best], ids[best]


def _block_top_k(k: int):
    schema = "q long, neighbor_id long, distance double"

    def top(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if len(queries) == 0 or len(members) == 0:
            return pd.DataFrame({"q": [], "neighbor_id": [], "distance": []})
        qid, qx = queries["q"].to_numpy(), np.stack(queries["qv"].to_numpy()).astype(np.float64)
        search = np.unpackbits(np.frombuffer(b"".join(queries["search"]), np.uint8).reshape(len(qid), -1), axis=1)
        members = members.sort_values("place", kind="stable")
        mid, mx = members["id"].to_numpy(), np.stack(members["v"].to_numpy()).astype(np.float64)
        places, starts = np.unique(members["place"].to_numpy(), return_index=True)
        # Compare by the expanded form (one matrix product) around a common centre, then
        # compute exactly every distance that rounding could put among the k smallest.
        centre = mx.mean(axis=0)
        qc, mc = qx - centre, mx - centre
        q_size, m_size = (qc * qc).sum(1), (mc * mc).sum(1)
        rounding = 4 * np.finfo(float).eps * (qx.shape[1] + 8)
        distance, neighbour = np.full((len(qid), k), np.inf), np.full((len(qid), k), _NOBODY)
        for place, a, b in zip(places, starts, np.append(starts[1:], len(mid))):
            asking = np.flatnonzero(search[:, place])
            step = max(1, _PAIRS // (b - a))
            for at in range(0, len(asking), step):
                row = asking[at:at + step]
                approx = q_size[row, None] + m_size[a:b] - 2.0 * qc[row] @ mc[a:b].T
                error = (q_size[row] + m_size[a:b].max()) * rounding
                bound = distance[row, -1] ** 2 * (1 + rounding)
                new = np.flatnonzero(np.isinf(bound))
                if len(new) and b - a > k:
                    others = np.where(qid[row[new], None] == mid[a:b], np.inf, approx[new])
                    bound[new] = np.partition(others, k - 1, axis=1)[:, k - 1] + error[new]
                i, j = np.nonzero(approx <= (bound + error)[:, None])
                i, j = row[i], a + j
                other = qid[i] != mid[j]
                i, j = i[other], j[other]
                few = max(1, _DIFFERENCES // qx.shape[1])
                for c in range(0, len(i), few):
                    r, m = i[c:c + few], j[c:c + few]
                    _keep_nearest(distance, neighbour, r, np.sqrt(((mx[m] - qx[r]) ** 2).sum(1)), mid[m])
        row, rank = np.nonzero(neighbour != _NOBODY)
        return pd.DataFrame({"q": qid[row], "neighbor_id": neighbour[row, rank], "distance": distance[row, rank]})

    return top, schema


def nearest_neighbours(df: DataFrame, k: int = 5, key: str = "vec_id", vec: str = "embedding",
                       n_probe: int | None = None, n_pivots: int | None = None,
                       block: int | None = None) -> DataFrame:
    """(vec_id, rank, neighbor_id, distance): the k nearest other vectors of each vector.

    Exact when ``n_probe`` is None; otherwise only the n_probe nearest cells
    of each query are searched. Ties in distance go to the smaller id.

    Neighbouring cells are packed into groups, and work is cut into blocks of at
    most ``block`` members by about ``block`` queries, so a cell holding a large
    share of the data is spread over many tasks; each block yields its best k per query.
    A vector is sent once for each block it meets, however many cells it searches
    there. By default blocks are an eighth of the vectors, as far as memory allows.
    """
    spark = df.sparkSession
    members, pivots, size, radius = cells(df, key, vec, n_pivots)
    if not len(pivots):
        return spark.createDataFrame([], f"`{key}` {df.schema[key].dataType.simpleString()}, rank int, neighbor_id long, distance double")
    block = block or max(1, min(_BLOCK_VALUES // max(1, pivots.shape[1]), max(1024, -(-int(size.sum()) // 8))))
    group, place = _groups(pivots, size, block)
    n_bytes = np.bincount(group) // 8 + 1
    first_byte = np.cumsum(n_bytes) - n_bytes
    bc = spark.sparkContext.broadcast((pivots, size, radius, 8 * first_byte[group] + place, int(n_bytes.sum())))
    stored = write_and_reload(members.select("id", "v", "cell", _probe_udf(bc, k, n_probe)("v", "cell").alias("cells")), "knn_vectors")
    parts = np.maximum(1, -(-np.bincount(group, size).astype(np.int64) // block))
    groups = spark.createDataFrame(list(zip(range(len(parts)), first_byte.tolist(), n_bytes.tolist(), parts.tolist())),
                                   "group int, first_byte int, n_bytes int, m_parts int")
    asked = (stored.select("id", "v", "cells").crossJoin(F.broadcast(groups))
             .withColumn("search", F.expr("substring(cells, first_byte + 1, n_bytes)"))
             .where(F.expr("search > CAST(repeat('\\0', n_bytes) AS BINARY)")))
    asking = {r["group"]: r["count"] for r in asked.groupBy("group").count().collect()}
    q_parts = [max(1, -(-asking.get(g, 0) // block)) for g in range(len(parts))]
    of_group = F.broadcast(spark.createDataFrame(list(enumerate(q_parts)), "group int, q_parts int"))
    of_cell = F.broadcast(spark.createDataFrame(
        [(c, int(g), int(at), int(parts[g]), q_parts[g]) for c, (g, at) in enumerate(zip(group, place))],
        "cell int, group int, place int, m_parts int, q_parts int"))
    keys = ["group", "m_part", "q_part"]
    queries = (asked.join(of_group, "group").withColumn("q_part", F.expr("CAST(pmod(xxhash64(id), q_parts) AS INT)"))
               .withColumn("m_part", F.expr("explode(sequence(0, m_parts - 1))"))
               .select(*keys, F.col("id").alias("q"), F.col("v").alias("qv"), "search"))
    blocks = (stored.join(of_cell, "cell").withColumn("m_part", F.expr("CAST(pmod(xxhash64(id), m_parts) AS INT)"))
              .withColumn("q_part", F.expr("explode(sequence(0, q_parts - 1))"))
              .select(*keys, "id", "v", "place"))
    fn, schema = _block_top_k(k)
    found = queries.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInPandas(fn, schema)
    w = Window.partitionBy("q").orderBy("distance", "neighbor_id")
    return (found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("q").alias(key), F.col("rank").cast("int"), "neighbor_id", "distance"))


def _assign_udf(bc):
    out = T.StructType([T.StructField("cluster", T.IntegerType()),
                        T.StructField("previous", T.IntegerType()),
                        T.StructField("distance", T.DoubleType())])

    @F.pandas_udf(out)
    def assign(vectors: pd.Series) -> pd.DataFrame:
        cur, prev, measure = bc.value
        x = np.stack(vectors.to_numpy()).astype(np.float64)
        c = np.argmin(((x[:, None, :] - cur[None, :, :]) ** 2).sum(-1), axis=1)
        p = (np.argmin(((x[:, None, :] - prev[None, :, :]) ** 2).sum(-1), axis=1)
             if prev is not None else np.full(len(x), -1))
        dist = np.sqrt(((x - measure[c]) ** 2).sum(-1))
        return pd.DataFrame({"cluster": c.astype(np.int32), "previous": p.astype(np.int32),
                             "distance": dist})

    return assign


def kmeans(df: DataFrame, k: int = 10, max_iter: int = 20, key: str = "vec_id",
           vec: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance): Lloyd's iterations from the k smallest keys' vectors.

    Each round assigns every vector to its nearest centre (ties to the lower
    index) and moves each centre to the mean of its vectors (an empty cluster
    keeps its centre). The round also re-assigns with the previous centres,
    so the number of changed assignments is counted without keeping per-row
    state; iteration stops when it is zero or after ``max_iter`` rounds.
    Only the k centres travel to the driver.
    """
    spark = df.sparkSession
    ship_package(spark)
    data = df.select(F.col(key).alias("id"), F.col(vec).cast("array<double>").alias("v"))
    start = data.orderBy("id").limit(k).collect()
    centres = np.array([np.asarray(r["v"]) for r in start])
    previous = None
    assigned_with = centres
    for _ in range(max_iter):
        bc = spark.sparkContext.broadcast((centres, previous, centres))
        assigned = data.withColumn("_a", _assign_udf(bc)("v"))
        stats = (assigned.select("_a.cluster", "_a.previous", array_to_vector("v").alias("vv"))
                 .groupBy("cluster")
                 .agg(Summarizer.mean(F.col("vv")).alias("m"),
                      F.sum((F.col("cluster") != F.col("previous")).cast("long")).alias("changed"))
                 .select("cluster", vector_to_array("m").alias("m"), "changed").collect())
        bc.unpersist()
        changed = sum(r["changed"] for r in stats)
        if previous is not None and changed == 0:
            assigned_with = centres
            break
        new = centres.copy()
        for r in stats:
            new[r["cluster"]] = np.asarray(r["m"])
        previous, centres = centres, new
        assigned_with = previous
    # The last round's assignment, measured against the centres it moved to.
    bc = spark.sparkContext.broadcast((assigned_with, None, centres))
    final = data.withColumn("_a", _assign_udf(bc)("v"))
    return final.select(F.col("id").alias(key), "_a.cluster", "_a.distance")
