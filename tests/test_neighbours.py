"""Neighbour search, clustering and duplicate finding against brute force."""

import itertools

from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pomona.functions import pixels as px
from pomona.operators import neighbours
from pomona.plans import image_reports
from pomona.tables import image_rows


def _vectors(spark, n=240, d=6, seed=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, d)) * 4
    x = centres[rng.integers(0, 4, n)] + rng.normal(size=(n, d))
    x[10] = x[11]  # two ids with the same vector
    x[20] = x[21] = x[22]
    rows = [(int(i * 3 + 1), [float(v) for v in r]) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), rows


def _brute(rows, k):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows])
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    out = {}
    for i, q in enumerate(ids):
        cand = sorted((d[i, j], ids[j]) for j in range(len(ids)) if j != i)[:k]
        out[q] = [c[1] for c in cand]
    return out


def test_exact_knn_matches_brute_force(spark):
    df, rows = _vectors(spark)
    got = {}
    for r in neighbours.nearest_neighbours(df, 5, block=37).collect():
        got.setdefault(r["vec_id"], {})[r["rank"]] = r["neighbor_id"]
    want = _brute(rows, 5)
    assert {q: [v[i] for i in sorted(v)] for q, v in got.items()} == want


def test_identical_vectors_are_neighbours_at_zero(spark):
    df, _rows = _vectors(spark)
    first = (neighbours.nearest_neighbours(df, 1).where(F.col("vec_id") == 31).first())
    assert first["neighbor_id"] == 34 and first["distance"] == 0.0


def test_fewer_rows_than_k(spark):
    df = spark.createDataFrame([(1, [0.0]), (2, [1.0])], "vec_id bigint, embedding array<double>")
    assert neighbours.nearest_neighbours(df, 5).count() == 2


def test_kmeans_matches_lloyd(spark):
    df, rows = _vectors(spark)
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows])
    order = np.argsort(ids)
    c = x[order[:4]].copy()
    prev = None
    for _ in range(20):
        a = np.argmin(((x[:, None] - c[None]) ** 2).sum(-1), 1)
        if prev is not None and (a == prev).all():
            break
        new = c.copy()
        for j in range(4):
            if (a == j).any():
                new[j] = x[a == j].mean(0)
        prev, c = a, new
    got = {r["vec_id"]: r["cluster"] for r in neighbours.kmeans(df, 4, 20).collect()}
    assert all(got[i] == a[n] for n, i in enumerate(ids))


def test_near_duplicates_match_brute_force(spark, sf001):
    images = image_rows(spark, sf001).where("height > 0").dropDuplicates(["origin"])
    hashes = {}
    for r in images.collect():
        img = px.as_image(r["data"], r["height"], r["width"], r["nChannels"])
        hashes[r["origin"]] = px.average_hash(img) & ((1 << 64) - 1)
    want = set()
    for a, b in itertools.combinations(sorted(hashes), 2):
        h = bin(hashes[a] ^ hashes[b]).count("1")
        if h <= 4:
            want.add((a, b, h))
    rows = image_reports.near_duplicates(images, 4).collect()
    got = {tuple(r) for r in rows}
    assert len(rows) == len(got)  # every pair once
    assert got == want


def test_exact_duplicates_group_keys(spark, sf001):
    out = image_reports.exact_duplicates(image_rows(spark, sf001)).collect()
    groups = {}
    for r in out:
        groups.setdefault(r["group_key"], set()).add(r["origin"])
    for key, members in groups.items():
        assert key == min(members) and len(members) >= 2


def test_many_equal_vectors_give_the_smallest_ids(spark):
    ids = np.random.default_rng(1).permutation(300).tolist()
    df = spark.createDataFrame([(i, [1.0, 2.0, 3.0]) for i in ids], "vec_id bigint, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(df, 5).collect():
        got.setdefault(r["vec_id"], {})[r["rank"]] = r["neighbor_id"]
    for q in range(300):
        assert [got[q][k] for k in sorted(got[q])] == [i for i in range(7) if i != q][:5]


def test_neighbours_far_from_the_origin(spark):
    x = np.random.default_rng(2).normal(size=(60, 4)) + 1e8
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(df, 5).collect():
        got.setdefault(r["vec_id"], {})[r["rank"]] = r["neighbor_id"]
    want = _brute(rows, 5)
    assert all([got[q][k] for k in sorted(got[q])] == want[q] for q in want)


def test_memory_of_pivot_distances_does_not_grow_with_the_pivots():
    import tracemalloc

    rng = np.random.default_rng(5)
    x, pivots = rng.normal(size=(3000, 64)), rng.normal(size=(500, 64))
    tracemalloc.start()
    try:
        cells = neighbours._cell_udf(SimpleNamespace(value=pivots)).func(pd.Series(list(x)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100e6  # all differences at once take 768 MB
    i = 1234
    assert np.isclose(cells["radius"][i], np.linalg.norm(pivots - x[i], axis=1).min())


def test_vectors_are_stored_once_whatever_cells_they_search(spark, monkeypatch):
    stored, write = [], neighbours.write_and_reload

    def counted(df, name):
        out = write(df, name)
        stored.append(out.count())
        return out

    monkeypatch.setattr(neighbours, "write_and_reload", counted)
    df, _ = _vectors(spark)
    assert neighbours.nearest_neighbours(df, 5, n_probe=6, n_pivots=8).count() == 5 * df.count()
    assert stored == [df.count()]


def test_vectors_are_sent_once_for_a_block_of_many_cells(spark, monkeypatch):
    def met(queries, members):
        return pd.DataFrame({"q": queries["q"], "neighbor_id": 0, "distance": 0.0})

    monkeypatch.setattr(neighbours, "_block_top_k", lambda k: (met, "q long, neighbor_id long, distance double"))
    df, _ = _vectors(spark)
    assert neighbours.nearest_neighbours(df, 50, n_probe=40, n_pivots=40).count() == df.count()
