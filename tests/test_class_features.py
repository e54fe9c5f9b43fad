"""Separation and drift of classes against brute force on small feature tables."""

import numpy as np
import pytest

from pomona.plans.class_features import class_drift, class_separation, mean_colours
from tests.conftest import image_frame

SCHEMA = "origin string, label string, features array<double>"


def _frame(spark, by_label):
    rows = [(f"{name}/{i}", name, [float(v) for v in x]) for name, xs in by_label.items() for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _silhouettes(by_label):
    out = {}
    for name, xs in by_label.items():
        scores = []
        for i, x in enumerate(xs):
            mean = {other: np.mean([((x - y) ** 2).sum() for j, y in enumerate(ys) if (other, j) != (name, i)])
                    for other, ys in by_label.items() if other != name or len(ys) > 1}
            a, b = mean.pop(name, None), min(mean.values(), default=None)
            scores.append(0 if a is None or b is None or a == b == 0 else (b - a) / max(a, b))
        out[name] = np.mean(scores)
    return out


def test_separation_equals_all_pairs(spark):
    rng = np.random.default_rng(1)
    by_label = {name: rng.normal(i, 1 + i, (n, 40)) for i, (name, n) in enumerate([("b", 30), ("B", 7), ("é", 1), (None, 12)])}
    by_label["same"] = np.repeat(rng.normal(0.1, 1, (1, 40)), 5, axis=0)
    got = {r.label: r for r in class_separation(_frame(spark, by_label)).collect()}
    want = _silhouettes(by_label)
    assert set(got) == set(by_label)
    for name, r in got.items():
        assert r.images == len(by_label[name]) and r.silhouette == pytest.approx(want[name], abs=1e-9)
        means = {other: ((by_label[other].mean(axis=0) - by_label[name].mean(axis=0)) ** 2).sum() for other in by_label if other != name}
        assert r.nearest_label == min(means, key=means.get)


def test_separation_without_neighbours(spark):
    one = class_separation(_frame(spark, {"a": np.eye(3)})).collect()
    assert [tuple(r) for r in one] == [("a", 3, 0.0, None)]
    equal = class_separation(_frame(spark, {n: np.full((4, 3), 0.1) for n in "cab"})).orderBy("label").collect()
    assert [tuple(r) for r in equal] == [("a", 4, 0.0, "b"), ("b", 4, 0.0, "a"), ("c", 4, 0.0, "a")]
    assert class_separation(spark.createDataFrame([], SCHEMA)).collect() == []


def test_drift_is_symmetric_and_zero_for_equal_runs(spark):
    rng = np.random.default_rng(2)
    a = _frame(spark, {"x": rng.normal(size=(500, 9)), "y": rng.normal(size=(3, 9)), "only a": rng.normal(size=(2, 9))})
    b = _frame(spark, {"x": rng.normal(1, size=(90, 9)), "y": rng.normal(size=(4, 9)), None: rng.normal(size=(1, 9))})
    there, back = ({r.label: tuple(r)[1:] for r in class_drift(*runs).collect()} for runs in ((a, b), (b, a)))
    assert {k: (v[1], v[0], v[2]) for k, v in back.items()} == there
    assert there["only a"] == (2, 0, None) and there[None] == (0, 1, None)
    means = [np.mean([r.features for r in run.where("label = 'x'").collect()], axis=0) for run in (a, b)]
    assert there["x"][2] == pytest.approx(np.linalg.norm(means[0] - means[1]), abs=1e-9)
    assert {r.distance for r in class_drift(a, a.repartition(7)).collect()} == {0.0}


def test_mean_colours(spark):
    rows = [("s3a://b/f/Red%20One/1.png", 1, 2, 4, 24, bytearray([1, 2, 3, 9, 3, 4, 6, 9])),
            ("s3a://b/f/Grey/2.png", 1, 2, 1, 0, bytearray([5, 6])), ("s3a://b/f/Bad/3.png", -1, -1, -1, -1, bytearray()),
            ("s3a://b/f/Short/4.png", 2, 2, 3, 16, bytearray([1]))]
    got = {r.label: r.features for r in mean_colours(image_frame(spark, rows)).collect()}
    assert got == {"Red One": [2.0, 3.0, 4.5], "Grey": [5.5, 5.5, 5.5]}
