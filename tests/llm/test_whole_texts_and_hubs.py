"""Training on whole texts against sums over state paths; hubs, repeated ids and divided reads."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from pomona.llm import graph, hmm, vectors, warc
from pomona.llm.graph import connected_components


def _model(seed=0):
    rng = np.random.default_rng(seed)
    start, move, emit = rng.random(hmm.STATES), rng.random((hmm.STATES, hmm.STATES)), rng.random((hmm.CLASSES, hmm.STATES))
    return hmm.HiddenMarkovModel(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def _column(texts):
    return pa.array([np.array(t, np.uint16).tobytes() for t in texts], pa.binary())


def test_expected_counts_and_likelihood_equal_sums_over_all_state_paths():
    model, texts = _model(), [[5, 9, 5], [], [7], [9, 9]]
    first, moves, emits = np.zeros(hmm.STATES), np.zeros((hmm.STATES, hmm.STATES)), np.zeros((hmm.CLASSES, hmm.STATES))
    totals = []
    for text in texts:
        seen = [*text, hmm.END]
        chance = {}
        for path in itertools.product(range(hmm.STATES), repeat=len(seen)):
            p = model.start[path[0]] * model.emit[seen[0], path[0]]
            for t in range(1, len(seen)):
                p *= model.move[path[t - 1], path[t]] * model.emit[seen[t], path[t]]
            chance[path] = p
        totals.append(sum(chance.values()))
        for path, p in chance.items():
            p /= totals[-1]
            first[path[0]] += p
            for t, state in enumerate(path):
                emits[seen[t], state] += p
                if t:
                    moves[path[t - 1], state] += p
    got = hmm.expected_counts(_column(texts), model)
    for have, want in zip(got, (first, moves, emits)):
        np.testing.assert_allclose(have, want, rtol=1e-4, atol=1e-6)
    np.testing.assert_allclose(hmm.log_likelihoods(_column(texts), model), np.log10(totals))


def test_pieces_of_a_long_text_count_like_the_whole():
    rng = np.random.default_rng(4)
    model, texts = _model(), [rng.integers(0, 30, n) for n in (700, 64, 63, 0, 129, 5)]
    whole = hmm.expected_counts(_column(texts), model, longest=1000)
    pieces = hmm.expected_counts(_column(texts), model, longest=64, context=24)
    for have, want in zip(pieces, whole):
        np.testing.assert_allclose(have, want, rtol=1e-3, atol=1e-3)
    assert pieces[0].sum() == pytest.approx(len(texts), rel=1e-4)  # one start a text
    assert pieces[1].sum() == pytest.approx(sum(map(len, texts)), rel=1e-4)  # every move once


def test_trained_probabilities_add_up_to_one(spark):
    rng = np.random.default_rng(2)
    rows = [(bytearray(np.array(rng.integers(0, 40, n), np.uint16).tobytes()),) for n in (0, 3, 50, 300)]
    model = hmm.train(spark.createDataFrame(rows, "codes binary"), passes=2)
    assert model.start.sum() == pytest.approx(1)
    np.testing.assert_allclose(model.move.sum(axis=1), 1)
    np.testing.assert_allclose(model.emit.sum(axis=0), 1)


@pytest.mark.parametrize("hub_edges, broadcasts", [(1, False), (1, True)])
def test_only_hubs_are_broadcast(spark, monkeypatch, hub_edges, broadcasts):
    sent = []
    whole = graph.F.broadcast
    monkeypatch.setattr(graph.F, "broadcast", lambda df: sent.append(df) or whole(df))
    chain = spark.createDataFrame([(i, i + 1) for i in range(6)], "a bigint, b bigint")
    if not broadcasts:  # separate pairs
        chain = chain.where("a % 2 = 0")
    found = {r.node: r.component for r in connected_components(chain, hub_edges).collect()}
    assert found == ({i: 0 for i in range(7)} if broadcasts else {i: i - i % 2 for i in range(6)})
    assert bool(sent) == broadcasts


@pytest.mark.parametrize("hub_edges", [2, 1000])
def test_components_with_hubs_equal_plain_search(spark, hub_edges):
    rng = random.Random(1)
    edges = [(50, i) for i in range(51, 90)] + [(7, i) for i in range(100, 130)] + [(129, 60)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)] + [(300, 300), (50, 51)]
    label = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in label:
        for a, b in edges:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), hub_edges).collect()
    assert len(found) == len(label) and {r.node: r.component for r in found} == label


def test_plans_of_the_component_search_stay_small_with_hubs(spark, monkeypatch):
    joins = []
    write = graph.write_scratch
    monkeypatch.setattr(graph, "write_scratch", lambda df, name: joins.append(
        df._jdf.queryExecution().analyzed().toString().count("Join ")) or write(df, name))
    star = spark.createDataFrame([(0, i) for i in range(1, 9)] + [(8, 9)], "a bigint, b bigint")
    assert {r.component for r in connected_components(star, 2).collect()} == {0}
    assert max(joins) == 3  # to the hubs, for either part, and to the other nodes


def test_an_id_with_several_vectors_joins_their_classes(spark):
    x, y, z = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(3, x, "a"), (5, x, "a"), (5, y, "a"), (7, y, "a"), (8, z, "a"), (8, z, "a"), (9, x, "b")]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label string"))
    assert {(r.vec_id, r.component_id) for r in found.collect()} == {(3, 3), (5, 3), (7, 3), (8, 8), (9, 9)}


def test_archive_reads_are_divided_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 2000)
    rng = random.Random(5)
    pages = [(i, f"http://example.com/{i}", "".join(rng.choice("abcdefgh") for _ in range(900))) for i in range(40)]
    index = warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "archive"))
    records = warc.read_records(index)
    assert records.rdd.getNumPartitions() > 5
    assert {(r.page_id, r.url, bytes(r.payload).decode()) for r in records.collect()} == set(pages)
