"""Line removal, infilling and conversation repair against brute force and exact round trips."""

import hashlib
import random
import re
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from pomona.llm import infill, lines, turns
from tests.sql_compare import assert_same

DOCS = "doc_id bigint, text string, n string, line string, key string"  # the extra columns clash with results
WHITE = " \t\n\x0b\x0c\r"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS).repartition(3)


def _line_rows():
    rng = random.Random(5)
    pool = [f"Line number {i} of the pool" for i in range(40)] + ["short", "", " \t", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ"]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 12)))) for i in range(50)]
    return rows + [(51, None), (52, ""), (53, "\n\n"), (54, "  LINE number 1 of the pool\r\nnew text here\n"), (None, "only here once\nLine number 2 of the pool"),
                   (3, "another text under id three"), (3, "another text under id three"), (56, "x" * 200_000 + "\n" + "\n".join(pool * 500))]


def _without_repeats(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE))

    held = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(2**63 - 1 if i is None else i)
    out = []
    for i, text in rows:
        every = (text or "").split("\n")
        left = [x for x in every if len(key(x)) < 10 or min(held[key(x)]) == (2**63 - 1 if i is None else i)]
        out.append((i, "\n".join(left), len(every), len(every) - len(left)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_lines_equal_brute_force(spark, batches, monkeypatch):
    monkeypatch.setattr(lines, "HOT_SHARE", 0.002)  # some keys are looked up by broadcast, some by a join
    rows = _line_rows()
    got = lines.drop_repeated_lines(_docs(spark, rows), batches=batches)
    assert sorted(map(tuple, got.collect()), key=str) == _without_repeats(rows)


def test_long_lists_of_dropped_lines_are_joined_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lines, "DEFAULT_BROADCAST_ROWS", 0)
    rows = _line_rows()
    got = lines.drop_repeated_lines(_docs(spark, rows), batches=2)
    assert sorted(map(tuple, got.collect()), key=str) == _without_repeats(rows)


def test_sorted_runs_are_merged_and_hold_each_key_once(spark):
    keys = lines.line_keys(_docs(spark, _line_rows()))
    runs = lines.SortedRuns(spark, fan_in=2)
    for i in range(5):
        part = keys.where(F.col("doc").between(12 * i, 12 * i + 11))
        runs.compact()
        runs.add(part.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("*").alias("lines")))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    held = [runs._keys(run) for level in runs.levels for run in level]
    every = held[0].union(held[1])
    assert every.count() == every.select("key").distinct().count() == keys.where("doc < 60").select("key").distinct().count()
    runs.close()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_lines_of_an_empty_table(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], DOCS)).collect() == []


def test_document_lines_equal_sql(spark, sf001):
    assert_same(lines.documents_without_repeated_lines(spark, sf001), sf001, lines.REPEATED_LINES_SQL)


def test_boundary_index_is_exact():
    rng = np.random.default_rng(2)
    for sizes in ([], [1] * 10, rng.choice([1, 2, 3, 4], 50_000), [1] * 30_000 + [4] * 30_000 + [1, 4] * 5_000):
        boundaries = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)
        index = infill.BoundaryIndex(boundaries)
        assert np.array_equal(index.find(np.arange(len(boundaries))), boundaries)
        assert len(index.starts) <= 1 + len(boundaries) // 1000


def test_infilling_round_trip(spark):
    texts = [None, "", "a", "é中𝄞", "has <S> inside", "ends with <", "S> begins", "<P", "a\n\nb\r", "é" * 50_000] + \
            [f"Text {i} with some wörds" for i in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id at all"), (12, "the same id"), (12, "the same id")]
    got = infill.fill_in_middle(_docs(spark, rows)).withColumn("restored", infill.restored_text()).collect()
    assert sorted((r.doc_id or -1, r.restored) for r in got) == sorted((i or -1, t or "") for i, t in rows)
    forms = {}
    for r in got:
        text = r.restored
        forms[r.form] = forms.get(r.form, 0) + 1
        assert r.n == len(text)
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
            continue
        assert not re.search("<[PSM]>", text)
        a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        assert r.output == {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[r.form]
    assert min(forms[f] for f in ("plain", "psm", "spm")) > 3
    assert infill.fill_in_middle(spark.createDataFrame([], DOCS)).collect() == []


def test_infilling_refuses_ambiguous_sentinels(spark):
    with pytest.raises(ValueError):
        infill.fill_in_middle(spark.createDataFrame([], DOCS), sentinels=("<a<", "<b>", "<c>"))


def test_infilling_equals_sql(spark, sf001):
    assert_same(infill.infilling_documents(spark, sf001), sf001, infill.INFILLING_SQL)


_DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def _cheapest(rows):
    """Cost and letters of the best edits for rows of (initial, fault), over all of them."""
    @lru_cache(None)
    def go(i, state, inserted):
        found = []
        if i == len(rows) and state in ("", "a"):
            found.append((0, ""))
        if inserted < 3:
            found.append((3, "I", go(i, _DUE[state], inserted + 1)))
        if i < len(rows):
            initial, fault = rows[i]
            found.append((4, "D", go(i + 1, state, 0)))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                found.append((3 + extra, "R", go(i + 1, _DUE[state], 0)))
                if initial == _DUE[state] or (initial, state) == ("s", ""):
                    found.append((extra, "K", go(i + 1, initial, 0)))
        return min(((f[0] + f[2][0], f[1] + f[2][1]) if len(f) == 3 else f for f in found if len(f) == 2 or f[2]), default=None)

    return go(0, "", 0)


def test_survivors_find_the_cheapest_edits():
    rng = random.Random(1)
    for _ in range(3000):
        rows = tuple((rng.choice("suauaua?"), rng.choice(["", "", "", "blank", "duplicate", "truncated"]))
                     for _ in range(rng.randint(1, rng.choice([4, 9, 25]))))
        ways = turns.Survivors()
        found = "".join("".join(ways.step(*r)) for r in rows) + "".join(ways.finish())
        assert found == _cheapest(rows)[1], rows


def test_only_open_rows_are_held():
    ways, given = turns.Survivors(), 0
    for i in range(10_000):
        given += sum(map(bool, ways.step("ua"[i % 2], "blank" if i % 97 == 50 else "")))
        assert i + 1 - given < 10


# Made-up chat turns with faults planted for the test.
TURNS = [("a", 0, "user", "Hello?"), ("a", 1, "assistant", "Yes."), ("a", 1, "assistant", "Yes."), ("a", 4, "user", "cut o"),
         ("b", None, "system", "Be brief."), ("b", 2, "assistant", "Fine!"), ("b", 3, None, "who?"), ("b", 5, "user", None),
         ("c", 7, "user", " \n"), (None, 1, "user", "No id."), (None, 2, "assistant", "None."), ("d", 1, "user", "x. " * 100_000)]


def test_repaired_turns(spark):
    frame = spark.createDataFrame([(*t, 9, "z") for t in TURNS], "conv_id string, turn int, role string, text string, cost int, edit string")
    rows = turns.repair_turns(frame).collect()
    by = {}
    for r in sorted(rows, key=lambda r: r.step):
        by.setdefault(r.conv_id, []).append(r)
    assert {k: "".join(r.edit for r in v) for k, v in by.items()} == {"a": "KKDD", "b": "KRRD", "c": "D", None: "KK", "d": "KI"}
    assert [(r.role, r.text) for r in by["b"] if r.edit != "D"] == [("system", "Be brief."), ("user", "Fine!"), ("assistant", "who?")]
    assert [r.fault for r in by["a"]] == ["", "", "duplicate", "truncated"]
    assert [r.missing for r in by["a"]] == [0, 0, 0, 2]
    reports = {r.conv_id: r for r in turns.repair_reports(frame).collect()}
    for name, edits in by.items():
        kept = "\n".join(f"{r.role}:{r.text}" for r in edits if r.edit != "D")
        r = reports[name]
        assert r.audit == "".join(e.edit for e in edits) and r.cost == sum(e.cost for e in edits)
        assert r.repaired_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert (reports["a"].gaps, reports["a"].duplicate, reports["a"].truncated, reports["a"].illegal) == (2, 1, 1, 1)
    assert turns.repair_turns(frame.limit(0)).collect() == [] == turns.repair_reports(frame.limit(0)).collect()
