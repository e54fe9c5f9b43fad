"""Repairing conversations whose turns are lost, doubled, cut off or out of turn.

A sound conversation is a system turn, if any, and then user and assistant by turns.
The cheapest edits that lead there are found by dynamic programming over the rows. The
best way to reach each state is kept in a tree; as soon as all of them share their
beginning, that part is final, leaves memory and is returned.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from pomona.session import ship_package

# Keep, give the role that is due, delete, and insert an empty turn; a kept turn that breaks off costs more.
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
WHITE = " \t\n\x0b\x0c\r"

# States are what came last: nothing, s(ystem), u(ser), a(ssistant). A conversation may end in nothing or a.
STATES = ("", "s", "u", "a")
_DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
_FINAL = ("", "a")


def _lags() -> dict[tuple[str, str], int]:
    """How much dearer, at most, the first of two states handles any future that the second can handle."""
    lags = {("", "s"): 0, ("", "a"): 0, ("a", "s"): 0, ("a", ""): COST[DELETE]} | {way: COST[INSERT] for way in _DUE.items()}
    for k in STATES:
        for i in STATES:
            for j in STATES:
                lags[i, j] = 0 if i == j else min(lags.get((i, j), 99), lags.get((i, k), 99) + lags.get((k, j), 99))
    return lags


_LAGS = _lags()


def _after(state: str, edit: str, initial: str) -> str | None:
    """The state that an edit leads to, or None where it isn't allowed."""
    if edit == DELETE:
        return state
    if edit == KEEP:
        return initial if initial == _DUE[state] or (initial == "s" and not state) else None
    return _DUE[state]


@lru_cache(maxsize=None)
def _moves(initial: str, fault: str) -> list[tuple[str, str, int, str]]:
    """Ways over one row, the cheapest between each two states: from, to, cost and edits."""
    best = {}
    edits = DELETE if fault in ("blank", "duplicate") else KEEP + REROLE + DELETE
    for start in STATES:
        state = start
        for inserted in range(3):  # a third one would lead back to where the first did
            for edit in edits:
                end = _after(state, edit, initial)
                if end is not None:
                    cost = COST[edit] + inserted * COST[INSERT] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
                    way = (cost, INSERT * inserted + edit)
                    best[start, end] = min(best.get((start, end), way), way)
            state = _DUE[state]
    return [(a, b, *way) for (a, b), way in best.items()]


class _Node:
    """Edits over one row at the end of a way; ``held`` lists the nodes that build on it."""

    __slots__ = ("parent", "edits", "held")

    def __init__(self, parent: _Node | None, edits: str):
        self.parent, self.edits, self.held = parent, edits, []


class Survivors:
    """The cheapest way to each state after the rows so far, of equal ones the first by its edits' letters.

    No way's edits begin another's, since all cover the same rows and end with one of them. So ways
    compare like their beginnings, which ``rank`` orders, and only then by their last edits.
    """

    def __init__(self):
        self.root = _Node(None, "")
        self.ways = {"": (0, 0, self.root)}  # state: cost, rank, last node

    def step(self, initial: str, fault: str) -> Iterator[str]:
        """Go over one row; returns the edits, row by row, that have become final."""
        best = {}
        for start, end, cost, edits in _moves(initial, fault):
            if start in self.ways:
                before, rank, node = self.ways[start]
                way = (before + cost, rank, edits, node)
                if end not in best or way[:3] < best[end][:3]:
                    best[end] = way
        kept = {s: w for s, w in best.items() if not any(w[0] > o[0] + _LAGS[other, s] for other, o in best.items())}
        old, self.ways = [w[2] for w in self.ways.values()], {}
        ranks = {key: i for i, key in enumerate(sorted({w[1:3] for w in kept.values()}))}
        for state, (cost, rank, edits, parent) in kept.items():
            node = _Node(parent, edits)
            parent.held.append(node)
            self.ways[state] = cost, ranks[rank, edits], node
        for node in old:
            self._release(node)
        return self._settled()

    def _release(self, node: _Node) -> None:
        while not node.held and node is not self.root:
            node.parent.held.remove(node)
            node = node.parent

    def _settled(self) -> Iterator[str]:
        while len(self.root.held) == 1:
            root = self.root.held.pop()
            root.parent, self.root = None, root
            yield root.edits

    def finish(self) -> Iterator[str]:
        """End the conversation: the edits of all rows left, then those after the last row."""
        ends = []
        for state, (cost, rank, node) in self.ways.items():
            for inserted in range(3):
                if state in _FINAL:
                    ends.append((cost + inserted * COST[INSERT], rank, INSERT * inserted, id(node), node))
                state = _DUE[state]
        *_, last, _, node = min(ends)
        rows = []
        while node is not self.root:
            rows.append(node.edits)
            node = node.parent
        yield from reversed(rows)
        yield last


def _fault(text: str | None, repeated: bool) -> str:
    bare = (text or "").strip(WHITE)
    return "blank" if not bare else "duplicate" if repeated else "" if bare[-1] in ".!?" else "truncated"


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edit one conversation, given as (turn, role, text, repeated) in order; see :func:`repair_turns` for what it yields."""
    ways, open_rows, state = Survivors(), deque(), ""
    last_turn = last_initial = None

    def apply(edits: str) -> Iterator[tuple]:
        nonlocal state
        for edit in edits:
            if edit == INSERT:
                state = _DUE[state]
                yield None, INSERT, {"u": "user", "a": "assistant"}[state], "", "", 0, False, COST[INSERT]
                continue
            turn, role, text, fault, missing, illegal = open_rows.popleft()
            cost = COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            state = _after(state, edit, (role or "")[:1])
            if edit == REROLE:
                role = {"u": "user", "a": "assistant"}[state]
            yield turn, edit, role, text, fault, missing, illegal, cost

    for turn, role, text, repeated in rows:
        fault, initial = _fault(text, repeated), (role or "")[:1]
        missing = 0 if turn is None or last_turn is None else max(0, turn - last_turn - 1)
        illegal = last_initial is not None and last_initial + initial not in ("su", "ua", "au")
        last_turn, last_initial = last_turn if turn is None else turn, initial
        open_rows.append((turn, role, text, fault, missing, illegal))
        for edits in ways.step(initial if initial in STATES else "?", fault):
            yield from apply(edits)
    for edits in ways.finish():
        yield from apply(edits)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Sorted rows as one stream of (turn, role, text, repeated) per conversation."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for name, group in groupby(rows, key=lambda r: r[0]):
        yield name, (r[1:] for r in group)


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a few megabytes; the column at ``text`` is the long one."""
    out, size = [], 0
    for row in rows:
        out.append(row)
        size += 200 + len(row[text] or "")
        if size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            out, size = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's rows together and in order, repeated ones marked; one shuffle serves both sorts."""
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return (rows.withColumn("repeated", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, of equally cheap ones the first by their letters.

    ``turns`` needs ``conv_id``, ``turn`` (any whole number), ``role`` and ``text``; other columns are ignored.
    Rows are taken by turn, nulls first, then by role and text. A row is ``blank`` (null counts as
    empty), else ``duplicate`` if its role and text came before, else ``truncated`` if it doesn't end with
    ``.``, ``!`` or ``?``; the first two are always deleted. Roles count by their first letter, a
    null or unknown one is never kept. A null ``conv_id`` is a conversation too. An empty table stays empty.

    Returns one row per edit: ``conv_id``, ``step`` (from 0), ``turn`` (null if inserted), ``edit`` (K, R, D or I),
    ``role`` and ``text`` after it, ``fault`` (or ''), ``missing`` (turns lost before this one), ``illegal`` (its
    role can't follow the one before) and ``cost``. Without the D rows this is the repaired conversation.

    A conversation is read row by row; only rows whose edits still depend on what follows are held.
    """
    ship_package(turns.sparkSession)
    whole, text = pa.int64(), pa.string()
    schema = pa.schema({
        "conv_id": to_arrow_type(turns.schema["conv_id"].dataType), "step": whole, "turn": whole, "edit": text, "role": text,
        "text": text, "fault": text, "missing": whole, "illegal": pa.bool_(), "cost": whole})

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = ((name, step, *edit) for name, rows in _conversations(batches) for step, edit in enumerate(_edited(rows)))
        yield from _batches(edits, schema, 5)

    return _in_order(turns).mapInArrow(repair, from_arrow_schema(schema))


def repair_reports(turns: DataFrame) -> DataFrame:
    """What :func:`repair_turns` finds and does, one row per conversation.

    ``gaps`` (missing turns), ``blank``, ``duplicate`` and ``truncated`` rows, ``illegal`` successions, ``cost``, ``audit`` (the
    edits' letters) and ``repaired_sha256`` of the repaired ``role:text`` lines.
    """
    ship_package(turns.sparkSession)
    schema = pa.schema({
        "conv_id": to_arrow_type(turns.schema["conv_id"].dataType),
        **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()),
        "audit": pa.string(), "repaired_sha256": pa.string()})

    def summed(name: object, rows: Iterator[tuple]) -> tuple:
        gaps = illegals = costs = 0
        faults, audit, digest, lead = dict.fromkeys(("", "blank", "duplicate", "truncated"), 0), [], hashlib.sha256(), ""
        for _, edit, role, text, fault, missing, illegal, cost in _edited(rows):
            gaps, illegals, costs = gaps + missing, illegals + illegal, costs + cost
            faults[fault] += 1
            audit.append(edit)
            if edit != DELETE:
                digest.update(f"{lead}{role}:{text}".encode())
                lead = "\n"
        return (name, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegals, costs, "".join(audit), digest.hexdigest())

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((summed(*one) for one in _conversations(batches)), schema, 7)

    return _in_order(turns).mapInArrow(report, from_arrow_schema(schema))
