"""Packing token sequences by minimum bin slack.

For each sequence, a subset-sum over bit sets finds the fullest combination of
the lengths that are left, seeded with the longest. Only the number of pieces
of each length matters, so one combination is used as often as the counts
allow, and the plan is as small for a large corpus as for a small one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.llm.tokens import encoder, read_tokenizer
from pomona.llm.words import text_slices
from pomona.session import bound_text_batches, broadcast_if_small, remove_scratch, ship_package, write_scratch

CAPACITY = 2048


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum within ``room``.

    ``counts`` lists lengths from long to short with how many are left.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length, left in counts.items():
        left, uses = min(left, room // length), 1
        while left > 0:
            take = min(uses, left)
            steps.append((reach, length, take))
            reach |= (reach << (length * take)) & mask
            left, uses = left - take, 2 * uses
        if reach >> room & 1:
            break
    target, chosen = reach.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> target & 1:
            chosen[length] = chosen.get(length, 0) + take
            target -= length * take
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    Rows of (length, first, last, uses, sequence, offset): pieces ``first`` up to
    before ``last`` of that length fill sequences from ``sequence`` on, ``uses`` of
    them side by side in each, from ``offset``.
    """
    left = dict(sorted(((k, n) for k, n in counts.items() if n), reverse=True))
    used, sequence, rows = dict.fromkeys(left, 0), 0, []
    while left:
        longest = next(iter(left))
        rest = {k: n - (k == longest) for k, n in left.items() if n - (k == longest) > 0}
        chosen = fullest(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in chosen.items()), 0
        for length, uses in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], used[length] + times * uses, uses, sequence, offset))
            used[length] += times * uses
            left[length] -= times * uses
            if not left[length]:
                del left[length]
            offset += length * uses
        sequence += times
    return rows


def _number(length_at: int, capacity: int):
    """Append the task's number and each row's running number among rows of its length."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column(length_at).to_numpy()
            order = np.argsort(length, kind="stable")
            start = np.searchsorted(length[order], length[order])
            rank = np.empty(len(length), np.int64)
            rank[order] = seen[length[order]] + np.arange(len(length)) - start
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.repeat(part, len(length)).cast(pa.int32()), pa.array(rank)],
                                             names=[*batch.schema.names, "_part", "_rank"])
    return number


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` needs a bigint ``length`` from 1 to ``capacity``; all its columns
    are kept (``sequence_id``, ``offset`` and names from ``_part`` on are taken).
    Pieces in a sequence follow each other without gaps. Equal lengths may trade
    places, repeated rows are packed each, an empty table stays empty.
    """
    ship_package(pieces.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # written first, so that the workers numbering the pieces don't run beside those making them
    made, made_path = write_scratch(pieces, "made-pieces")
    numbered, _ = write_scratch(made.mapInArrow(
        _number(pieces.columns.index("length"), capacity), f"{schema}, _part int, _rank bigint"), "pieces")
    remove_scratch(pieces.sparkSession, made_path)
    sizes, _ = write_scratch(numbered.groupBy("length", "_part").agg(F.count("*").alias("_n")), "lengths")
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_n")).collect()}  # at most `capacity` rows
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    places = pieces.sparkSession.createDataFrame(
        plan(counts, capacity) or [(0, 0, 0, 1, 0, 0)],
        "_length bigint, _first bigint, _last bigint, _uses bigint, _sequence bigint, _at bigint")
    ranked = numbered.join(broadcast_if_small(bases), ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_base"))
    # the plan has at most a few rows per length, whatever the number of pieces
    placed = ranked.join(F.broadcast(places), F.expr("length = _length AND _rank >= _first AND _rank < _last"))
    return placed.select(*(F.col(f"`{c}`") for c in pieces.columns),
                         F.expr("_sequence + (_rank - _first) DIV _uses").alias("sequence_id"),
                         F.expr("_at + (_rank - _first) % _uses * length").alias("offset"))


def token_pieces(docs: DataFrame, tokenizer_path: str, end: int, by_word: bool = False,
                 capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit). Every text ends with the id ``end``; null texts are empty.
    """
    ship_package(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    tokenizer = read_tokenizer(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = encoder(tokenizer, by_word)
        for part in text_slices(batches, "text", 1 << 20):
            ids, offsets = source.encode(part.column("text"), end)
            pieces = -(-np.diff(offsets) // capacity)
            doc = np.repeat(np.arange(part.num_rows), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            at = offsets[doc] + start
            length = np.minimum(capacity, offsets[doc + 1] - at)
            view = memoryview(ids.astype("<u4", copy=False)).cast("B")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array([bytes(view[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())], pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])
        source.rest()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(docs, f"{tokenizer_dir}/word_bpe_49k.json", end=0, by_word=True)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
