"""Removing rows that were read twice.

Image scans and listings repeat a small share of their rows (a file read
twice, a retried listing page). ``dropDuplicates`` would shuffle every row,
including every image's pixels. Here only the key column is aggregated to
find the repeated keys; rows with a unique key pass through without any
shuffle.

When the repeated keys are few they are broadcast and matched exactly. Rows
read straight from Parquet files are told apart by file and position, so one
pass over the payload leaves out all copies but the first; other rows of
repeated keys are shuffled to keep one each. When the repeated keys
are many (1% of a billion files is ten million keys) they are folded
into a Bloom filter instead, whose size is fixed by the filter, not by the
data: rows the filter rules out are surely unique and pass through; the rest
(the repeats plus about 1% false positives) are deduplicated by a shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import math

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.session import DEFAULT_BROADCAST_ROWS, ship_package, write_and_reload

BLOOM_HASHES = 7
BLOOM_BITS_PER_KEY = 10  # about 1% false positives with 7 hashes
BLOOM_MAX_BITS = 1 << 30  # 128 MB, the largest filter that is broadcast


def _hashes(keys: list[str]):
    """Two independent 32-bit hashes of the key (kept small so sums never overflow)."""
    mask = F.lit(0xFFFFFFFF).cast("long")
    h1 = F.xxhash64(*[F.col(k) for k in keys]).bitwiseAND(mask)
    h2 = F.xxhash64(F.lit(0x5BD1E995), *[F.col(k) for k in keys]).bitwiseAND(mask)
    return h1, h2


def _positions(h1, h2, bits: int):
    return [(h1 + F.lit(i) * h2).bitwiseAND(F.lit(bits - 1)) for i in range(BLOOM_HASHES)]


def bloom_filter(keys_df: DataFrame, keys: list[str], expected: int) -> tuple[np.ndarray, int]:
    """Build a Bloom filter of the rows of ``keys_df`` as 64-bit words, with Spark.

    Each task contributes bit positions; words are OR-ed by an aggregation,
    so the driver receives only the filter (``bits`` / 64 words).
    """
    bits = int(min(BLOOM_MAX_BITS, max(1 << 16, expected * BLOOM_BITS_PER_KEY)))
    bits = 1 << math.ceil(math.log2(bits))
    h1, h2 = _hashes(keys)
    words = (keys_df.select(F.explode(F.array(*_positions(h1, h2, bits))).alias("p"))
             .select(F.shiftright("p", 6).alias("w"),
                     F.expr("shiftleft(1L, CAST(p & 63 AS INT))").alias("b"))
             .groupBy("w").agg(F.bit_or("b").alias("b")).collect())
    table = np.zeros(bits // 64, dtype=np.uint64)
    for r in words:
        table[r["w"]] = np.uint64(r["b"] & ((1 << 64) - 1))
    return table, bits


def _member_udf(bc, bits: int):
    @F.pandas_udf(T.BooleanType())
    def member(h1: pd.Series, h2: pd.Series) -> pd.Series:
        table = bc.value
        a = h1.to_numpy(dtype=np.int64).astype(np.uint64)
        b = h2.to_numpy(dtype=np.int64).astype(np.uint64)
        hit = np.ones(len(a), dtype=bool)
        for i in range(BLOOM_HASHES):
            p = (a + np.uint64(i) * b) & np.uint64(bits - 1)
            word = table[(p >> np.uint64(6)).astype(np.int64)]
            hit &= ((word >> (p & np.uint64(63))) & np.uint64(1)).astype(bool)
        return pd.Series(hit)

    return member


def _first_places(df: DataFrame, keys: list[str], repeated: DataFrame) -> DataFrame | None:
    """File and position of the first row of each repeated key.

    None if the rows have no position of their own: they weren't read from
    Parquet files, or a join or explode has multiplied them since.
    """
    try:
        placed = df.select(*keys, F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    except AnalysisException:
        return None
    places = write_and_reload(
        placed.join(F.broadcast(repeated), keys).groupBy(*keys, "_place").count(), "places")
    if not places.where("count > 1").isEmpty():
        return None
    return places.groupBy(*keys).agg(F.min("_place").alias("_first"))


def distinct_by_key(df: DataFrame, key: str | list[str],
                    max_broadcast_keys: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are equal copies.

    Only key columns are aggregated to find the repeated keys; the wide
    payload is shuffled only for rows whose key may repeat. Rows with a null in
    their key aren't known to be copies and are all kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    complete = reduce(and_, (F.col(k).isNotNull() for k in keys))
    repeated = (df.select(*keys).where(complete).groupBy(*keys).count()
                .where(F.col("count") > 1).select(*keys))
    repeated = write_and_reload(repeated, "repeated-keys")
    n_repeated = repeated.count()
    if n_repeated == 0:
        return df
    if n_repeated <= max_broadcast_keys:
        first = _first_places(df, keys, repeated)
        if first is not None:
            place = F.struct("_metadata.file_path", "_metadata.row_index")
            return (df.withColumn("_place", place).join(F.broadcast(first), keys, "left")
                    .where(F.col("_first").isNull() | (F.col("_place") == F.col("_first"))).select(*df.columns))
        small = F.broadcast(repeated)
        singles = df.join(small, keys, "left_anti")
        repeats = df.join(small, keys, "left_semi").dropDuplicates(keys)
        return singles.unionByName(repeats)
    ship_package(df.sparkSession)
    table, bits = bloom_filter(repeated, keys, n_repeated)
    bc = df.sparkSession.sparkContext.broadcast(table)
    h1, h2 = _hashes(keys)
    maybe = complete & _member_udf(bc, bits)(h1, h2)
    flagged = df.withColumn("_maybe_repeated", maybe)
    singles = flagged.where(~F.col("_maybe_repeated")).drop("_maybe_repeated")
    candidates = flagged.where(F.col("_maybe_repeated")).drop("_maybe_repeated").dropDuplicates(keys)
    return singles.unionByName(candidates)
