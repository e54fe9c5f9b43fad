"""Near-duplicate documents by min-max hashing.

Each permutation of a document's shingle set gives two signature values, its
minimum and its maximum, so half as many permutations fill the same number of
bands. Documents that share a band become candidates, and candidates are
confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.graph import block_pairs, connected_components, forest
from pomona.llm.words import mix, ngram_hashes, split_words, text_slices
from pomona.session import bound_text_batches, broadcast_if_small, remove_scratch, ship_package, write_scratch

SHINGLE = 5
VALUES = 200  # signature values that a document's bands may use
MISSED = 5e-5  # largest probability that a pair at the threshold shares no band


def banding(threshold: int) -> tuple[int, int]:
    """Bands and rows per band for pairs of at least ``threshold`` percent: the longest rows that miss few enough."""
    if not 0 < threshold <= 100:
        raise ValueError("threshold is a percentage above 0")
    alike = threshold / 100
    for rows in range(20, 0, -1):
        if (1 - alike ** rows) ** (VALUES // rows) <= MISSED:
            return VALUES // rows, rows
    return math.ceil(math.log(MISSED) / math.log1p(-alike)), 1


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes.

    A text of fewer than ``size`` words has one shingle, its whole sequence;
    a text without words (or null) has none.
    """
    words = split_words(column)
    grams, at, out = ngram_hashes(words.hashes, size), words.offsets, []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            s = np.sort(grams[a:b - size + 1])
            keep = np.ones(len(s), bool)
            np.not_equal(s[1:], s[:-1], out=keep[1:])
            out.append(s[keep])
        else:
            out.append(ngram_hashes(words.hashes[a:b], b - a) if b > a else grams[:0])
    return out


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band for each (non-empty) set, from minima and maxima in turn."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    low = np.concatenate(sets).astype(np.uint32)
    permutations = (bands * rows + 1) // 2
    multipliers = np.random.default_rng(20).integers(0, 2**31, permutations, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    values = np.empty((2 * permutations, len(sets)), np.uint32)
    for i, m in enumerate(multipliers):
        hashed = low * m
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        values[2 * i] = np.minimum.reduceat(hashed, starts)
        values[2 * i + 1] = np.maximum.reduceat(hashed, starts)
    keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[:, None], len(sets), axis=1)
    for r in range(rows):
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys += values[r * bands:(r + 1) * bands]
    return mix(keys).T


def _signatures(bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = shingle_sets(part.column("text"))
            n = np.array([len(s) for s in sets], np.int64)
            full = [s for s in sets if len(s)]
            keys = band_keys(full, bands, rows) if full else np.zeros((0, bands), np.uint64)
            digest = np.zeros(len(sets), np.uint64)
            digest[n > 0] = [int(np.bitwise_xor.reduce(mix(s.copy()))) for s in full]
            offsets = np.concatenate([[0], np.cumsum(np.where(n > 0, bands, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n), pa.array(digest.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))],
                names=["doc_id", "n_shingles", "digest", "keys"])
    return sign


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        sets = shingle_sets(part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), part.column("cluster"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "cluster", "size", "members"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as one matrix product over shared shingles."""
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count > 1
    column, row = column[shared[column]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    _, column = np.unique(column, return_inverse=True)
    total = np.zeros((len(sets), len(sets)), np.float32)
    width, width_max = (int(column[-1]) + 1 if len(column) else 0), max(1, (4 << 20) // len(sets))
    for at in range(0, width, width_max):  # strips of columns keep the dense matrix small
        a, b = np.searchsorted(column, [at, at + width_max])
        strip = np.zeros((len(sets), min(width_max, width - at)), np.float32)
        strip[row[a:b], column[a:b] - at] = 1
        total += strip @ strip.T
    return total.astype(np.int64)


def _link_block(threshold: int):
    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [np.frombuffer(m, np.uint64) for m in table["members"].to_pylist()]
        both = overlaps(sets)
        size = np.array([len(s) for s in sets])
        linked = 100 * both >= threshold * (size[:, None] + size[None, :] - both)
        np.fill_diagonal(linked, False)
        root = forest(linked)
        other = root != np.arange(len(ids))
        return pa.table({"a": ids[other], "b": ids[root[other]]})
    return link


def near_duplicate_classes(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``threshold`` percent.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id reachable over links) and ``kept`` (whether this is it).
    Null or blank texts have no shingles and link with nothing. Rows that share
    a doc_id count as one document: their classes are joined. A null doc_id
    gets a null class and is kept. An empty table gives an empty result.

    Equal sets collapse to one representative first. Representatives that share
    a band form candidate clusters; each cluster is compared in full, in blocks
    of bounded size, so neither hot bands nor large groups of copies gather in
    one task, and no pair of a cluster is left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bound_text_batches(spark)
    texts = docs.select("doc_id", "text")
    signed, signed_path = write_scratch(texts.mapInArrow(
        _signatures(*banding(threshold)), f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, digest bigint, keys array<bigint>"), "signatures")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    groups, groups_path = write_scratch(
        usable.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("id")), "representatives")

    banded = (usable.join(groups.withColumnRenamed("id", "doc_id"), ["digest", "n_shingles", "doc_id"], "left_semi")
              .select(F.col("doc_id").alias("id"), F.explode("keys").alias("key")))
    first = banded.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    candidates = banded.join(first, "key").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    clusters, clusters_path = write_scratch(
        connected_components(candidates).select(F.col("node").alias("id"), F.col("component").alias("cluster")), "clusters")

    wanted = texts.join(broadcast_if_small(clusters), texts["doc_id"] == clusters["id"]).select("id", "cluster", "text")
    sets, sets_path = write_scratch(
        wanted.mapInArrow(_sets, "id bigint, cluster bigint, size bigint, members binary"), "shingle-sets")
    links = (block_pairs(sets, ["cluster"], "size", max_rows=512, max_weight=1 << 20)
             .groupBy("cluster", "block_a", "block_b").applyInArrow(_link_block(threshold), "a bigint, b bigint"))
    same_id = usable.join(groups, ["digest", "n_shingles"]).where("doc_id <> id").select(
        F.col("doc_id").alias("a"), F.col("id").alias("b"))
    repeated = usable.groupBy("doc_id").agg(F.min("digest").alias("x"), F.max("digest").alias("y")).where("x <> y")
    if not repeated.isEmpty():  # ids that carry several texts join the classes of each
        links = links.union(same_id)
    joined = connected_components(links)

    ids = groups.join(joined, groups["id"] == joined["node"], "left").select(
        "digest", "n_shingles", F.coalesce("component", "id").alias("component"))
    result = signed.join(ids, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
    out, _ = write_scratch(result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))), "classes")
    for path in (signed_path, groups_path, clusters_path, sets_path):
        remove_scratch(spark, path)
    return out


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
