"""Near-duplicate embeddings by int8 tile products with error bounds.

Every vector is scaled to unit length and rounded to int8. The norm of what the
rounding lost bounds the error of each approximate cosine, so most pairs are
decided on the int8 product alone; only pairs whose bound straddles the
threshold are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.graph import block_pairs, connected_components, forest
from pomona.session import remove_scratch, ship_package, write_scratch

TILE_ROWS = 512
_EXACT_DIMS = 1024  # float32 sums of this many int8 products are exact


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of the unit vectors, their scales, and the norm of each rounding error."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1) + 1e-12


def links_between(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix of pairs whose cosine, in double precision, reaches the threshold."""
    qa, sa, ea = quantise(a)
    qb, sb, eb = quantise(b)
    product = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], _EXACT_DIMS):
        product += qa[:, at:at + _EXACT_DIMS].astype(np.float32) @ qb[:, at:at + _EXACT_DIMS].astype(np.float32).T
    product *= sa[:, None] * sb[None, :]
    # |u.v - u'.v'| <= |u - u'||v| + |u'||v - v'| for the rounded u', v'
    error = ea[:, None] + (1 + ea[:, None]) * eb[None, :] + 1e-9
    linked = product - error >= threshold
    i, j = np.nonzero(~linked & (product + error >= threshold))
    na, nb = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    step = max(1, (1 << 20) // a.shape[1])
    for at in range(0, len(i), step):
        x, y = i[at:at + step], j[at:at + step]
        linked[x, y] = np.einsum("ij,ij->i", a[x], b[y]) / (na[x] * nb[y]) >= threshold
    return linked


def _usable(kind: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding").cast(pa.large_list(pa.float64()))
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            values = column.flatten().to_numpy(zero_copy_only=False)  # null components turn into NaN
            ends = np.cumsum(sizes)
            packed = []
            for end, size in zip(ends.tolist(), sizes.tolist()):
                v = values[end - size:end]
                packed.append(v.astype(kind).tobytes() if size and np.isfinite(v).all() and v.any() else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                names=["vec_id", "label", "dims", "data"])
    return pack


def _link_tiles(kind: str, threshold: float):
    def link(table: pa.Table) -> pa.Table:
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        x = np.frombuffer(b"".join(table["data"].to_pylist()), kind).reshape(len(ids), -1).astype(np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)  # huge and tiny vectors neither overflow nor vanish
        first, last = table["block_a"][0].as_py(), table["block_b"][0].as_py()
        a, b = np.flatnonzero(block == first), np.flatnonzero(block == last)
        linked = np.zeros((len(ids), len(ids)), bool)
        if len(a) and len(b):
            linked[np.ix_(a, b)] = links_between(x[a], x[b], threshold)
            linked |= linked.T
        np.fill_diagonal(linked, False)
        some = linked.any(axis=1)
        return pa.table({"id": ids[some], "links": (linked @ copies)[some], "root": ids[forest(linked)[some]]})
    return link


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``threshold``.

    ``vectors`` needs ``vec_id`` (bigint), ``embedding`` (array of floats) and
    ``label``; other columns are ignored. Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable over links) and ``kept`` (whether this is it).
    A vector links with nothing if its label or id is null, or if it is null,
    empty, zero, or holds null or non-finite components; vectors of different
    lengths never link. Repeated rows count once, and a vec_id with several
    vectors joins the classes of all of them. An empty table gives an empty
    result.

    Equal vectors collapse to one row with a count. Each label's vectors are cut
    into tiles of bounded size and every pair of tiles is one task's product,
    which returns counts and a spanning forest of its links, never all pairs.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = "<f8" if "double" in vectors.schema["embedding"].dataType.simpleString() else "<f4"
    slim = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", "label")
    label = slim.schema["label"].dataType.simpleString()
    rows, rows_path = write_scratch(slim.mapInArrow(
        _usable(kind), f"vec_id bigint, label {label}, dims bigint, data binary"), "vectors")
    usable = rows.where("label IS NOT NULL AND data IS NOT NULL AND vec_id IS NOT NULL")
    same = ["label", "dims", "data"]
    unique, unique_path = write_scratch(
        usable.distinct().groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "unique-vectors")
    linked, linked_path = write_scratch(
        block_pairs(unique, ["label", "dims"], "dims", max_rows=TILE_ROWS, max_weight=TILE_ROWS << 10)
        .groupBy("label", "dims", "block_a", "block_b")
        .applyInArrow(_link_tiles(kind, threshold), "id bigint, links bigint, root bigint"), "links")
    # a vec_id that carries several vectors joins the classes of each
    repeated = usable.distinct().groupBy("vec_id").count().where("count > 1").select("vec_id")
    several = usable.join(repeated, "vec_id").join(unique, same).where("vec_id <> id")
    joined = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b"))
                                  .union(several.select("vec_id", "id")))
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (unique.join(counts, "id", "left").join(joined, unique["id"] == joined["node"], "left")
               .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component")))
    out, _ = write_scratch(
        rows.join(classes, same, "left").select(
            "vec_id", F.when(F.col("vec_id").isNotNull(), F.col("n_links")).alias("n_links"),
            F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"))
        .withColumns({"n_links": F.coalesce("n_links", F.lit(0).cast("bigint")),
                      "kept": F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))}), "vector-classes")
    for path in (rows_path, unique_path, linked_path):
        remove_scratch(spark, path)
    return out


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
