"""Connected components and blockwise comparison of groups, as Spark jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.session import broadcast_if_small, remove_scratch, write_scratch


HUB_EDGES = 1000  # neighbours from which a node's edges stay where they are
MAX_HUBS = 500_000  # most hubs ever broadcast (12 MB)


def _join_least(edges: DataFrame, least: DataFrame, hub_edges: int) -> DataFrame:
    """Join ``least`` (``a``, ``m``, ``n`` edges) to ``edges`` by ``a`` without gathering any hub's edges.

    Nodes with more than ``hub_edges`` edges are broadcast; only the edges of the others are shuffled.
    """
    hubs = least.where(F.col("n") > hub_edges)
    if hubs.isEmpty():
        return edges.join(least.select("a", "m"), "a")
    marked = edges.join(F.broadcast(hubs.select("a", F.col("m").alias("hub"))), "a", "left")
    return (marked.where("hub IS NOT NULL").withColumnRenamed("hub", "m")
            .union(marked.where("hub IS NULL").drop("hub").join(least.select("a", "m"), "a")))


def connected_components(edges: DataFrame, hub_edges: int = HUB_EDGES) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has two bigint columns, ``a`` and ``b``; repeated edges, loops and
    either direction are fine. Returns ``node``, ``component`` for the nodes
    that have an edge to another node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself to
    the smallest. Smallest neighbours are found by aggregation, with partial
    results per task. They return to the edges by a shuffled join, except for
    nodes with more than ``hub_edges`` edges: those are few (of E edges at most
    2E / hub_edges, and the limit rises with E to keep them below MAX_HUBS), so
    they are broadcast, and a node with millions of neighbours never gathers in
    one task. The smallest neighbours and the edges are written to the shared
    checkpoint folder after every step: each is used several times by the next,
    and planned as one query they would be repeated in its plan, which the
    driver has to hold.
    """
    spark = edges.sparkSession
    table, path = write_scratch(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before, count = None, table.count()
    while True:
        limit = max(hub_edges, 2 * count // MAX_HUBS)
        both = table.union(table.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least, least_path = write_scratch(
            both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count("*").alias("n")), "least")
        larger, larger_path = write_scratch(
            _join_least(both, least, limit).where("b > a AND b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")), "larger")
        nearest, nearest_path = write_scratch(larger.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), "least")
        smaller = (_join_least(larger, nearest, limit).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .union(nearest.select("a", F.col("m").alias("b"))).distinct())
        new, new_path = write_scratch(smaller, "edges")
        for used in (path, least_path, larger_path, nearest_path):
            remove_scratch(spark, used)
        table, path = new, new_path
        state = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, count = state, state[0]
    roots = table.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return table.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def block_pairs(rows: DataFrame, group: list[str], weight: str, max_rows: int, max_weight: int) -> DataFrame:
    """Deal each group out in blocks so that every pair of its rows meets once.

    A group is cut by a hash of ``id`` into blocks of about ``max_rows`` rows and
    ``max_weight`` total ``weight``. Returns ``rows`` with ``block``, ``block_a``
    and ``block_b``; all rows with equal ``group``, block_a and block_b are to be
    compared, block_a against block_b (or within, when equal). Groups of any
    size therefore spread over many tasks of bounded size. Only the list of groups
    that need several blocks is joined, so a hot group's rows stay where they are
    until they are dealt. ``group`` columns hold no nulls.
    """
    sizes = rows.groupBy(*group).agg(
        F.greatest(F.ceil(F.count("*") / max_rows), F.ceil(F.sum(weight) / max_weight)).cast("int").alias("blocks"))
    dealt = (rows.join(broadcast_if_small(sizes.where("blocks > 1")), group, "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"block_a": F.least("block", "other"), "block_b": F.greatest("block", "other")})
            .drop("other", "blocks"))


def forest(linked: np.ndarray) -> np.ndarray:
    """Label the nodes of a boolean adjacency matrix with their component's smallest index."""
    n = len(linked)
    label = np.arange(n)
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], n).min(axis=1, initial=n))
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
