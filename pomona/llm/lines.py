"""Removing lines that earlier documents already hold.

The keys of all lines seen so far are kept in sorted runs on levels. Each batch of
documents is merged with the runs, adds the keys they lack as a run of its own, and
as soon as a level has several runs they are merged into one of the next level.
Everything is Spark SQL: no Python runs beside the rows.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.session import DEFAULT_BROADCAST_ROWS, remove_scratch, scratch_path, write_scratch

MIN_CHARS = 10
WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Keys that take more than this share of all lines are joined by broadcast, so there are at most as many as 1 / share.
HOT_SHARE = 1e-4
_LAST_ID = 2**63 - 1


class SortedRuns:
    """Line keys with the smallest document that holds each, in runs sorted and bucketed by key.

    A key lies in one run only. Runs are tables bucketed alike, so joining a batch
    with them moves and sorts the batch alone. Call :meth:`close` when done.
    """

    def __init__(self, spark: SparkSession, fan_in: int = 2):
        self.spark, self.fan_in = spark, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[tuple[str, str]]] = [[]]

    def _write(self, keys: DataFrame) -> tuple[str, str]:
        name, path = f"line_run_{uuid.uuid4().hex}", scratch_path(self.spark, "line-run")
        (keys.repartition(self.buckets, "key").write.format("parquet").option("path", path)
         .bucketBy(self.buckets, "key").sortBy("key").saveAsTable(name))
        return name, path

    def _drop(self, run: tuple[str, str]) -> None:
        self.spark.sql(f"DROP TABLE {run[0]}")
        remove_scratch(self.spark, run[1])

    def _keys(self, run: tuple[str, str]) -> DataFrame:
        return self.spark.table(run[0]).where("earlier IS NULL").select("key", "first")

    @contextmanager
    def _sorted_scans(self):
        """Let Spark use the order of the runs' files, one per bucket, in merge joins."""
        setting = "spark.sql.legacy.bucketedTableScan.outputOrdering"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "true")
        try:
            yield
        finally:
            self.spark.conf.set(setting, before)

    def compare(self, found: DataFrame) -> DataFrame:
        """Look up a batch's keys in all runs: ``earlier`` is the document of an earlier batch that holds the key, or null."""
        earlier = []
        for i, run in enumerate(run for level in self.levels for run in level):
            keys = self._keys(run).withColumnRenamed("first", f"_{i}")
            found = found.join(keys.hint("merge"), "key", "left")
            earlier.append(F.col(f"_{i}"))
        return found.select("key", "first", "last", "lines",
                            (F.coalesce(*earlier) if earlier else F.lit(None).cast("bigint")).alias("earlier"))

    def add(self, found: DataFrame) -> DataFrame:
        """Compare a batch with the runs and add its new keys; returns the compared keys.

        ``found`` has one row per ``key`` with ``first`` and ``last``, the smallest and largest
        document that hold it, and ``lines``, their number. Batches come in ascending order.
        """
        with self._sorted_scans():
            run = self._write(self.compare(found))
        self.levels[0].append(run)
        repeated = self.spark.table(run[0]).where("earlier IS NOT NULL OR last > first")
        # what the batch says about repeated keys outlives the run
        return write_scratch(repeated.select("key", F.coalesce("earlier", "first").alias("first"), "lines"), "repeated-lines")[0]

    def compact(self) -> None:
        """Merge the runs of every full level into one of the next."""
        for i, level in enumerate(self.levels):
            if len(level) < self.fan_in:
                break
            keys = self._keys(level[0])
            for run in level[1:]:
                keys = keys.union(self._keys(run))
            if i + 1 == len(self.levels):
                self.levels.append([])
            self.levels[i + 1].append(self._write(keys.withColumn("earlier", F.lit(None).cast("bigint"))))
            for run in level:
                self._drop(run)
            self.levels[i] = []

    def close(self) -> None:
        for level in self.levels:
            for run in level:
                self._drop(run)
        self.levels = [[]]


def _lines(text: str) -> str:
    return f"split(coalesce({text}, ''), '\\n', -1)"


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The lines that count, one row each: ``doc``, ``text_hash``, ``line`` (from 0) and ``key``.

    The key is a 128-bit hash of the line without white space around it and with A-Z
    lower-cased. Lines with fewer than ``min_chars`` code points left are no rows.
    """
    lower = F.translate("text", UPPER, LOWER)  # once per text, not per line
    rows = docs.select(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc"), F.xxhash64("text").alias("text_hash"),
                       F.posexplode(F.split(lower, "\n", -1)).alias("line", "found"))
    bare = rows.withColumn("found", F.btrim("found", F.lit(WHITE))).where(F.length("found") >= min_chars)
    return bare.select("doc", "text_hash", "line", F.unhex(F.md5("found")).alias("key"))


def repeated_keys(lines: DataFrame, batches: int = 4, fan_in: int = 2) -> DataFrame:
    """Keys of :func:`line_keys` that several documents hold: ``key``, the smallest such ``first``, and ``lines``.

    The documents are dealt by id into ``batches`` that meet the sorted runs one after the other.
    """
    spark = lines.sparkSession
    cuts = lines.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    runs, repeated = SortedRuns(spark, fan_in), None
    for low, high in zip(edges, edges[1:]):
        batch = lines if low is None else lines.where(F.col("doc") > low)
        batch = batch if high is None else batch.where(F.col("doc") <= high)
        runs.compact()
        again = runs.add(batch.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last"),
                                                  F.count("*").alias("lines")))
        repeated = again if repeated is None else repeated.union(again)
    runs.close()
    return write_scratch(repeated.groupBy("key").agg(F.min("first").alias("first"), F.sum("lines").alias("lines")), "repeated-keys")[0]


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = 4, fan_in: int = 2) -> DataFrame:
    """Drop every line whose key an earlier document holds.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored. Lines end at \\n
    and count as equal by the key of :func:`line_keys`; of several documents that hold a key
    only the one with the smallest id keeps its lines, all of them. Returns one row per row:
    ``doc_id``, ``text`` (the lines left, joined by \\n), ``n_lines`` (before) and ``n_dropped``.

    Null and empty texts are one empty line. Rows with equal ids are one document, so they
    drop nothing of each other; a null id counts as the largest. An empty table stays empty.

    Very frequent lines are looked up by broadcast (at most 1 / ``HOT_SHARE`` keys), so the join
    that moves lines by key meets none that fills a task.
    """
    lines, lines_path = write_scratch(line_keys(docs, min_chars), "line-keys")
    repeated = repeated_keys(lines, batches, fan_in)
    bound = max(1, int(lines.count() * HOT_SHARE))
    hot = F.broadcast(repeated.where(F.col("lines") > bound).select("key", F.col("first").alias("hot_first")))
    looked = lines.join(hot, "key", "left")
    dropped = looked.where("doc > hot_first").select("doc", "text_hash", "line").union(
        looked.where("hot_first IS NULL").join(repeated.where(F.col("lines") <= bound), "key")
        .where("doc > first").select("doc", "text_hash", "line"))
    lists, _ = write_scratch(dropped.distinct().groupBy("doc", "text_hash").agg(F.collect_list("line").alias("gone")), "dropped-lines")
    remove_scratch(docs.sparkSession, lines_path)

    total = lists.agg(F.sum(F.size("gone"))).first()[0] or 0
    # texts are hashed past their short lists, without a sort
    lists = F.broadcast(lists) if total <= DEFAULT_BROADCAST_ROWS else lists.hint("shuffle_hash")
    named = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc"), F.xxhash64("text").alias("text_hash"))
    split = named.join(lists, ["doc", "text_hash"], "left").withColumn("all", F.expr(_lines("text")))
    left = F.expr("array_join(transform(array_except(sequence(0, size(all) - 1), gone), i -> all[i]), '\\n')")
    return split.select("doc_id", F.when(F.col("gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(left).alias("text"),
                        F.size("all").cast("bigint").alias("n_lines"),
                        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated lines from the whole ``documents`` table, with a SHA-256 of what each document keeps."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


REPEATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS n
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
repeated AS (
    SELECT key, min(doc_id) AS first FROM keyed
    WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) > 1),
marked AS (
    SELECT doc_id, line, n, first IS NOT NULL AND doc_id > first AS gone FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
