"""Benchmark decontamination by winnowing.

Both sides keep the smallest k-gram hash of every window of consecutive
k-grams. Two texts that share ``WINDOW`` words therefore always share a kept
fingerprint, which a join finds; the hit is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.words import ALPHANUMERIC, ngram_hashes, split_words, text_slices
from pomona.session import bound_text_batches, broadcast_if_small, remove_scratch, ship_package, write_scratch

WINDOW = 13  # words
GRAM = 5
_SPAN = WINDOW - GRAM + 1  # k-grams in a window
_REACH = np.arange(GRAM - WINDOW, WINDOW)  # words around a k-gram that windows holding it can touch
_FILTER_BITS = 23  # the broadcast filter takes 1 MB however large the benchmark
_HIT = "hash bigint, size int, position bigint, context binary"


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:len(out) - step], out[step:])
        done += step
    return out


def kept_grams(grams: np.ndarray) -> np.ndarray:
    """Positions of k-grams that are the smallest of some window (of all, if fewer than one window)."""
    if len(grams) < _SPAN:
        return np.arange(len(grams))
    least = _slide(grams, _SPAN, np.minimum)
    padded = np.concatenate([np.zeros(_SPAN - 1, np.uint64), least, np.zeros(_SPAN - 1, np.uint64)])
    return np.flatnonzero(_slide(padded, _SPAN, np.maximum) == grams)


def _sized(grams: np.ndarray, size: int) -> np.ndarray:
    return grams ^ np.uint64(size * 0x9E3779B97F4A7C15 % 2**64)


def _found(words, begin: np.ndarray, end: np.ndarray, sizes: list[int], passes, outside: int):
    """Fingerprints of all texts that ``passes`` lets through: text, hash, size, position, context."""
    h, out = words.hashes, []
    text_of = np.repeat(np.arange(len(begin)), end - begin)
    for size in sizes:
        gram = GRAM if size == WINDOW else size
        grams = _sized(ngram_hashes(h, gram), size)
        at = kept_grams(grams) if size == WINDOW else np.arange(len(grams))
        at = at[passes(grams[at])]
        text = text_of[at]
        inside = at + gram <= end[text]
        at, text = at[inside], text[inside]
        near = at[:, None] + _REACH[None, :]
        known = (near >= begin[text][:, None]) & (near < end[text][:, None]) & (size == WINDOW)
        context = np.where(known, h[np.clip(near, 0, max(0, len(h) - 1))] if len(h) else 0, np.uint64(outside))
        out.append((text, grams[at], np.full(len(at), size, np.int32), at - begin[text], context))
    return [np.concatenate(c) for c in zip(*out)]


def _hit_array(hashes, sizes, positions, context) -> pa.StructArray:
    width = len(_REACH) * 8
    raw = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(hashes), [None, pa.py_buffer(np.ascontiguousarray(context).tobytes())]).cast(pa.binary())
    return pa.StructArray.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array(sizes), pa.array(positions.astype(np.int64)), raw],
        names=["hash", "size", "position", "context"])


def _item_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        words = split_words(part.column("text"), ALPHANUMERIC)
        for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
            if a == b:
                continue
            one = type(words).__new__(type(words))
            one.hashes = words.hashes[a:b]
            _, *found = _found(one, np.zeros(1, np.int64), np.array([b - a]), [min(WINDOW, int(b - a))],
                               lambda g: np.ones(len(g), bool), outside=1)
            hits = _hit_array(*found)
            yield pa.RecordBatch.from_arrays([pa.repeat(part.column("item_id")[i], len(hits)), *hits.flatten()],
                                             names=["item_id", "hash", "size", "position", "context"])


def _scan(bits: bytes, sizes: list[int]):
    table = np.frombuffer(bits, np.uint8)

    def passes(grams: np.ndarray) -> np.ndarray:
        x = (grams & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)
        return (table[x >> 3] >> (x & 7).astype(np.uint8)) & 1 == 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"), ALPHANUMERIC)
            begin, end = words.offsets[:-1], words.offsets[1:]
            text, *found = _found(words, begin, end, sizes, passes, outside=0)
            order = np.argsort(text, kind="stable")
            offsets = np.searchsorted(text[order], np.arange(part.num_rows + 1)).astype(np.int32)
            hits = pa.ListArray.from_arrays(pa.array(offsets), _hit_array(*(c[order] for c in found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + part.num_rows)), part.column("doc_id"), pa.array(words.counts), hits],
                names=["row", "doc_id", "n_words", "hits"])
            row += part.num_rows
    return scan


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grow each joined fingerprint over equal words on both sides; keep runs that fill a window."""
    width, left = len(_REACH), WINDOW - GRAM
    for batch in batches:
        if not batch.num_rows:
            continue
        size, at = batch.column("size").to_numpy(), batch.column("position").to_numpy()
        mine, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, width)
                        for c in ("context", "item_context"))
        equal = mine == theirs
        before = np.cumprod(equal[:, left - 1::-1], axis=1).sum(axis=1)
        after = np.cumprod(equal[:, left + GRAM:], axis=1).sum(axis=1)
        whole = equal[:, left:left + GRAM].all(axis=1) & (before + GRAM + after >= WINDOW)
        short = size < WINDOW
        start = np.where(short, at, at - before)
        stop = np.where(short, at + size, at + GRAM + after)
        keep = pa.array(whole | short)
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("item_id"), pa.array(start), pa.array(stop)],
                                         names=["row", "item_id", "start", "stop"]).filter(keep)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find every run of benchmark words in the documents.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Words are runs of ASCII letters (case
    ignored), digits and non-ASCII characters. A run counts if it holds 13
    consecutive words of an item, or all words of a shorter item.

    Returns two tables: one row per document row (``row``, ``doc_id``,
    ``n_words``), and the spans (``row``, ``item_id``, ``start``, ``stop`` in
    words). Null or empty texts have no words and no spans; repeated rows are
    searched separately; empty tables give empty results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bound_text_batches(spark)
    items = benchmark.select("item_id", "text")
    kind = items.schema["item_id"].dataType.simpleString()
    prints, _ = write_scratch(items.mapInArrow(_item_fingerprints, f"item_id {kind}, {_HIT}").distinct(), "fingerprints")
    sizes = sorted(r[0] for r in prints.select("size").distinct().collect())  # at most 13 values
    bit = F.col("hash").bitwiseAND((1 << _FILTER_BITS) - 1) + 1
    bits = bytearray((1 << _FILTER_BITS) // 8)
    for bucket, part in (prints.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)))
                         .collect()):  # at most 256 rows of 4 KB
        bits[(bucket - 1) * 4096:bucket * 4096] = part

    texts = docs.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    scanned, _ = write_scratch(texts.mapInArrow(
        _scan(bytes(bits), sizes or [WINDOW]),
        f"row bigint, doc_id {kind}, n_words bigint, hits array<struct<{_HIT.replace(' ', ':').replace(',:', ',')}>>"), "scanned")
    theirs = prints.select("item_id", "hash", "size", F.col("context").alias("item_context"))
    met = (scanned.where(F.size("hits") > 0).select("row", F.inline("hits"))
           .join(broadcast_if_small(theirs), ["hash", "size"]))
    spans = met.mapInArrow(_extend, f"row bigint, item_id {items.schema['item_id'].dataType.simpleString()}, start bigint, stop bigint")
    return scanned.select("row", "doc_id", "n_words"), write_scratch(spans.distinct(), "spans")[0]


def contamination(docs: DataFrame, benchmark: DataFrame, least_share: int = 20) -> DataFrame:
    """Benchmark overlap per document row.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a found span),
    ``item_ids`` (sorted strings) and ``contaminated``: whether the hit words
    are at least one in ``least_share``. See :func:`benchmark_overlap`.
    """
    rows, spans = benchmark_overlap(docs, benchmark)
    from pyspark.sql import Window

    before = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    covered = (spans.select("row", "start", "stop").distinct()
               .withColumn("from", F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0))))
               .groupBy("row").agg(F.sum(F.greatest(F.col("stop") - F.col("from"), F.lit(0))).alias("n_hit")))
    items = spans.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    out = rows.join(covered, "row", "left").join(items, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    return out.withColumn("contaminated", F.expr(f"n_hit > 0 AND {least_share} * n_hit >= n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the whole ``documents`` table with the whole ``benchmark`` table."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
