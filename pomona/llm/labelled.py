"""Labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A row's fold: the crc32 of its key's text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    max_rows: int) -> DataFrame:
    """Texts and labels of at most ``max_rows`` labelled documents outside the held-out fold.

    The rows are picked by a hash of ``doc_id``, so the choice is even and
    repeatable. Rows without a label are left out; a document labelled twice
    takes its larger label. Only the picked ids, never more than ``max_rows``,
    are broadcast to the scan of the documents.
    """
    usable = (labels.where((fold("doc_id", folds) != held_out) & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label")))
    share = min(1.0, max_rows / max(1, usable.count()))  # thin out before the one task that orders the rest
    picked = (usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
