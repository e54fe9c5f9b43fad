"""Language identification by rank-order profiles.

A language's profile is its most frequent character n-grams in order. A
document's own most frequent n-grams are compared to each profile by
out-of-place distance: how far each n-gram's rank is from its rank there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.llm.labelled import fold
from pomona.llm.words import text_slices
from pomona.session import bound_text_batches, ship_package

PROFILE = 300  # n-grams compared
UNKNOWN = "und"
_BITS = 20  # n-grams are hashed to this many bits
_MAX_TEXTS = 4096  # texts in a slice, so that (text, n-gram) fits 32 bits
_CUT = "\ud800"  # a lone surrogate, which no valid text holds, parts the texts of a slice


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of one to three letters: (text << 20 | hash) values, and which texts have letters.

    Letters are lower-cased; each word is padded with a blank on both sides.
    """
    joined = _CUT.join(t or "" for t in texts).lower() + _CUT
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[code]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one blank after each word
    keep |= code == 0xD800
    text = np.cumsum(code == 0xD800, dtype=np.uint32)[keep]
    code = np.where(letter, code, 0)[keep]
    ends = np.flatnonzero(np.diff(text, prepend=np.uint32(0)))  # the cut itself already counts as the next text
    text[ends] -= 1
    base = text << np.uint32(_BITS)
    blank = code == 0
    m = np.uint32(0x9E3779B1)
    one = code * m
    two = (code[:-1] * np.uint32(31) + code[1:] + np.uint32(0x10000)) * m
    three = ((code[:-2] * np.uint32(961) + code[1:-1] * np.uint32(31) + code[2:]) ^ np.uint32(0x5BD1E995)) * m
    shift = np.uint32(32 - _BITS)
    inside2 = (text[:-1] == text[1:]) & ~(blank[:-1] & blank[1:])
    inside3 = (text[:-2] == text[2:]) & ~blank[1:-1]
    out = np.concatenate([(base | (one >> shift))[~blank], (base[:-1] | (two >> shift))[inside2],
                          (base[:-2] | (three >> shift))[inside3]])
    has = np.zeros(len(texts), bool)
    has[text[~blank]] = True
    return out, has


def _short_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", 1 << 18):
        for at in range(0, part.num_rows, _MAX_TEXTS):
            yield part.slice(at, _MAX_TEXTS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each n-gram per language, summed over a whole task."""
    totals: dict[str, np.ndarray] = {}
    for part in _short_slices(batches):
        grams, _ = ngrams(part.column("text").to_pylist())
        names, code = np.unique(np.array(part.column("lang").to_pylist(), object).astype(str), return_inverse=True)
        of = code[grams >> np.uint32(_BITS)]
        for i, name in enumerate(names):
            mine = grams[of == i] & np.uint32((1 << _BITS) - 1)
            if name not in totals:
                totals[name] = np.zeros(1 << _BITS, np.int64)
            totals[name] += np.bincount(mine, minlength=1 << _BITS)
    for name, total in totals.items():
        gram = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.repeat(name, len(gram)), pa.array(gram), pa.array(total[gram])],
                                         names=["lang", "gram", "n"])


def fit_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """Each language's ``size`` most frequent n-grams, in order, over all rows of ``docs``.

    ``docs`` needs ``text`` and ``lang``; rows without a language are left out.
    """
    ship_package(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    counts = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", F.col("lang").cast("string").alias("lang"))
              .mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {}
    for lang, gram in ranked.where(F.col("rank") <= size).orderBy("lang", "rank").select("lang", "gram").collect():
        profiles.setdefault(lang, []).append(gram)
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """Name the closest profile of every document.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``lang_pred`` and
    ``score``, one less the mean distance as a share of the largest possible.
    Texts that are null or hold no letter are ``und`` with score 0, as is every
    text if no profile was learned. Equal distances go to the first name in
    alphabetical order. Repeated rows are answered each.
    """
    ship_package(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    names = sorted(profiles)
    known = sorted({g for p in profiles.values() for g in p})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << _BITS, len(known), np.int32)
        place[np.array(known, np.int64)] = np.arange(len(known))
        ranks = np.full((len(known) + 1, max(1, len(names))), -1, np.int32)
        for j, name in enumerate(names):
            ranks[place[np.array(profiles[name], np.int64)], j] = np.arange(len(profiles[name]))
        for part in _short_slices(batches):
            grams, has = ngrams(part.column("text").to_pylist())
            grams.sort()
            first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
            count = np.diff(first, append=len(grams))
            grams = grams[first]
            text = (grams >> np.uint32(_BITS)).astype(np.int64)
            # by text, then falling count, then hash
            order = np.argsort((text << 40) | (((1 << 40) - 1) - np.minimum(count, (1 << 40) - 1)), kind="stable")
            begin = np.searchsorted(text, np.arange(part.num_rows + 1))
            rank = np.arange(len(order)) - begin[text]
            top = order[rank < size]
            rank, text = rank[rank < size], text[top]
            theirs = ranks[place[grams[top] & np.uint32((1 << _BITS) - 1)]]
            away = np.where(theirs < 0, size, np.abs(theirs - rank[:, None]))
            total = np.column_stack([np.bincount(text, a, part.num_rows) for a in away.T])
            mean = total / np.maximum(np.bincount(text, minlength=part.num_rows), 1)[:, None] / size
            best = mean.argmin(axis=1)
            has &= bool(names)
            answer = np.where(has, np.array(names or [UNKNOWN], object)[best], UNKNOWN)
            score = np.where(has, 1 - mean[np.arange(len(best)), best], 0.0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(answer, pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of the whole ``documents`` table; a quarter, by crc32 of the id, is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    profiles = fit_profiles(docs.where(fold("doc_id", 4) != 2))
    return identify(docs, profiles).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
