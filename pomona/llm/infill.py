"""Rearranging texts so that a model learns to fill in their middle.

Cuts are drawn in characters, texts are stored as UTF-8. An index over the
boundaries of all characters turns one into the other: straight segments predict a
boundary's byte offset within a fixed error, and one stored byte each corrects it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.words import return_memory, text_slices, utf8
from pomona.session import ship_package

SENTINELS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle
ERROR = 126
_AT_ONCE = 1 << 14


class BoundaryIndex:
    """Byte offsets of character boundaries, by rank.

    ``starts``, ``offsets`` and ``slopes`` describe the segments, each as long as one line stays
    within ``ERROR`` bytes of all its boundaries; ``residuals`` holds what is left, one byte a boundary.
    """

    def __init__(self, boundaries: np.ndarray):
        starts, slopes, at = [], [], 0
        while at < len(boundaries):
            low, high, stop = -np.inf, np.inf, at + 1
            while stop < len(boundaries):  # the slopes that fit all boundaries so far narrow with each one
                part = boundaries[stop:stop + _AT_ONCE] - boundaries[at]
                run = np.arange(stop - at, stop - at + len(part))
                lows = np.maximum(low, np.maximum.accumulate((part - ERROR) / run))
                highs = np.minimum(high, np.minimum.accumulate((part + ERROR) / run))
                fits = int(np.argmax(lows > highs)) if lows[-1] > highs[-1] else len(part)
                if fits:
                    low, high, stop = lows[fits - 1], highs[fits - 1], stop + fits
                if fits < len(part):
                    break
            starts.append(at)
            slopes.append((low + high) / 2 if stop > at + 1 else 0.0)
            at = stop
        self.starts, self.slopes = np.array(starts, np.int64), np.array(slopes)
        self.offsets = boundaries[self.starts]
        self.residuals = (boundaries - self._predict(np.arange(len(boundaries)))).astype(np.int8)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, side="right") - 1
        return self.offsets[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """Exact byte offsets of the boundaries with these ranks."""
        return self._predict(ranks) + self.residuals[ranks]


def _draws(seed: int, names: list) -> np.ndarray:
    """Four 32-bit numbers per document, from its id alone."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if n is None else n}".encode()).digest()[:16] for n in names)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def _check_sentinels(sentinels: tuple[str, str, str]) -> None:
    for a in sentinels:
        for b in sentinels:
            if not a or (a != b and a in b) or any(a[-k:] == b[:k] for k in range(1, len(a))):
                raise ValueError("sentinels must not be empty, overlap or hold one another, or texts can't be restored")


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1,
                   sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Move the middle of each text to its end.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two cuts fall between
    any characters (code points), or at the ends. ``percent`` of the texts are rearranged, of these
    ``suffix_first`` percent begin with the suffix (``spm``), the others with the prefix (``psm``).
    Empty and null texts and those that hold a sentinel stay as they are (``plain``). All choices follow
    from ``seed`` and ``doc_id``, a null id counting as an empty one, so repeated rows give equal
    results.

    Returns one row per row: ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. :func:`restored_text` undoes it.
    """
    ship_package(docs.sparkSession)
    _check_sentinels(sentinels)
    marks = [s.encode() for s in sentinels]
    reserved = re.compile(b"|".join(map(re.escape, marks)))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 1 << 21):
            data, ends = utf8(part.column("text"))
            boundaries = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            index = BoundaryIndex(boundaries)
            first = np.searchsorted(boundaries, ends)
            n = np.diff(first)
            draws = _draws(seed, part.column("doc_id").to_pylist())
            a, b = draws[:, 0] % (n + 1), draws[:, 1] % (n + 1)
            one, two = np.minimum(a, b), np.maximum(a, b)
            plain = (n == 0) | (draws[:, 2] % 100 >= percent)
            raw = data.tobytes()
            for found in reserved.finditer(raw):
                doc = np.searchsorted(ends, found.start(), side="right") - 1
                plain[doc] |= found.end() <= ends[doc + 1]
            turned = draws[:, 3] % 100 < suffix_first
            x, y = index.find(first[:-1] + one), index.find(first[:-1] + two)
            out = []
            for start, i, j, end, same, spm in zip(ends[:-1].tolist(), x.tolist(), y.tolist(), ends[1:].tolist(), plain, turned):
                if same:
                    out.append(raw[start:end])
                elif spm:
                    out.append(b"".join((marks[1], raw[j:end], marks[0], raw[start:i], marks[2], raw[i:j])))
                else:
                    out.append(b"".join((marks[0], raw[start:i], marks[1], raw[j:end], marks[2], raw[i:j])))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n), pa.array(np.where(plain, "plain", np.where(turned, "spm", "psm"))),
                 pa.array(one, mask=plain), pa.array(two - one, mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
        return_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rearrange, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored_text(output: str = "output", form: str = "form", sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its ``output`` and ``form`` columns alone."""
    parts = F.split(output, "|".join(re.sub(r"(\W)", r"\\\1", s) for s in sentinels), -1)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange the whole ``documents`` table, with a SHA-256 of each result and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(), 256).alias("restored_sha256"))


INFILLING_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n, sha256('1:' || coalesce(doc_id::VARCHAR, '')) AS h
    FROM documents),
numbers AS (
    SELECT *, ('0x' || h[1:8])::BIGINT % (n + 1) AS a, ('0x' || h[9:16])::BIGINT % (n + 1) AS b,
           ('0x' || h[17:24])::BIGINT % 100 AS c, ('0x' || h[25:32])::BIGINT % 100 AS d
    FROM drawn),
formed AS (
    SELECT doc_id, text, n, least(a, b) AS one, greatest(a, b) AS two,
           CASE WHEN n = 0 OR c >= 90 OR regexp_matches(text, '<[PSM]>') THEN 'plain' WHEN d < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM numbers),
cut AS (
    SELECT *, substring(text, 1, one) AS prefix, substring(text, one + 1, two - one) AS middle, substring(text, two + 1) AS suffix
    FROM formed)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN one END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN two - one END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM cut
"""
