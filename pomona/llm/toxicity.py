"""Toxicity by gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.labelled import fold, labelled_sample
from pomona.llm.words import byte_class_counts, hash_words, segment_sums, split_words, text_slices
from pomona.session import remove_scratch, ship_package, write_scratch

MAX_TRAINING_ROWS = 20_000
MAX_LEXICON = 500  # learned words

# Common insults, as a start for small training sets; more are learned from the labels.
INSULTS = ["bastard", "clown", "coward", "creep", "disgusting", "dumb", "fool", "freak", "garbage", "idiot", "idiotic",
           "imbecile", "jerk", "loser", "moron", "moronic", "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin",
           "worthless", "abruti", "connard", "crétin", "débile", "imbécile", "arschloch", "blödmann", "dummkopf", "trottel",
           "basura", "cabrón", "estúpido", "gilipollas", "idiota"]
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "tu", "toi", "ton", "ta", "tes", "vous", "votre", "vos",
                 "du", "dich", "dir", "dein", "deine", "ihr", "euch", "usted", "ustedes", "te", "ti", "tus", "vosotros"]
NEAR = 5  # words between an insult and a second-person word

# Signs written in place of letters.
_DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "l"}


def _word_byte(b: int) -> int:
    c = chr(b).lower() if b < 128 else ""
    return b if b >= 128 else ord(c) if c.isalpha() else 32


PLAIN = bytes(_word_byte(b) for b in range(256))
UNMASKED = bytes(ord(_DISGUISES[chr(b)]) if chr(b) in _DISGUISES else PLAIN[b] for b in range(256))
_UPPER, _LETTER, _DIGIT, _BLANK, _EXCLAIM, _MARK, _SYMBOL = range(7)
_KINDS = bytes(_UPPER if 65 <= b <= 90 else _LETTER if b >= 128 or 97 <= b <= 122 else _DIGIT if 48 <= b <= 57
               else _BLANK if b <= 32 else _EXCLAIM if b == 33 else _MARK if chr(b) in ".,;:?'\"-()" else _SYMBOL
               for b in range(256))


def toxicity_features(texts: pa.Array, lexicon: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Dense features per text; ``lexicon`` holds sorted word hashes, ``weights`` their log odds."""
    pronouns = np.sort(hash_words(SECOND_PERSON))
    words = split_words(texts, PLAIN)
    at = np.minimum(np.searchsorted(lexicon, words.hashes), len(lexicon) - 1)
    insult = lexicon[at] == words.hashes
    weight = np.where(insult, weights[at], 0.0)
    second = np.isin(words.hashes, pronouns)
    near = np.zeros(len(insult), np.int64)
    where = np.flatnonzero(insult)
    if len(where):
        text = np.searchsorted(words.offsets, where, side="right") - 1
        seen = np.concatenate([[0], np.cumsum(second)])
        low, high = np.maximum(where - NEAR, words.offsets[text]), np.minimum(where + NEAR + 1, words.offsets[text + 1])
        near[where] = seen[high] - seen[low]
    bare = split_words(texts, UNMASKED)
    found = lexicon[np.minimum(np.searchsorted(lexicon, bare.hashes), len(lexicon) - 1)] == bare.hashes
    size = np.maximum(words.counts, 1)
    hits, strength = segment_sums(insult.astype(np.int64), words.offsets), segment_sums(weight, words.offsets)
    hidden = np.maximum(segment_sums(found.astype(np.int64), bare.offsets) - hits, 0)
    signs = byte_class_counts(texts, _KINDS, 7).astype(np.float64)
    letters = np.maximum(signs[:, _UPPER] + signs[:, _LETTER], 1)
    total = np.maximum(signs.sum(axis=1), 1)
    return np.column_stack([
        hits, hits / size, strength, strength / size, segment_sums(near, words.offsets),
        segment_sums(second.astype(np.int64), words.offsets) / size, hidden, hidden / size, signs[:, _UPPER] / letters,
        signs[:, _EXCLAIM] / total, signs[:, _MARK] / total, signs[:, _SYMBOL] / total, signs[:, _DIGIT] / total,
        np.log1p(words.counts)])


def learn_lexicon(sample: DataFrame, max_words: int = MAX_LEXICON) -> tuple[np.ndarray, np.ndarray]:
    """Words far more frequent in toxic documents, with their log odds, added to the insults above.

    ``sample`` has ``text`` and ``label``. A word needs eight toxic documents and
    a share of toxic documents well beyond chance.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"), PLAIN)
            text = np.repeat(np.arange(part.num_rows), words.counts)
            order = np.lexsort((words.hashes, text))
            h, text = words.hashes[order], text[order]
            new = np.ones(len(h), bool)
            new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
            toxic = part.column("label").to_numpy()[text[new]]
            word, inverse = np.unique(h[new], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word.view(np.int64)), pa.array(np.bincount(inverse, toxic, len(word))),
                 pa.array(np.bincount(inverse, minlength=len(word)).astype(np.float64))], names=["word", "toxic", "n"])

    share = max(1e-6, sample.agg(F.avg("label")).first()[0] or 0.0)
    odds = F.log((F.col("toxic") + 0.5) / (F.col("n") - F.col("toxic") + 0.5)) - float(np.log(share / max(1e-6, 1 - share)))
    surprise = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1e-9)
    rows = (sample.mapInArrow(count, "word bigint, toxic double, n double").groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
            .where((F.col("toxic") >= 8) & (surprise >= 7) & (F.col("toxic") >= 0.7 * F.col("n")))
            .orderBy(F.desc(surprise), "word").limit(max_words).select("word", odds.alias("odds")).collect())
    known = dict(zip(hash_words(INSULTS).tolist(), [3.0] * len(INSULTS)))
    known.update((int(r["word"]) % 2**64, float(r["odds"])) for r in rows)
    words = np.array(sorted(known), np.uint64)
    return words, np.array([known[int(w)] for w in words])


class ToxicityModel:
    """The lexicon, the trees and the calibration of their margins."""

    def __init__(self, lexicon, weights, trees, calibration, share):
        self.lexicon, self.weights, self.trees, self.calibration, self.share = lexicon, weights, trees, calibration, share

    def features(self, rows: DataFrame, *keep: str) -> DataFrame:
        lexicon, weights = self.lexicon, self.weights

        def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, "text"):
                x = toxicity_features(part.column("text"), lexicon, weights)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), lists], names=[*keep, "features"])

        kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
        return (rows.select("text", *keep).mapInArrow(compute, f"{kinds}, features array<double>")
                .withColumn("features", array_to_vector("features")))

    def margins(self, features: DataFrame) -> DataFrame:
        return self.trees.transform(features).withColumn("margin", vector_to_array("rawPrediction")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """Returns ``doc_id`` and ``score`` (0 to 1, higher is more toxic); null texts count as empty."""
        features = self.features(docs.select("doc_id", "text"), "doc_id")
        if self.trees is None:
            return features.select("doc_id", F.lit(self.share).alias("score"))
        return self.calibration.transform(self.margins(features)).select("doc_id", F.col("calibrated").alias("score"))


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit on ``sample`` (``doc_id``, ``text``, ``label`` 0 or 1), which should be bounded.

    Without both labels in the sample, every document gets the share of toxic ones.
    """
    spark = sample.sparkSession
    ship_package(spark)
    rows, rows_path = write_scratch(sample.select("doc_id", "text", "label"), "toxicity-sample")
    share = float(rows.agg(F.avg("label")).first()[0] or 0.0)
    lexicon, weights = learn_lexicon(rows)
    model = ToxicityModel(lexicon, weights, None, None, share)
    if 0 < share < 1:
        table, path = write_scratch(model.features(rows, "label").coalesce(4), "toxicity-features")
        leaf = max(15, table.count() // 100)  # a few wrongly labelled copies don't make a leaf
        model.trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, minInstancesPerNode=leaf, maxBins=32, seed=1).fit(table)
        model.calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated").fit(
            model.margins(table).select("margin", "label"))
        remove_scratch(spark, path)
    remove_scratch(spark, rows_path)
    return model


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels.toxic``.

    A quarter of the documents, by crc32 of the id, is held out from training;
    at most ``MAX_TRAINING_ROWS`` labelled documents of the rest are used.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", 4, 2, MAX_TRAINING_ROWS))
    return model.score(docs).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                                    (F.col("score") >= 0.3).cast("int").alias("predicted"))
