"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps
itself, unchanged; the last one returns packed token sequences. Every stage's
result is written as Parquet to the shared checkpoint folder and read again, so a
lost executor costs at most one stage. Rows equal in id and text share one
decision; null texts go with the first stage, which finds no language in them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.language import UNKNOWN, fit_profiles, identify
from pomona.llm.minhash import near_duplicate_classes
from pomona.llm.packing import pack, token_pieces
from pomona.llm.quality import fit_quality, score_quality
from pomona.llm.winnowing import contamination
from pomona.session import broadcast_if_small, write_and_reload

_KEY = "_document_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents under a key of id and text, so that repeated and null ids are told apart."""
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose key (``doc_id`` of ``rejected``) was rejected."""
    keys = write_and_reload(rejected.select(F.col("doc_id").alias(_KEY)).distinct(), "rejected")
    return docs.withColumn(_KEY, F.xxhash64("doc_id", "text")).join(broadcast_if_small(keys), _KEY, "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told; texts without a letter go."""
    return _without(docs, identify(_keyed(docs), fit_profiles(docs)).where(F.col("lang_pred") == UNKNOWN))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality model, fitted on the labelled ones, accepts."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(docs, labels, "quality", folds=3, held_out=1, metadata=["n_chars"])
    return _without(docs, score_quality(_keyed(docs), model, ["n_chars"]).where("score < 0.5"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (four fifths of their shingles shared).

    It is the one with the smallest id; null ids come last. Of rows equal in id and text one stays.
    """
    classes = near_duplicate_classes(_keyed(docs), threshold=80).withColumnRenamed("doc_id", _KEY)
    groups = write_and_reload(classes.where("NOT kept").select("component_id").distinct(), "groups")
    grouped = write_and_reload(
        classes.join(broadcast_if_small(groups), "component_id", "left_semi").select(_KEY, "component_id").distinct(), "grouped")
    named = docs.select("doc_id", F.xxhash64("doc_id", "text").alias(_KEY)).join(broadcast_if_small(grouped), _KEY)
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", _KEY)).alias("first"))
    kept = write_and_reload(first.select(f"first.{_KEY}"), "first")
    left = _without(docs, grouped.join(broadcast_if_small(kept), _KEY, "left_anti").withColumnRenamed(_KEY, "doc_id"))

    left = left.withColumn(_KEY, F.xxhash64("doc_id", "text"))
    repeated = write_and_reload(left.groupBy(_KEY).count().where("count > 1").select(_KEY), "repeated")
    if repeated.isEmpty():
        return left.select(*docs.columns)
    repeated = broadcast_if_small(repeated)
    again = left.join(repeated, _KEY, "left_semi").dropDuplicates([_KEY])
    return left.join(repeated, _KEY, "left_anti").select(*docs.columns).union(again.select(*docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents of which less than a twentieth of the words come from benchmark items."""
    return _without(docs, contamination(_keyed(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")).where("contaminated"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into full sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, tokenizer, end=0, by_word=True))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
