"""Whole texts reach the Python workers in batches of bounded size."""

import pyarrow as pa
from pyspark.sql import functions as F

from pomona.llm import language


def test_long_texts_are_sent_a_few_at_a_time(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("many words "), 1000).alias("text"),
                                             F.lit("en").alias("lang"))
    assert language.fit_profiles(docs)["en"]

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    assert docs.select("text").mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 6e6
