"""Classification metrics from (label, prediction) pairs.

The pairs are first counted per (label, prediction) with a map-side partial
aggregation; every metric is then computed from that confusion table, whose
size is bounded by the square of the class count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(pairs: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(label, prediction, pairs) for every pair that occurs."""
    return pairs.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count("*").alias("pairs"))


def precision_recall(pairs: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Per-class tp, predicted, actual, precision, recall, plus a micro row (class_id null).

    A class appears when it occurs as a label or a prediction; a ratio with a
    zero divisor is null. The micro row has tp = correct pairs and predicted =
    actual = all pairs.
    """
    cm = confusion_matrix(pairs, label, prediction)
    contrib = cm.select(F.explode(F.array(
        F.struct(F.col("label").alias("class_id"),
                 F.when(F.col("label") == F.col("prediction"), F.col("pairs")).otherwise(0)
                 .alias("tp"), F.lit(0).cast("long").alias("predicted"),
                 F.col("pairs").alias("actual")),
        F.struct(F.col("prediction").alias("class_id"), F.lit(0).cast("long").alias("tp"),
                 F.col("pairs").alias("predicted"), F.lit(0).cast("long").alias("actual")),
    )).alias("c")).select("c.*")
    per_class = contrib.groupBy("class_id").agg(
        F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"),
        F.sum("actual").alias("actual"))
    micro = cm.agg(
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("pairs")).otherwise(0)).alias("tp"),
        F.sum("pairs").alias("predicted")).select(
        F.lit(None).cast(per_class.schema["class_id"].dataType).alias("class_id"),
        F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
        F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
        F.coalesce("predicted", F.lit(0)).cast("long").alias("actual"))
    rows = per_class.select("class_id", F.col("tp").cast("long"), F.col("predicted").cast("long"),
                            F.col("actual").cast("long")).unionByName(micro)
    return rows.select("class_id", "tp", "predicted", "actual",
                       F.try_divide(F.col("tp").cast("double"), F.col("predicted")).alias("precision"),
                       F.try_divide(F.col("tp").cast("double"), F.col("actual")).alias("recall"))


def accuracy(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    row = pairs.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).first()
    return float(row["a"]) if row and row["a"] is not None else float("nan")
