"""Classification metrics from one confusion table.

All metrics come from a single ``groupBy(label, prediction)`` count instead
of one pass over the predictions per metric.  Weighted precision, recall and
F1 weight each true class by its share of rows, as MLlib's evaluator does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("n"))


def classification_metrics(df: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """One row: accuracy, weighted_precision, weighted_recall, weighted_f1."""
    conf = confusion(df, label, prediction)
    truth = conf.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("true_n"))
    predicted = conf.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("pred_n"))
    correct = conf.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("c"),
                                                                          F.col("n").alias("ok_n"))
    per_class = (truth.join(correct, "c", "left").join(predicted, "c", "left")
                 .select("c", "true_n", F.coalesce("ok_n", F.lit(0)).alias("ok_n"),
                         F.coalesce("pred_n", F.lit(0)).alias("pred_n")))
    precision = F.when(F.col("pred_n") > 0, F.col("ok_n") / F.col("pred_n")).otherwise(F.lit(0.0))
    recall = F.col("ok_n") / F.col("true_n")
    scored = per_class.select("true_n", "ok_n", precision.alias("p"), recall.alias("r"))
    f1 = F.when(F.col("p") + F.col("r") > 0,
                2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(F.lit(0.0))
    scored = scored.withColumn("f1", f1)
    total = F.sum("true_n")
    return scored.agg(
        (F.sum("ok_n") / total).alias("accuracy"),
        (F.sum(F.col("true_n") * F.col("p")) / total).alias("weighted_precision"),
        (F.sum(F.col("true_n") * F.col("r")) / total).alias("weighted_recall"),
        (F.sum(F.col("true_n") * F.col("f1")) / total).alias("weighted_f1"))


def metrics_dict(df: DataFrame, label: str = "label", prediction: str = "prediction") -> dict[str, float]:
    return classification_metrics(df, label, prediction).first().asDict()
