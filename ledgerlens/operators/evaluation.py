"""Classifier evaluation tables: hold-out rows, confusion matrix and report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def holdout_predictions(labelled: DataFrame, split: DataFrame) -> DataFrame:
    """Test customers with true and predicted segment and whether they agree."""
    test = split.where(F.col("split") == "test").select("customer_id")
    rows = labelled.join(test, "customer_id", "left_semi")
    return rows.select("customer_id", F.col("true_segment").cast("int"),
                       F.col("predicted_segment").cast("int"),
                       (F.col("true_segment") == F.col("predicted_segment")).alias("correct"))


def _classes(predictions: DataFrame) -> list[int]:
    """Classes seen in either column (a handful of values, read on the driver)."""
    rows = predictions.select(F.col("true_segment").alias("c")).union(
        predictions.select(F.col("predicted_segment").alias("c"))).where(
        F.col("c").isNotNull()).distinct().collect()
    return sorted(r["c"] for r in rows)


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Counts by true and predicted class over the full class grid, zero cells included."""
    classes = _classes(predictions)
    spark = predictions.sparkSession
    grid = spark.createDataFrame([(t, p) for t in classes for p in classes],
                                 "true_segment int, predicted_segment int")
    counts = predictions.groupBy(
        F.col("true_segment").cast("int").alias("true_segment"),
        F.col("predicted_segment").cast("int").alias("predicted_segment")).agg(
        F.count(F.lit(1)).alias("count"))
    return grid.join(F.broadcast(counts), ["true_segment", "predicted_segment"], "left").select(
        "true_segment", "predicted_segment",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")).orderBy(
        "true_segment", "predicted_segment")


def classification_report(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy and macro/weighted means."""
    cm = confusion_matrix(predictions)
    per = cm.groupBy("true_segment").agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("true_segment") == F.col("predicted_segment"), F.col("count"))
              ).alias("correct"))
    pred = cm.groupBy(F.col("predicted_segment").alias("true_segment")).agg(
        F.sum("count").alias("predicted"))
    cls = per.join(pred, "true_segment")
    p = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(0.0)
    cls = cls.select(F.col("true_segment").cast("string").alias("label"),
                     p.alias("precision"), r.alias("recall"), "support", "correct")
    cls = cls.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    totals = cls.agg(F.sum("support").alias("n"), F.sum("correct").alias("ok"),
                     F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                     F.avg("f1").alias("mf"),
                     (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
                     (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
                     (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"))
    summary = totals.select(F.inline(F.array(
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"),
                 F.when(F.col("n") > 0, F.col("ok") / F.col("n")).otherwise(0.0).alias("f1"),
                 F.col("n").cast("bigint").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 F.col("n").cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                 F.col("wr").alias("recall"), F.col("wf").alias("f1"),
                 F.col("n").cast("bigint").alias("support")))))
    return cls.select("label", "precision", "recall", "f1",
                      F.col("support").cast("bigint").alias("support")).unionByName(summary)
