"""Streaming jobs give the batch result, once, across files and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlens.operators import validation
from ledgerlens.sources.sinks import add_batch, latest_run, read_latest, refresh_table

PAY = "payment_id string, order_id string, payment_date string, amount string, method string"
ORD = "order_id string, customer_id string, order_date string, amount string, currency string"


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    # a single part file named like a table file
    part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    os.rename(os.path.join(path, part), path + ".parquet")


def test_a_batch_written_again_counts_once(spark, tmp_path):
    path = str(tmp_path / "t")
    refresh_table(spark.range(3), path)
    run = latest_run(spark, path)
    for number in (0, 1, 1):
        add_batch(spark.range(10 * (number + 1), 10 * (number + 1) + 2), run, number)
    assert sorted(r.id for r in read_latest(spark, path).collect()) == [0, 1, 2, 10, 11, 20, 21]
    refresh_table(spark.range(1), path)
    assert read_latest(spark, path).count() == 1


def test_ids_of_a_log_row_that_recurs_often(spark):
    log = spark.range(25_000).select(F.lit("same").alias("record_id")).unionByName(spark.createDataFrame([("other",)], "record_id string"))
    ids = validation.with_log_ids(log)
    numbers = [int(r.log_id.split("-")[1]) for r in ids.where("record_id = 'same'").collect()]
    assert sorted(numbers) == list(range(1, 25_001)) and ids.count() == 25_001
    assert ids.exceptAll(validation.with_log_ids(log.repartition(3))).isEmpty()
