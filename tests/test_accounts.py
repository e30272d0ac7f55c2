"""Customer master, settled orders, hand-over exports and the log with every rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import validation
from ledgerlens.plans import quality
from ledgerlens.sources.exports import conform_export, export_text
from ledgerlens.sources.staging import read_staging
from tests.compare import rows_of_spark


def test_export_dates_outside_two_digit_years_are_left_out(spark):
    days = [dt.date(1968, 12, 31), dt.date(1969, 1, 1), dt.date(2068, 12, 31), dt.date(2069, 1, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "order_date_clean date")
    got = [r[0] for r in conform_export(export_text(df)).collect()]
    assert got == [None, days[1], days[2], None, None]


def test_log_with_every_rule(spark, odd_dir, tmp_path):
    ts = dt.datetime(2024, 1, 1)
    full = quality.consistency_log_all_rules(spark, odd_dir, ts, str(tmp_path / "a"))
    plain = quality.consistency_log_run(spark, odd_dir, ts, str(tmp_path / "b"))
    orders, customers, payments = (read_staging(spark, odd_dir, f"st_{t}") for t in ("orders", "customers", "payments"))
    sums = full.agg(F.sum("ord_order_before_signup"), F.sum("pay_duplicate_payment")).first()
    assert tuple(sums) == (validation.flag_order_before_signup(orders, customers).count(),
                           validation.flag_duplicate_payments(payments).count())
    new = ["ord_order_before_signup", "pay_duplicate_payment"]
    less = full.withColumn("total_issues", F.col("total_issues") - F.col(new[0]) - F.col(new[1])).where("total_issues > 0")
    drop = ["severity", "log_id", *new]
    assert rows_of_spark(less.drop(*drop)) == rows_of_spark(plain.drop(*drop))
