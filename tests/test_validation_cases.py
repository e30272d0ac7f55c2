"""Rule cases for validation on rows built in the test."""

from __future__ import annotations

import re

from ledgerlens.operators import validation
from ledgerlens.sources.staging import conform_staging


def test_amount_rules_and_overpayment(spark):
    # Names, e-mails, phones and ids below are made up for the test, some deliberately malformed.
    orders = conform_staging(spark.createDataFrame([
        ("O1", "C1", "2024-01-05", "50", "HUF"),
        ("O1", "C1", "2024-01-05", "100", "HUF"),
        ("O2", "C1", "2024-01-01", "abc", "HUF"),
        ("O3", "C1", "2024-01-01", "n/a", "HUF"),
        ("O4", "C1", "2024-01-01", "N/A", "HUF"),
        ("O5", "C1", "2024-01-01", "unknown", "HUF"),
        ("O6", "C1", "2024-01-01", "12 USD", "HUF"),
        ("O7", "C1", "2024-01-01", "-5", None),
    ], "order_id string, customer_id string, order_date string, amount string, currency string"),
        "st_orders")
    customers = conform_staging(spark.createDataFrame(
        [("C1", "Ada Kiss", "a@b.co", "0612345678", "2024-01-01")],
        "customer_id string, full_name string, email string, phone string, reg_date string"),
        "st_customers")
    flagged = {r.record_id + r.raw_data_sample: r for r in
               validation.validate_orders(orders, customers).collect()}
    by_amount = {r.raw_data_sample.split("Amount:")[1].split(" |")[0]: r for r in flagged.values()}
    assert by_amount["abc"].ord_invalid_amount == 1
    assert by_amount["n/a"].ord_invalid_amount == 1
    assert "N/A" not in by_amount or by_amount["N/A"].ord_invalid_amount == 0
    assert by_amount["-5"].ord_negative_not_refund == 1  # a NULL currency is not a refund
    payments = conform_staging(spark.createDataFrame([
        ("P1", "O1", "2024-01-06", "75", "card"),
        ("P2", "O1", "2024-01-01", "10", "card"),
        ("P3", "O1", "2024-01-06", "10", "bank_transfer"),
        ("P4", "X9", "2024-01-06", "10", "card"),
    ], "payment_id string, order_id string, payment_date string, amount string, method string"),
        "st_payments")
    logged = {r.record_id: r for r in validation.validate_payments(payments, orders).collect()}
    assert logged["P1"].pay_amount_exceeds_order == 1 and logged["P1"].total_issues == 1
    assert logged["P2"].pay_date_before_order == 1
    assert "P3" not in logged  # an invalid method alone is shown, not counted
    assert logged["P4"].pay_invalid_order == 1
    assert validation.validate_payments(payments, orders).count() == 3


def test_customer_severity_and_sample(spark):
    # Made-up customer rows, deliberately incomplete.
    rows = [
        (None, None, "x", "12345", "2024-01-01"),
        ("C2", "Ada", None, None, "N/A"),
        ("C3", "Ada Kiss", "a@b.co", "0612345678", "2024-01-01 10:00"),
    ]
    df = conform_staging(spark.createDataFrame(
        rows, "customer_id string, full_name string, email string, phone string, reg_date string"),
        "st_customers")
    out = {r.record_id: r for r in validation.validate_customers(df).collect()}
    assert set(out) == {"NULL_ID", "C2"}
    assert out["NULL_ID"].severity == "CRITICAL"
    assert out["NULL_ID"].raw_data_sample == "ID: | Name: | Email:x | Phone:12345"
    assert out["C2"].total_issues == 2 and out["C2"].severity == "MEDIUM"


def test_copies_of_log_rows_are_counted_by_narrow_keys(spark, capsys):
    # A log row made up for the test, three times, with every second flag set.
    flags = {f: i % 2 for i, f in enumerate(validation.LOG_FLAGS)}
    row = {"source_table": "ST_ORDERS", "record_id": "O1", "severity": "HIGH", "total_issues": 17, **flags}
    log = spark.createDataFrame([row] * 3)
    ids = validation.with_log_ids(log)
    assert [{**r.asDict(), "log_id": None} for r in ids.collect()] == [{**row, "log_id": None}] * 3
    capsys.readouterr()
    ids.explain()
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\], functions", capsys.readouterr().out)
    assert keys and all("more fields" not in k and k.count("#") <= 6 for k in keys)
