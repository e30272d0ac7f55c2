"""Export parsing, preparation joins, features and prospect expansion."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.sources.exports import conform_export


def test_export_values(spark):
    df = spark.createDataFrame([
        ("1000000007.0", "05-MAR-95", "12.5000", "1"),
        ("12a", "31-FEB-23", "12.5.00", "x"),
        ("", "2021-03-05", "-3", None),
        (" 42 ", "05-mar-68", " 7 ", "1.0"),
    ], "customer_id_norm string, reg_date_clean string, amount_num string, dq_score string")
    out = conform_export(df).collect()
    assert [r.customer_id for r in out] == [1000000007, None, None, 42]
    assert [r.reg_date for r in out] == [dt.date(1995, 3, 5), None, None, dt.date(2068, 3, 5)]
    assert [r.amount for r in out] == [Decimal("12.5000"), None, Decimal("-3.0000"), Decimal("7.0000")]
    assert [r.dq_score for r in out] == [1, None, None, 1]


@pytest.fixture(scope="module")
def merged(spark):
    customers = spark.createDataFrame(
        [(1004, "A", None, None, dt.date(2024, 1, 1), 1, 1, 1, 1, 100)],
        "customer_id long, full_name string, email string, phone string, reg_date date, "
        "email_valid_flag int, phone_valid_flag int, reg_date_valid_flag int, name_valid_flag int, "
        "dq_score int")
    orders = spark.createDataFrame(
        [(1, 1004, dt.date(2024, 1, 1), Decimal("100"), "HUF", 1, 1, 1, 1, 100),
         (2, 9999, dt.date(2024, 1, 1), Decimal("5"), "HUF", 1, 1, 1, 1, 100)],
        "order_id long, customer_id long, order_date date, amount decimal(18,4), currency string, "
        "customer_valid_flag int, order_date_valid_flag int, amount_valid_flag int, "
        "currency_valid_flag int, dq_score int")
    payments = spark.createDataFrame(
        [("p1", 1, dt.date(2024, 2, 1), Decimal("10"), "CARD", 1, 1, 1, 1, 100),
         ("p2", 1, dt.date(2024, 1, 31), Decimal("10"), "CASH", 1, 1, 1, 1, 100),
         ("p3", 2, dt.date(2024, 7, 19), Decimal("5"), None, 1, 1, 1, 1, 100),
         ("p4", 3, dt.date(2024, 1, 2), Decimal("5"), None, 1, 1, 1, 1, 100)],
        "payment_id string, order_id long, payment_date date, amount decimal(18,4), method string, "
        "order_valid_flag int, date_valid_flag int, amount_valid_flag int, "
        "payment_method_clean_flag int, dq_score int")
    return feat.merge_payments(customers, orders, payments)


def test_merge_keeps_unknown_customers(merged):
    rows = merged.collect()
    assert sorted(r.payment_id for r in rows) == ["p1", "p2", "p3"]
    assert [r.full_name for r in rows if r.payment_id == "p3"] == [None]
    assert {r.dq_score_order for r in rows} == {100}


def test_customer_features(merged):
    r = feat.customer_features(merged).collect()
    assert [x.customer_id for x in r] == [1004, 9999]
    c = r[0]
    assert c.amount_order_sum == 200.0 and c.payment_delay_days_median == 30.5
    assert abs(c.payment_delay_days_std - 0.70710678) < 1e-6
    assert c.recency_days == 169.0 and c.customer_lifetime_days == 200.0
    assert abs(c.payment_frequency - 0.01) < 1e-12
    assert c.preferred_method == "CARD"  # tie broken alphabetically
    assert r[1].preferred_method == "unknown" and r[1].customer_lifetime_days == 0.0
    assert r[1].payment_date_min == dt.date(2024, 7, 19)


def test_standardize_laws(spark, merged):
    scaled, _ = feat.standardize(feat.customer_features(merged), feat.FEATURES)
    stats = scaled.agg(*[F.avg(f).alias(f) for f in feat.FEATURES]).first()
    for f in feat.FEATURES:
        assert abs(stats[f]) < 1e-9


def test_expand_partial_features(spark):
    df = spark.createDataFrame(
        [(1, 2, 4, 100.0, 10.0, 30.0, 5, 50), (2, 0, 0, 0.0, -1.0, None, 1, 0),
         (3, None, 2, 10.0, 1.0, 1.0, 1, None)],
        "prospect_id long, order_id_nunique long, payment_id_count long, amount_sum double, "
        "payment_delay_days_mean double, payment_delay_days_max double, recency_days long, "
        "customer_lifetime_days long")
    rows = feat.expand_partial_features(df).collect()
    a, b, c = rows
    assert a.amount_mean == 25.0 and abs(a.amount_order_mean - 51.0) < 1e-9
    assert abs(a.payment_delay_days_std - 8.0) < 1e-9 and a.payment_frequency == 4 / 50
    assert b.amount_mean == 0.0 and b.payment_frequency == 0.01 and b.payment_delay_days_std is None
    assert c.amount_order_mean is None and c.payment_frequency == 0.01
