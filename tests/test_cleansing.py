"""Worked cases of the cleansing rules, including awkward raw forms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import cleansing
from ledgerlens.sources.staging import conform_staging


def _staged(spark, table, rows):
    cols = {"st_customers": "customer_id string, full_name string, email string, phone string, reg_date string",
            "st_orders": "order_id string, customer_id string, order_date string, amount string, currency string",
            "st_payments": "payment_id string, order_id string, payment_date string, amount string, method string"}
    return conform_staging(spark.createDataFrame(rows, cols[table]), table)


def test_customer_keys_names_emails_phones(spark):
    # Names, e-mails, phones and ids below are made up for the test, some deliberately malformed.
    rows = [
        ("CUST1234", "Ada/Kiss", "ada@example.com", "06-12345678", "03/05/2021"),
        ("0042", "Ada O'Neil", "not-an-email", "(123) 456789", "25/03/2021"),
        ("a1b23456", "Ada Kiss", " ada@example.com", "phone: 1234567", "05-03-2021"),
        ("abc", "Zoé Laker", "ada@example.com\n", "", "Mar 05, 2021"),
        (None, "", None, None, "2021-03-05"),
        ("7", "  ", "a@b.co", "N/A", "05-mar-2021"),
        ("8", "x", "a@b.co", "1", "05-March-2021"),
    ]
    out = cleansing.cleanse_customers(_staged(spark, "st_customers", rows)).collect()
    assert [r.customer_id_norm for r in out] == [1234, 42, 123456, None, None, 7, 8]
    assert [r.full_name_clean for r in out] == ["Ada Kiss", "Ada ONeil", "AdaKiss", "Zo Laker", None,
                                                None, "x"]
    assert [r.name_valid_flag for r in out] == [0, 1, 1, 1, 0, 1, 0]
    assert [r.email_clean for r in out] == ["ada@example.com", None, None, None, None, "a@b.co",
                                            "a@b.co"]
    assert [r.phone_clean for r in out][:3] == ["0612345678", "123456789", None]
    assert [r.phone_valid_flag for r in out][:3] == [1, 0, 0]
    d = dt.date(2021, 3, 5)
    assert [r.reg_date_clean for r in out] == [d, None, None, d, d, d, d]
    assert [r.reg_date_valid_flag for r in out] == [1, 1, 1, 0, 0, 1, 0]
    # score: 30 email + 20 phone + 20 date (flag shape and a real date) + 30 name
    assert out[0].dq_score == 30 + 20 + 20 + 0
    assert out[1].dq_score == 0 + 0 + 0 + 30
    assert out[2].dq_score == 0 + 0 + 20 + 30
    assert out[5].dq_score == 30 + 0 + 20 + 30


def test_order_amounts_currencies_and_dedup(spark):
    rows = [
        ("1", "CUST1", "2024-01-01", "-50", "HUF"),
        ("2", "CUST1", "2024-01-01", "-50", None),
        ("3", "CUST1", "2024-01-01", "-50", "refund"),
        ("4", "CUST1", "2024-01-01", "1,234.50 USD", "HUF"),
        ("5", "CUST1", "2024-01-01", "1.2.3", "GBP"),
        ("6", "NULL", "12/31/2023", "10", "EURO"),
        ("6 ", "x", "2020-01-01", "10 eur", "USD"),
        ("7", None, "05 March 2021", "-20 REFUND", None),
        ("8", "", "05 Mar 2021", "5", "US $"),
        ("9", "1", "02/30/2021", "5", " HUF"),
        ("10", "1", "Mar 05, 2021", "5", "US$"),
        (None, "1", "today", "5", "XXX"),
        (None, "1", None, "6", "XXX"),
    ]
    out = {r.order_id_clean: r for r in
           cleansing.cleanse_orders(_staged(spark, "st_orders", rows)).collect()}
    assert len(out) == 11  # ids 6 and '6 ' collapse; the two NULL ids form one group
    assert (out["1"].amount_num, out["1"].currency_clean) == (None, "HUF")
    assert (out["2"].amount_num, out["2"].currency_clean) == (Decimal("-50.0000"), None)
    assert (out["3"].amount_num, out["3"].currency_clean) == (Decimal("50.0000"), "REFUND")
    assert (out["4"].amount_num, out["4"].currency_clean) == (Decimal("1234.5000"), "USD")
    assert (out["5"].amount_num, out["5"].currency_clean) == (None, None)
    assert out["6"].order_date_clean == dt.date(2023, 12, 31)  # '1...' sorts before '2...'
    assert out["6"].customer_valid_flag == 0 and out["6"].customer_id_norm is None
    assert out["7"].amount_num == Decimal("20.0000")
    assert out["7"].order_date_clean == dt.date(2021, 3, 5)
    assert out["8"].order_date_clean == dt.date(2021, 3, 5) and out["8"].currency_clean is None
    assert out["9"].order_date_clean is None and out["9"].order_date_valid_flag == 1
    assert out["10"].order_date_clean is None and out["10"].order_date_valid_flag == 0
    assert out[None].order_date_clean is None
    assert out["4"].dq_score == 100 and out["5"].dq_score == 50


def test_payment_methods_and_keys(spark):
    rows = [
        ("PAY12", "2000000123.0", "2024-01-02", "10", "bank-tf"),
        ("pay13", "ORD-7", "02 January 2024", "-3", "pay_pal"),
        (" 14", "NULL", "01/02/2024", "abc", "Card"),
        ("xx15-", None, "2024-02-30", "5 USD", "transfer"),
        (None, "", "N/A", None, " cash "),
        ("16", "1", "2024-01-02", "1", "back_transfer"),
        ("17", "1", "2024-01-02", "1", "BANKTF"),
    ]
    out = cleansing.cleanse_payments(_staged(spark, "st_payments", rows)).collect()
    assert [r.payment_method_clean for r in out] == ["BANK_TRANSFER", "PAYPAL", "CARD", None, None,
                                                     "BANK_TRANSFER", "BANK_TRANSFER"]
    assert [r.payment_id_clean for r in out][:5] == ["12", "13", "14", "15", None]
    assert [r.order_id_norm for r in out][:5] == [20000001230, 7, None, None, None]
    assert [r.order_valid_flag for r in out][:5] == [1, 1, 0, 0, 0]
    assert out[1].amount_num == Decimal("-3.0000")
    assert out[2].amount_num is None and out[3].amount_num == Decimal("5.0000")
    assert out[3].payment_date_clean is None and out[3].date_valid_flag == 1
    assert out[0].dq_score == 100
