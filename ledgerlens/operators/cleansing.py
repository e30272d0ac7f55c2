"""Cleansing: raw staging rows to typed warehouse rows with validity flags.

Each table job is one ``select`` of built-in expressions (plus, for orders, a
per-key deduplication), so Spark runs it as a single scan in whole-stage
generated code.  Scores weigh the validity flags; a flag is 1 when the value
is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import dates
from ledgerlens.functions.text import (
    EMAIL_PATTERN, MONEY_TYPE, digits, digits_as_long, flag, has_digit, numeric_reading,
)

# U+00A0, which some source systems use between first and last name.
NO_BREAK_SPACE = "\u00a0"

# Quality-score weights (points per valid flag).
CUSTOMER_WEIGHTS = {"email": 30, "phone": 20, "reg_date": 20, "name": 30}
ORDER_WEIGHT = 25
PAYMENT_WEIGHT = 25

# Currency words recognised in amounts and the currency column.
CURRENCY_IN_AMOUNT = [("EUR", r"(?i)EURO|\bEUR\b"), ("USD", r"(?i)US[D$]"), ("HUF", r"(?i)HUF")]
CURRENCY_CODES = [("EUR", ["EUR", "EURO"]), ("USD", ["USD", "US$"]), ("HUF", ["HUF"]),
                  ("REFUND", ["REFUND"])]

# Payment method spellings, matched on the whole untrimmed value, any case.
METHOD_PATTERNS = [
    ("BANK_TRANSFER", r"(?i)^(bank_transfer|back_transfer|bank[_-]?tf)\z"),
    ("PAYPAL", r"(?i)^pay[-_]?pal\z"),
    ("CASH", r"(?i)^cash\z"),
    ("CARD", r"(?i)^card\z"),
]


def clean_name(c) -> "F.Column":
    """'/' becomes a space, only ASCII letters and spaces stay, trimmed; NULL if empty."""
    cleaned = F.trim(F.regexp_replace(F.translate(c, "/", " "), r"[^A-Za-z ]", ""))
    return F.when(F.length(cleaned) > 0, cleaned)


def name_has_separator(c) -> "F.Column":
    """The raw name holds a space or a no-break space."""
    return (F.instr(c, " ") > 0) | (F.instr(c, NO_BREAK_SPACE) > 0)


def cleanse_customers(st_customers: DataFrame) -> DataFrame:
    """Typed warehouse customers, one per raw row (no deduplication)."""
    w = CUSTOMER_WEIGHTS
    phone_digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    staged = st_customers.select(
        digits_as_long("customer_id").alias("customer_id_norm"),
        clean_name(F.col("full_name")).alias("full_name_clean"),
        F.when(F.col("email").rlike(EMAIL_PATTERN), F.col("email")).alias("email_clean"),
        F.when(F.length(phone_digits).between(8, 15), phone_digits).alias("phone_clean"),
        dates.registration_date("reg_date").alias("reg_date_clean"),
        flag(F.col("email").rlike(EMAIL_PATTERN)).alias("email_valid_flag"),
        flag(F.length(phone_digits) == 10).alias("phone_valid_flag"),
        flag(dates.registration_date_flag("reg_date")).alias("reg_date_valid_flag"),
        flag(name_has_separator(F.col("full_name"))).alias("name_valid_flag"),
        flag(dates.registration_date_scores("reg_date")).alias("_date_scores"),
    )
    score = (F.col("email_valid_flag") * w["email"] + F.col("phone_valid_flag") * w["phone"]
             + F.col("_date_scores") * w["reg_date"] + F.col("name_valid_flag") * w["name"])
    return staged.withColumn("dq_score", score.cast("int")).drop("_date_scores")


def dedup_orders(st_orders: DataFrame) -> DataFrame:
    """One raw order per trimmed order id: the smallest raw date text (NULL last).

    Ties are broken by the other raw columns so the choice is repeatable.  All
    NULL ids form one group.  Spark applies the per-key limit before the
    shuffle (``WindowGroupLimit``), so only candidate rows move.
    """
    key = F.trim(F.col("order_id"))
    w = Window.partitionBy(key).orderBy(
        F.col("order_date").asc_nulls_last(), F.col("order_id").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(), F.col("amount").asc_nulls_last(),
        F.col("currency").asc_nulls_last())
    return (st_orders.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def currency_from(amount, currency) -> "F.Column":
    """Currency named in the amount text first, then in the currency column."""
    expr = None
    for code, pattern in CURRENCY_IN_AMOUNT:
        cond = amount.rlike(pattern)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    upper = F.upper(currency)
    for code, names in CURRENCY_CODES:
        expr = expr.when(upper.isin(*names), F.lit(code))
    return expr


def refund_aware_amount(amount, currency) -> "F.Column":
    """Order amount: negatives turn positive for refunds, stay for an unknown currency."""
    num = numeric_reading(amount, MONEY_TYPE)
    is_refund = amount.rlike("(?i)REFUND") | (F.upper(currency) == F.lit("REFUND"))
    return (F.when(num.isNull(), F.lit(None).cast(MONEY_TYPE))
            .when((num < 0) & is_refund, F.abs(num))
            .when((num < 0) & currency.isNull(), num)
            .when(num < 0, F.lit(None).cast(MONEY_TYPE))
            .otherwise(num))


def cleanse_orders(st_orders: DataFrame) -> DataFrame:
    """Deduplicated, typed warehouse orders."""
    amount, currency = F.col("amount"), F.col("currency")
    staged = dedup_orders(st_orders).select(
        digits("order_id").alias("order_id_clean"),
        digits_as_long("customer_id").alias("customer_id_norm"),
        dates.transaction_date("order_date").alias("order_date_clean"),
        refund_aware_amount(amount, currency).cast(MONEY_TYPE).alias("amount_num"),
        currency_from(amount, currency).alias("currency_clean"),
        has_digit("customer_id").cast("int").alias("customer_valid_flag"),
        flag(dates.transaction_date_flag("order_date")).alias("order_date_valid_flag"),
    )
    staged = staged.select(
        "*",
        flag(F.col("amount_num").isNotNull()).alias("amount_valid_flag"),
        flag(F.col("currency_clean").isNotNull()).alias("currency_valid_flag"),
    )
    score = (F.col("customer_valid_flag") + F.col("order_date_valid_flag")
             + F.col("amount_valid_flag") + F.col("currency_valid_flag")) * ORDER_WEIGHT
    return staged.withColumn("dq_score", score.cast("int"))


def payment_method(c) -> "F.Column":
    expr = None
    for name, pattern in METHOD_PATTERNS:
        expr = F.when(c.rlike(pattern), F.lit(name)) if expr is None else expr.when(
            c.rlike(pattern), F.lit(name))
    return expr


def cleanse_payments(st_payments: DataFrame) -> DataFrame:
    """Typed warehouse payments, one per raw row (no deduplication)."""
    staged = st_payments.select(
        digits("payment_id").alias("payment_id_clean"),
        digits_as_long("order_id").alias("order_id_norm"),
        dates.transaction_date("payment_date").alias("payment_date_clean"),
        numeric_reading("amount", MONEY_TYPE).alias("amount_num"),
        payment_method(F.col("method")).alias("payment_method_clean"),
        has_digit("order_id").cast("int").alias("order_valid_flag"),
        flag(dates.transaction_date_flag("payment_date")).alias("date_valid_flag"),
    )
    staged = staged.select(
        "*",
        flag(F.col("amount_num").isNotNull()).alias("amount_valid_flag"),
        flag(F.col("payment_method_clean").isNotNull()).alias("payment_method_clean_flag"),
    )
    score = (F.col("order_valid_flag") + F.col("date_valid_flag") + F.col("amount_valid_flag")
             + F.col("payment_method_clean_flag")) * PAYMENT_WEIGHT
    return staged.withColumn("dq_score", score.cast("int"))


DW_KEYS = {
    "dw_customers": "customer_id_norm",
    "dw_orders": "order_id_clean",
    "dw_payments": "payment_id_clean",
}
