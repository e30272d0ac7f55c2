"""Quality rules over the raw staging rows and the consistency log.

Rules read the raw text and compare raw keys (``CUST1001`` does not match
``1001``).  A rule flag is 1 when the row breaks the rule.  Parent look-ups
(orphans, overpayment, paying before the order) are one left join per table
to a per-key aggregate of the parent, so each child row meets at most one
parent row and validation never multiplies rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import (
    AMOUNT_PLACEHOLDERS, DATE_PLACEHOLDERS, EMAIL_PATTERN, flag, is_missing, iso_prefix,
    numeric_reading, numeric_text,
)

COPIES_AT_ONCE = 10_000  # copies of one log row that one task numbers
SAMPLE_LIMIT = 500
SAMPLE_SEPARATOR = " | "

# Accepted currency texts (upper-cased, untrimmed).
ALLOWED_CURRENCIES = ["USD", "EUR", "GBP", "HUF", "RON", "REFUND", "US$", "EURO", "$", "€"]
# Accepted payment method texts (upper-cased, untrimmed).
ALLOWED_METHODS = ["CARD", "CREDIT CARD", "DEBIT CARD", "PAYPAL", "BANK TRANSFER", "WIRE", "CASH",
                   "CHECK"]

SOURCE_TABLES = {"customers": "ST_CUSTOMERS", "orders": "ST_ORDERS", "payments": "ST_PAYMENTS"}
DESCRIPTIONS = {
    "ST_CUSTOMERS": "Customer record has data quality issues",
    "ST_ORDERS": "Order record has data quality issues",
    "ST_PAYMENTS": "Payment record has data quality issues",
}

CUSTOMER_FLAGS = ["cust_missing_id", "cust_missing_name", "cust_missing_email",
                  "cust_missing_phone", "cust_missing_reg_date", "cust_invalid_email",
                  "cust_invalid_phone", "cust_invalid_reg_date"]
ORDER_FLAGS = ["ord_missing_id", "ord_missing_customer_id", "ord_missing_amount",
               "ord_missing_currency", "ord_missing_order_date", "ord_invalid_customer",
               "ord_invalid_amount", "ord_negative_not_refund", "ord_invalid_currency",
               "ord_invalid_order_date"]
PAYMENT_FLAGS = ["pay_missing_id", "pay_missing_order_id", "pay_missing_amount",
                 "pay_missing_payment_date", "pay_missing_method", "pay_invalid_order",
                 "pay_invalid_amount", "pay_negative_amount", "pay_amount_exceeds_order",
                 "pay_date_before_order", "pay_invalid_payment_date", "pay_invalid_method"]
# Rules that are logged as columns but only computed and counted where a run asks for every rule.
OPT_IN_FLAGS = ["ord_order_before_signup", "pay_duplicate_payment"]
# Flags that are reported but do not add to total_issues or decide whether a row is logged.
UNCOUNTED_FLAGS = {"pay_invalid_method"}

LOG_FLAGS = CUSTOMER_FLAGS + ORDER_FLAGS + PAYMENT_FLAGS + OPT_IN_FLAGS
LOG_HEAD = ["log_id", "source_table", "record_id", "check_timestamp", "severity",
            "issue_description", "raw_data_sample", "total_issues"]


@dataclass(frozen=True)
class SeverityRule:
    critical_at: int
    high_at: int


ORDER_SEVERITY = SeverityRule(critical_at=4, high_at=2)


def invalid_date(c: Column) -> Column:
    """Not a placeholder, not NULL, and the first ten characters are not an ISO day."""
    return (c.isNotNull() & ~F.trim(c).isin(*DATE_PLACEHOLDERS)
            & ~F.substring(c, 1, 10).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))


def invalid_amount(c: Column) -> Column:
    """Not a placeholder, and either no digit/dot/minus or an N/A or UNKNOWN text."""
    upper = F.upper(F.trim(c))
    return (c.isNotNull() & ~F.trim(c).isin(*AMOUNT_PLACEHOLDERS)
            & ((F.length(numeric_text(c)) == 0) | upper.isin("N/A", "UNKNOWN")))


def not_in_domain(c: Column, allowed: list[str]) -> Column:
    return c.isNotNull() & ~F.upper(c).isin(*allowed)


def raw_sample(pairs: list[tuple[str, str]]) -> Column:
    """``label:value`` pairs joined by a spaced bar, NULL as empty, cut to 500 characters."""
    parts = []
    for label, col in pairs:
        parts.append(F.concat(F.lit(f"{label}:"), F.coalesce(F.col(col), F.lit(""))))
    return F.substring(F.concat_ws(SAMPLE_SEPARATOR, *parts), 1, SAMPLE_LIMIT)


def _finish(df: DataFrame, key: str, flags: list[str], severity: Column,
            sample: Column) -> DataFrame:
    counted = [f for f in flags if f not in UNCOUNTED_FLAGS]
    total = sum((F.col(f) for f in counted[1:]), F.col(counted[0]))
    out = df.withColumn("total_issues", total.cast("int"))
    out = out.where(F.col("total_issues") > 0)
    return out.select(
        F.coalesce(F.col(key), F.lit("NULL_ID")).alias("record_id"),
        *[F.col(f).cast("int").alias(f) for f in flags],
        "total_issues", severity.alias("severity"), sample.alias("raw_data_sample"))


def customer_flags(st_customers: DataFrame) -> DataFrame:
    c = F.col
    phone_digits = F.length(F.regexp_replace(c("phone"), "[^0-9]", ""))
    return st_customers.select(
        "*",
        flag(is_missing(c("customer_id"))).alias("cust_missing_id"),
        flag(is_missing(c("full_name"))).alias("cust_missing_name"),
        flag(is_missing(c("email"))).alias("cust_missing_email"),
        flag(is_missing(c("phone"))).alias("cust_missing_phone"),
        flag(is_missing(c("reg_date"))).alias("cust_missing_reg_date"),
        flag(c("email").isNotNull() & ~c("email").rlike(EMAIL_PATTERN)).alias("cust_invalid_email"),
        flag(c("phone").isNotNull() & (phone_digits < 7)).alias("cust_invalid_phone"),
        flag(invalid_date(c("reg_date"))).alias("cust_invalid_reg_date"),
    )


def validate_customers(st_customers: DataFrame) -> DataFrame:
    """Raw customer rows breaking any of eight rules, with issue count, severity and sample."""
    flagged = customer_flags(st_customers)
    core_missing = F.col("cust_missing_id") + F.col("cust_missing_name") + F.col("cust_missing_email")
    total = sum((F.col(f) for f in CUSTOMER_FLAGS[1:]), F.col(CUSTOMER_FLAGS[0]))
    severity = (F.when(core_missing >= 2, F.lit("CRITICAL"))
                .when(total >= 3, F.lit("HIGH")).otherwise(F.lit("MEDIUM")))
    sample = raw_sample([("ID", "customer_id"), ("Name", "full_name"), ("Email", "email"),
                         ("Phone", "phone")])
    return _finish(flagged, "customer_id", CUSTOMER_FLAGS, severity, sample)


def _parent_keys(parent: DataFrame, key: str, *more: Column) -> DataFrame:
    """Distinct raw parent keys (partial aggregation collapses hot keys before the shuffle)."""
    return (parent.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_pk"))
            .agg(F.lit(1).alias("_parent_found"), *more))


def _severity(total: Column, rule: SeverityRule = ORDER_SEVERITY) -> Column:
    return (F.when(total >= rule.critical_at, F.lit("CRITICAL"))
            .when(total >= rule.high_at, F.lit("HIGH")).otherwise(F.lit("MEDIUM")))


def order_flags(st_orders: DataFrame, st_customers: DataFrame) -> DataFrame:
    c = F.col
    parents = _parent_keys(st_customers, "customer_id", F.min(iso_prefix(c("reg_date"))).alias("_first_reg"))
    joined = st_orders.join(parents, st_orders["customer_id"] == parents["_pk"], "left")
    num = numeric_reading(c("amount"))
    return joined.select(
        *[c(x) for x in st_orders.columns],
        flag(is_missing(c("order_id"))).alias("ord_missing_id"),
        flag(is_missing(c("customer_id"))).alias("ord_missing_customer_id"),
        flag(is_missing(c("amount"))).alias("ord_missing_amount"),
        flag(is_missing(c("currency"))).alias("ord_missing_currency"),
        flag(is_missing(c("order_date"))).alias("ord_missing_order_date"),
        flag(c("customer_id").isNotNull() & c("_parent_found").isNull()).alias("ord_invalid_customer"),
        flag(invalid_amount(c("amount"))).alias("ord_invalid_amount"),
        flag((num < 0) & (F.coalesce(F.upper(c("currency")), F.lit("")) != F.lit("REFUND"))
             ).alias("ord_negative_not_refund"),
        flag(not_in_domain(c("currency"), ALLOWED_CURRENCIES)).alias("ord_invalid_currency"),
        flag(invalid_date(c("order_date"))).alias("ord_invalid_order_date"),
        flag(iso_prefix(c("order_date")) < c("_first_reg")).alias("ord_order_before_signup"),
    )


def validate_orders(st_orders: DataFrame, st_customers: DataFrame, every_rule: bool = False) -> DataFrame:
    """Raw order rows breaking any of ten rules, including orphans and unrefunded negatives.

    ``every_rule`` also counts orders dated before their customer signed up.
    """
    flagged = order_flags(st_orders, st_customers)
    flags = ORDER_FLAGS + ["ord_order_before_signup"] * every_rule
    total = sum((F.col(f) for f in flags[1:]), F.col(flags[0]))
    sample = raw_sample([("OrderID", "order_id"), ("CustID", "customer_id"), ("Amount", "amount"),
                         ("Currency", "currency")])
    return _finish(flagged, "order_id", flags, _severity(total), sample)


def order_facts(st_orders: DataFrame) -> DataFrame:
    """Per raw order id: that it exists, its smallest amount reading and latest ISO date prefix.

    "Exceeds at least one order row" is "exceeds the smallest", and "before at
    least one order row" is "before the latest", so one aggregate row per key
    answers both existence tests.
    """
    return st_orders.where(F.col("order_id").isNotNull()).groupBy(
        F.col("order_id").alias("_ok")).agg(
        F.lit(1).alias("_order_found"),
        F.min(numeric_reading(F.col("amount"))).alias("_order_min_amount"),
        F.max(iso_prefix(F.col("order_date"))).alias("_order_max_iso"))


def payment_flags(st_payments: DataFrame, st_orders: DataFrame) -> DataFrame:
    c = F.col
    facts = order_facts(st_orders)
    joined = st_payments.join(facts, st_payments["order_id"] == facts["_ok"], "left")
    num = numeric_reading(c("amount"))
    pay_iso = iso_prefix(c("payment_date"))
    return joined.select(
        *[c(x) for x in st_payments.columns],
        flag(is_missing(c("payment_id"))).alias("pay_missing_id"),
        flag(is_missing(c("order_id"))).alias("pay_missing_order_id"),
        flag(is_missing(c("amount"))).alias("pay_missing_amount"),
        flag(is_missing(c("payment_date"))).alias("pay_missing_payment_date"),
        flag(is_missing(c("method"))).alias("pay_missing_method"),
        flag(c("order_id").isNotNull() & c("_order_found").isNull()).alias("pay_invalid_order"),
        flag(invalid_amount(c("amount"))).alias("pay_invalid_amount"),
        flag(num < 0).alias("pay_negative_amount"),
        flag(num > c("_order_min_amount")).alias("pay_amount_exceeds_order"),
        flag(pay_iso < c("_order_max_iso")).alias("pay_date_before_order"),
        flag(invalid_date(c("payment_date"))).alias("pay_invalid_payment_date"),
        flag(not_in_domain(c("method"), ALLOWED_METHODS)).alias("pay_invalid_method"),
    )


def validate_payments(st_payments: DataFrame, st_orders: DataFrame, every_rule: bool = False) -> DataFrame:
    """Raw payment rows breaking any of the eleven counted rules (method is shown, not counted).

    ``every_rule`` also counts payments that share order, amount and date with another one.
    """
    flagged, flags = payment_flags(st_payments, st_orders), PAYMENT_FLAGS
    if every_rule:
        flags = PAYMENT_FLAGS + ["pay_duplicate_payment"]
        flagged = flagged.join(_repeated_payments(st_payments), DUPLICATE_KEYS, "left").withColumn(
            "pay_duplicate_payment", flag(F.col("group_rows").isNotNull()))
    counted = [f for f in flags if f not in UNCOUNTED_FLAGS]
    total = sum((F.col(f) for f in counted[1:]), F.col(counted[0]))
    sample = raw_sample([("PaymentID", "payment_id"), ("OrderID", "order_id"), ("Amount", "amount"),
                         ("Method", "method")])
    return _finish(flagged, "payment_id", flags, _severity(total), sample)


def flag_order_before_signup(st_orders: DataFrame, st_customers: DataFrame) -> DataFrame:
    """Orders dated (ISO prefix) before their customer's earliest ISO registration."""
    first_reg = st_customers.where(F.col("customer_id").isNotNull()).groupBy(
        F.col("customer_id").alias("_ck")).agg(
        F.min(iso_prefix(F.col("reg_date"))).alias("first_reg_prefix"))
    orders = st_orders.select(
        F.coalesce(F.col("order_id"), F.lit("NULL_ID")).alias("record_id"), "customer_id",
        iso_prefix(F.col("order_date")).alias("order_date_prefix"))
    joined = orders.join(first_reg, orders["customer_id"] == first_reg["_ck"], "inner")
    return joined.where(F.col("order_date_prefix") < F.col("first_reg_prefix")).select(
        "record_id", "customer_id", "order_date_prefix", "first_reg_prefix")


DUPLICATE_KEYS = ["order_id", "amount", "payment_date"]


def _repeated_payments(st_payments: DataFrame) -> DataFrame:
    """Order, amount and date shared by several payments, with their number."""
    complete = st_payments.where(" and ".join(f"{k} is not null" for k in DUPLICATE_KEYS))
    return complete.groupBy(*DUPLICATE_KEYS).agg(F.count(F.lit(1)).alias("group_rows")).where("group_rows > 1")


def flag_duplicate_payments(st_payments: DataFrame) -> DataFrame:
    """Payments sharing raw (order id, amount, date) with at least one other row.

    The group sizes are counted with a partially aggregated ``groupBy`` and
    joined back, so a hot triple does not pull its rows into one window task.
    """
    return st_payments.join(_repeated_payments(st_payments), DUPLICATE_KEYS, "inner").select(
        F.coalesce(F.col("payment_id"), F.lit("NULL_ID")).alias("record_id"), *DUPLICATE_KEYS, "group_rows")


def consistency_log(validated: dict[str, DataFrame], run_ts) -> DataFrame:
    """Stack validation results, by source table, into the 32-flag consistency log."""
    parts = []
    for source, df in validated.items():
        present = set(df.columns)
        cols = [
            F.lit(source).alias("source_table"), "record_id",
            F.lit(run_ts).cast("timestamp").alias("check_timestamp"), "severity",
            F.lit(DESCRIPTIONS[source]).alias("issue_description"), "raw_data_sample",
            "total_issues",
        ] + [(F.col(f) if f in present else F.lit(0)).cast("int").alias(f) for f in LOG_FLAGS]
        parts.append(df.select(*cols))
    return reduce(DataFrame.unionByName, parts)


def with_log_ids(log: DataFrame, ignore: tuple[str, ...] = ("check_timestamp",)) -> DataFrame:
    """Give each log row an id that is unique in the run and repeatable across reruns.

    The id hashes every logged column except the run time (so a rerun gives
    the same ids).  Identical log rows are counted with a
    partially aggregated ``groupBy`` and re-expanded with an occurrence number.
    The flags are the bits of one number there, which halves what a task holds.
    A row that recurs very often is expanded in ranges of numbers by several tasks.
    """
    cols = [c for c in log.columns if c != "log_id"]
    flags = [c for c in LOG_FLAGS if c in cols]
    bits = reduce(Column.bitwiseOR, [F.shiftleft(F.col(f).cast("long"), i) for i, f in enumerate(flags)], F.lit(0).cast("long"))
    counted = log.groupBy(*[c for c in cols if c not in flags], bits.alias("_flags")).agg(F.count(F.lit(1)).alias("_copies"))
    unpacked = {f: F.shiftright("_flags", i).bitwiseAND(F.lit(1)).cast("int").alias(f) for i, f in enumerate(flags)}
    grouped = counted.select(*[unpacked.get(c, F.col(c)) for c in cols], "_copies")
    content = F.sha2(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                        for c in cols if c not in ignore]), 256)
    first = F.explode(F.sequence(F.lit(1), F.col("_copies"), F.lit(COPIES_AT_ONCE)))
    often = grouped.where(F.col("_copies") > COPIES_AT_ONCE).withColumn("_first", first).repartition("_first", *cols)
    ranges = grouped.where(F.col("_copies") <= COPIES_AT_ONCE).withColumn("_first", F.lit(1).cast("long")).unionByName(often)
    last = F.least("_copies", F.col("_first") + COPIES_AT_ONCE - 1)
    expanded = ranges.withColumn("_occ", F.explode(F.sequence("_first", last)))
    ided = expanded.withColumn("log_id", F.concat(content.substr(1, 32), F.lit("-"),
                                                  F.col("_occ").cast("string")))
    return ided.select("log_id", *cols)
