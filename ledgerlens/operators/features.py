"""Preparation and per-customer features from the warehouse export.

The export is joined payment-rooted: orders are left-joined to customers (an
order with an unknown customer survives), and payments are kept only where an
order matched.  Features summarise each customer's merged rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import group_quantiles
from ledgerlens.runtime import written

FEATURES = [
    "order_id_nunique", "payment_id_count", "amount_sum", "amount_mean", "amount_median",
    "amount_std", "amount_order_sum", "amount_order_mean", "amount_order_median",
    "payment_delay_days_mean", "payment_delay_days_median", "payment_delay_days_min",
    "payment_delay_days_max", "payment_delay_days_std", "recency_days",
    "customer_lifetime_days", "payment_frequency",
]
ANOMALY_FEATURES = ["order_id_nunique", "payment_id_count", "amount_sum", "amount_mean",
                    "payment_delay_days_mean", "payment_delay_days_max", "recency_days",
                    "payment_frequency"]
UNKNOWN_METHOD = "unknown"

CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "phone", "reg_date", "email_valid_flag",
                    "phone_valid_flag", "reg_date_valid_flag", "name_valid_flag", "dq_score"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "amount", "currency",
                 "customer_valid_flag", "order_date_valid_flag", "amount_valid_flag",
                 "currency_valid_flag", "dq_score"]
PAYMENT_COLUMNS = ["payment_id", "order_id", "payment_date", "amount", "method",
                   "order_valid_flag", "date_valid_flag", "amount_valid_flag",
                   "payment_method_clean_flag", "dq_score"]

KEY_FILTERS = {
    "customers": ["customer_id"],
    "orders": ["order_id", "customer_id"],
    "payments": ["payment_id", "order_id"],
}


def drop_missing_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose own id and parent id are all present."""
    return df.dropna(subset=keys)


def merge_payments(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments joined to their orders, and those to their customers.

    Clashing customer columns get ``_cust`` and clashing order columns
    ``_order``.  Repeated keys multiply rows, as in any relational join.
    """
    cust = customers.select(
        *[F.col(c).alias(c + "_cust") if c in ORDER_COLUMNS and c != "customer_id"
          else F.col(c).alias("_c_customer_id") if c == "customer_id" else F.col(c)
          for c in CUSTOMER_COLUMNS])
    ords = orders.select(*ORDER_COLUMNS)
    # Left join: the preserved (order) side is the large one, so skewed order
    # partitions can still be split by adaptive execution.
    with_cust = ords.join(cust, ords["customer_id"] == cust["_c_customer_id"], "left").drop(
        "_c_customer_id")
    order_side = with_cust.select(
        *[F.col(c).alias(c + "_order") if c in PAYMENT_COLUMNS and c != "order_id"
          else F.col(c).alias("_o_order_id") if c == "order_id" else F.col(c)
          for c in with_cust.columns])
    pays = payments.select(*PAYMENT_COLUMNS)
    merged = pays.join(order_side, pays["order_id"] == order_side["_o_order_id"], "inner")
    return merged.select(
        *PAYMENT_COLUMNS, "customer_id", "order_date", "amount_order", "currency",
        "customer_valid_flag", "order_date_valid_flag", "amount_valid_flag_order",
        "currency_valid_flag", "dq_score_order", "full_name", "email", "phone", "reg_date",
        "email_valid_flag", "phone_valid_flag", "reg_date_valid_flag", "name_valid_flag",
        "dq_score_cust")


def merge_funnel(read: dict[str, DataFrame], kept: dict[str, DataFrame],
                 merged: DataFrame) -> DataFrame:
    """Row counts before and after the key filters, and of the merged result."""
    parts = []
    for name in ("customers", "orders", "payments"):
        parts.append(read[name].agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(f"{name}_read").alias("stage"), "value"))
    for name in ("customers", "orders", "payments"):
        parts.append(kept[name].agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(f"{name}_kept").alias("stage"), "value"))
    m = merged.agg(F.count(F.lit(1)).alias("merged_rows"),
                   F.countDistinct("customer_id").alias("merged_customers"),
                   F.countDistinct("order_id").alias("merged_orders"))
    parts.append(m.select(F.inline(F.array(
        F.struct(F.lit("merged_rows").alias("stage"), F.col("merged_rows").alias("value")),
        F.struct(F.lit("merged_customers").alias("stage"), F.col("merged_customers").alias("value")),
        F.struct(F.lit("merged_orders").alias("stage"), F.col("merged_orders").alias("value"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.col("value").cast("bigint").alias("value"))


def customer_coverage(customers: DataFrame, merged: DataFrame) -> DataFrame:
    """Each customer row with whether and how often it appears in merged payments."""
    counts = merged.where(F.col("customer_id").isNotNull()).groupBy(
        F.col("customer_id").alias("_cid")).agg(F.count(F.lit(1)).alias("num_payments"))
    joined = customers.join(counts, customers["customer_id"] == counts["_cid"], "left")
    return joined.select(
        "customer_id", "full_name", "email", "reg_date", "dq_score",
        F.col("num_payments").isNotNull().alias("has_payment_data"),
        F.coalesce(F.col("num_payments"), F.lit(0)).cast("bigint").alias("num_payments"))


def _d(c: str) -> Column:
    return F.col(c).cast("double")


MEDIAN_COLUMNS = {"amount": "amount_median", "amount_order": "amount_order_median",
                  "delay": "payment_delay_days_median"}


MERGED_INPUTS = ["customer_id", "order_id", "payment_id", "amount", "amount_order", "payment_date",
                 "order_date", "reg_date", "method"]


def customer_medians(rows: DataFrame) -> DataFrame:
    """Exact per-customer medians of amount, order amount and delay.

    The three measures are stacked into (customer, measure, value) rows for
    ``group_quantiles``, which spreads a customer with a large share of all
    payments over many tasks.
    """
    stacked = rows.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in MEDIAN_COLUMNS])).alias("s")).select("customer_id", "s.measure", "s.value")
    med = group_quantiles(stacked, ["customer_id", "measure"], "value", [0.5], ["median"])
    return med.groupBy("customer_id").pivot("measure", list(MEDIAN_COLUMNS)).agg(
        F.first("median")).select(
        "customer_id", *[F.col(m).alias(out) for m, out in MEDIAN_COLUMNS.items()])


def customer_aggregates(merged: DataFrame) -> DataFrame:
    """Per customer: counts, amount and delay statistics, payment dates, registration.

    Sums and means of money are taken in exact decimal arithmetic (so they do
    not depend on how rows are partitioned) and reported as doubles.  Medians
    come from ``customer_medians`` and are joined on the customer key.
    """
    rows = merged.where(F.col("customer_id").isNotNull()).withColumn(
        "delay", F.datediff("payment_date", "order_date"))
    return rows.groupBy("customer_id").agg(
        F.countDistinct("order_id").cast("double").alias("order_id_nunique"),
        F.count("payment_id").cast("double").alias("payment_id_count"),
        F.sum("amount").cast("double").alias("amount_sum"),
        F.avg("amount").cast("double").alias("amount_mean"),
        F.stddev_samp(_d("amount")).alias("amount_std"),
        F.sum("amount_order").cast("double").alias("amount_order_sum"),
        F.avg("amount_order").cast("double").alias("amount_order_mean"),
        F.avg("delay").alias("payment_delay_days_mean"),
        F.min("delay").cast("double").alias("payment_delay_days_min"),
        F.max("delay").cast("double").alias("payment_delay_days_max"),
        F.stddev_samp(_d("delay")).alias("payment_delay_days_std"),
        F.min("payment_date").alias("payment_date_min"),
        F.max("payment_date").alias("payment_date_max"),
        F.min("reg_date").alias("reg_date_first"),
        F.mode("method", deterministic=True).alias("preferred_method"),
    ).join(customer_medians(rows), "customer_id", "left")


def customer_features(merged: DataFrame) -> DataFrame:
    """The 17 payment features per paying customer, plus dates and preferred method.

    The as-of date is the latest payment date of all merged rows: a one-row
    aggregate broadcast to every customer.  Missing numeric values become 0
    only after recency, lifetime and frequency are derived; dates stay NULL.
    The merged rows are written once, since aggregates, medians and the date all read them.
    """
    merged = written(merged.select(*MERGED_INPUTS), "merged-payments")
    agg = customer_aggregates(merged)
    as_of = merged.agg(F.max("payment_date").alias("_as_of"))
    joined = agg.crossJoin(F.broadcast(as_of))
    lifetime = F.datediff("_as_of", "reg_date_first").cast("double")
    out = joined.select(
        "*",
        F.datediff("_as_of", "payment_date_max").cast("double").alias("recency_days"),
        lifetime.alias("customer_lifetime_days"),
        (F.col("payment_id_count") / F.when(lifetime == 0, F.lit(1.0)).otherwise(lifetime)
         ).alias("payment_frequency"),
    )
    return out.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        *[F.coalesce(F.col(f), F.lit(0.0)).cast("double").alias(f) for f in FEATURES],
        "payment_date_min", "payment_date_max", "reg_date_first",
        F.coalesce(F.col("preferred_method"), F.lit(UNKNOWN_METHOD)).alias("preferred_method"))


def clean_value(c: Column) -> Column:
    """NULL, NaN and infinite values become 0."""
    d = c.cast("double")
    bad = d.isNull() | F.isnan(d) | (d == float("inf")) | (d == float("-inf"))
    return F.when(bad, F.lit(0.0)).otherwise(d)


def feature_matrix(df: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """Selected features in order; absent columns, NULL, NaN and infinity become 0."""
    cols = [F.col(k) for k in (keep or [])]
    for f in features:
        cols.append((clean_value(F.col(f)) if f in df.columns else F.lit(0.0)).alias(f))
    return df.select(*cols)


def scaling_stats(df: DataFrame, features: list[str]) -> DataFrame:
    """One row: mean and population deviation of each (already cleaned) feature."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    return df.agg(*aggs)


def apply_scaling(df: DataFrame, stats_row: dict, features: list[str],
                  keep: list[str] | None = None) -> DataFrame:
    """(x - mean) / population deviation with literal constants; a constant column gives 0."""
    cols = [F.col(k) for k in (keep or [])]
    for f in features:
        mean = stats_row.get(f"{f}__mean") or 0.0
        std = stats_row.get(f"{f}__std") or 0.0
        if std > 0:
            cols.append(((F.col(f) - F.lit(mean)) / F.lit(std)).alias(f))
        else:
            cols.append(F.lit(0.0).alias(f))
    return df.select(*cols)


def standardize(df: DataFrame, features: list[str], key: str = "customer_id",
                fit_on: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Z-score features with population deviation; statistics from ``fit_on`` if given.

    The statistics are one small row computed by a distributed aggregate; the
    scaling itself is plain column arithmetic with literal constants.
    """
    matrix = feature_matrix(df, features, keep=[key] if key else None)
    base = feature_matrix(fit_on, features) if fit_on is not None else matrix
    stats = scaling_stats(base, features).first().asDict()
    return apply_scaling(matrix, stats, features, keep=[key] if key else None), stats


def expand_partial_features(prospects: DataFrame) -> DataFrame:
    """Estimate the 17 features of each prospect from the seven values a person can enter."""
    d = _d
    orders, payments, amount = d("order_id_nunique"), d("payment_id_count"), d("amount_sum")
    delay_mean, delay_max = d("payment_delay_days_mean"), d("payment_delay_days_max")
    lifetime = d("customer_lifetime_days")
    amount_mean = F.when(payments == 0, amount).otherwise(amount / payments)
    order_sum = amount * 1.02
    order_mean = F.when(orders == 0, order_sum).otherwise(order_sum / orders)
    frequency = F.when(lifetime.isNotNull() & (lifetime > 0), payments / lifetime).otherwise(
        F.lit(0.01))
    return prospects.select(
        F.col("prospect_id").cast("bigint").alias("prospect_id"),
        orders.alias("order_id_nunique"), payments.alias("payment_id_count"),
        amount.alias("amount_sum"), amount_mean.alias("amount_mean"),
        (amount_mean * 0.95).alias("amount_median"), (amount_mean * 0.15).alias("amount_std"),
        order_sum.alias("amount_order_sum"), order_mean.alias("amount_order_mean"),
        (order_mean * 0.98).alias("amount_order_median"),
        delay_mean.alias("payment_delay_days_mean"),
        (delay_mean * 0.9).alias("payment_delay_days_median"),
        (delay_mean * 0.2).alias("payment_delay_days_min"),
        delay_max.alias("payment_delay_days_max"),
        (F.abs(delay_max - delay_mean) * 0.4).alias("payment_delay_days_std"),
        d("recency_days").alias("recency_days"), lifetime.alias("customer_lifetime_days"),
        frequency.alias("payment_frequency"))
