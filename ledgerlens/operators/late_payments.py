"""Which new orders won't be paid in time, learned from how customers paid before.

Every customer has a late share of their own, and these shares follow a Beta distribution
whose mean and spread are estimated over all customers.  A customer's forecast is the
expected share given their past orders: few orders stay near the mean, many speak for
themselves.  The model is a table with a row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAYS_TO_PAY = 30


def dated_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order with a date: ``due``, and whether a payment came by then (``in_time``)."""
    first = F.min(F.struct("order_date", F.col("customer_id").isNull().alias("unknown"), "customer_id")).alias("o")
    dated = orders.where("order_id is not null and order_date is not null").groupBy("order_id").agg(first).select(
        "order_id", "o.customer_id", "o.order_date", F.date_add("o.order_date", DAYS_TO_PAY).alias("due"))
    paid = payments.where("order_id is not null").groupBy("order_id").agg(F.min("payment_date").alias("first_payment"))
    return dated.join(paid, "order_id", "left").withColumn(
        "in_time", F.coalesce(F.col("first_payment") <= F.col("due"), F.lit(False))).drop("first_payment")


def cutoff_date(orders: DataFrame, share: float = 0.8):
    """The earliest order date with at least ``share`` of all orders before it; None when there is none."""
    days = orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("n"))
    # One row per calendar day.
    before = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    counted = days.select("order_date", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), total.alias("total"))
    return counted.where(F.col("before") >= F.col("total") * share).agg(F.min("order_date")).first()[0]


def fit_late_shares(orders: DataFrame, cutoff) -> DataFrame:
    """``customer_id`` and ``late_probability`` from orders that were due before ``cutoff``.

    ``known`` is false in the one row for customers without such orders.  Orders without a
    customer share the row of the NULL identifier.
    """
    past = orders.where(F.col("due") < F.lit(cutoff)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("in_time")).alias("late"))
    several = F.when(F.col("n") > 1, F.col("late") * (F.col("late") - 1) / (F.col("n") * (F.col("n") - 1)))
    moments = past.where("customer_id is not null").agg(
        F.avg(F.col("late") / F.col("n")).alias("mean"), F.avg(several).alias("square")).first()
    mean = min(max(0.5 if moments["mean"] is None else moments["mean"], 0.001), 0.999)
    spread = max((moments["square"] or 0.0) - mean * mean, 1e-6)
    weight = max(mean * (1 - mean) / spread - 1, 0.5)  # the mean counts as so many orders
    shares = past.select("customer_id", ((F.col("late") + weight * mean) / (F.col("n") + weight)).alias("late_probability"),
                         F.lit(True).alias("known"))
    others = orders.sparkSession.createDataFrame([(None, mean, False)], "customer_id long, late_probability double, known boolean")
    return shares.unionByName(others).withColumn("cutoff", F.lit(cutoff).cast("date"))


def forecast_late(orders: DataFrame, model: DataFrame, cutoff, latest_payment) -> DataFrame:
    """Orders dated on or after ``cutoff`` with their forecast, and what happened where that is known."""
    new = orders.where(F.col("order_date") >= F.lit(cutoff))
    shares = model.where("known").select(F.col("customer_id").alias("_customer"), "late_probability")
    default = model.where("not known").first()["late_probability"]
    late = F.when(F.col("due") <= F.lit(latest_payment).cast("date"), ~F.col("in_time"))
    return new.join(shares, F.col("customer_id").eqNullSafe(F.col("_customer")), "left").select(
        "order_id", "customer_id", "order_date", late.alias("late"),
        F.coalesce("late_probability", F.lit(default)).alias("late_probability"))
