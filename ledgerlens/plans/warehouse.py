"""Cleansing runs: staging tables to the typed warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleansing
from ledgerlens.runtime import table_path
from ledgerlens.sources.sinks import read_latest, refresh_table
from ledgerlens.sources.staging import STAGING_COLUMNS, read_staging

DW_TABLES = ("dw_customers", "dw_orders", "dw_payments")


def read_staging_table(spark: SparkSession, data_dir: str, table: str = "st_customers") -> DataFrame:
    """One raw staging table as all-text columns, empty strings as NULL."""
    return read_staging(spark, data_dir, table)


def cleansed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three cleansed tables, computed lazily from staging."""
    return {
        "dw_customers": cleansing.cleanse_customers(read_staging(spark, data_dir, "st_customers")),
        "dw_orders": cleansing.cleanse_orders(read_staging(spark, data_dir, "st_orders")),
        "dw_payments": cleansing.cleanse_payments(read_staging(spark, data_dir, "st_payments")),
    }


def cleanse_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.cleanse_customers(read_staging(spark, data_dir, "st_customers"))


def cleanse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.cleanse_orders(read_staging(spark, data_dir, "st_orders"))


def cleanse_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.cleanse_payments(read_staging(spark, data_dir, "st_payments"))


def warehouse_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild dw_customers, dw_orders and dw_payments in full; report what was written.

    Each table is replaced whole, so a stopped run leaves no mixture once it
    is run again.  The report is computed from the written tables.
    """
    rows = []
    for name, df in cleansed(spark, data_dir).items():
        path = table_path(spark, name, root)
        written = refresh_table(df, path)
        key = cleansing.DW_KEYS[name]
        back = read_latest(spark, path).agg(
            F.count(F.lit(1)).alias("rows_written"),
            F.sum("dq_score").cast("bigint").alias("dq_score_sum"),
            F.count_if(F.col(key).isNull()).alias("null_keys"))
        check = back.first()
        if check["rows_written"] != written:
            raise RuntimeError(f"{name}: read back {check['rows_written']} rows, wrote {written}")
        rows.append((name, check["rows_written"], check["dq_score_sum"] or 0, check["null_keys"]))
    return spark.createDataFrame(
        rows, "table_name string, rows_written bigint, dq_score_sum bigint, null_keys bigint")


def read_warehouse(spark: SparkSession, root: str | None = None) -> dict[str, DataFrame]:
    return {name: read_latest(spark, table_path(spark, name, root)) for name in DW_TABLES}


def reconcile_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing customer keys of orders before and after cleansing, and missing order keys of payments."""
    orders = read_staging(spark, data_dir, "st_orders")
    payments = read_staging(spark, data_dir, "st_payments")
    clean = cleansing.cleanse_orders(orders)
    raw_o = orders.agg(F.count_if(F.col("customer_id").isNull()).alias("n")).select(
        F.lit("raw_order_customer").alias("check_name"), F.col("n").alias("null_rows"))
    clean_o = clean.agg(F.count_if(F.col("customer_id_norm").isNull()).alias("n")).select(
        F.lit("clean_order_customer").alias("check_name"), F.col("n").alias("null_rows"))
    raw_p = payments.agg(F.count_if(F.col("order_id").isNull()).alias("n")).select(
        F.lit("raw_payment_order").alias("check_name"), F.col("n").alias("null_rows"))
    return raw_o.unionByName(clean_o).unionByName(raw_p)


__all__ = ["STAGING_COLUMNS", "DW_TABLES"]
