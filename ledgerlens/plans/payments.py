"""Payment-behaviour reports, from raw staging through cleansing."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import kpis
from ledgerlens.plans.warehouse import cleansed, read_warehouse, warehouse_refresh
from ledgerlens.runtime import table_path
from ledgerlens.sources.sinks import export_csv


def details_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-rooted payment detail, from raw staging through cleansing.

    The plan reads each cleansed input more than once (see ``payment_details``);
    recomputing those scans measured faster than caching them, so nothing is
    persisted.
    """
    dw = cleansed(spark, data_dir)
    return kpis.payment_details(dw["dw_customers"], dw["dw_orders"], dw["dw_payments"])


def payment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return details_from_staging(spark, data_dir)


def customer_behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.customer_behavior_summary(details_from_staging(spark, data_dir))


def behavior_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.behavior_segment_summary(details_from_staging(spark, data_dir))


def revenue_quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.revenue_quartile_summary(details_from_staging(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, n: int = 10,
                  positive_only: bool = False) -> DataFrame:
    return kpis.top_customers(details_from_staging(spark, data_dir), n, positive_only)


def risky_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return kpis.risky_customers(details_from_staging(spark, data_dir), n)


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.delay_distribution(details_from_staging(spark, data_dir))


def payment_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.payment_executive_summary(details_from_staging(spark, data_dir))


def payment_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.payment_executive_summary(details_from_staging(spark, data_dir), approximate=True)


def revenue_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.revenue_quartiles_approx(details_from_staging(spark, data_dir))


PAYMENT_REPORTS = {
    "customer_behavior_summary": kpis.customer_behavior_summary,
    "behavior_segment_summary": kpis.behavior_segment_summary,
    "revenue_quartile_summary": kpis.revenue_quartile_summary,
    "top_customers": kpis.top_customers,
    "risky_customers": kpis.risky_customers,
    "delay_distribution": kpis.delay_distribution,
    "payment_executive_summary": kpis.payment_executive_summary,
}


def payment_report_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the warehouse, then write the seven payment reports as header CSV folders.

    All reports read the same freshly written warehouse snapshot.
    """
    warehouse_refresh(spark, data_dir, root)
    dw = read_warehouse(spark, root)
    details = kpis.payment_details(dw["dw_customers"], dw["dw_orders"], dw["dw_payments"])
    rows = []
    for name, report in PAYMENT_REPORTS.items():
        path = posixpath.join(table_path(spark, "payment_reports", root), name)
        rows.append((name, export_csv(report(details), path)))
    return spark.createDataFrame(rows, "report string, rows_written bigint")


def monthly_payment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    dw = cleansed(spark, data_dir)
    once = dw["dw_customers"].dropDuplicates(["customer_id_norm"])  # so that each payment counts once
    return kpis.monthly_payment_trend(kpis.payment_details(once, dw["dw_orders"], dw["dw_payments"]))


def currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.currency_totals(cleansed(spark, data_dir)["dw_orders"])
