"""Validation runs and quality reports over the raw staging tables."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import quality_reports as qr
from ledgerlens.operators import validation
from ledgerlens.runtime import table_path
from ledgerlens.sources.sinks import export_csv, read_latest, refresh_table
from ledgerlens.sources.staging import read_staging

LOG_TABLE = "consistency_log"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _staging(spark: SparkSession, data_dir: str):
    return (read_staging(spark, data_dir, "st_customers"),
            read_staging(spark, data_dir, "st_orders"),
            read_staging(spark, data_dir, "st_payments"))


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_customers(read_staging(spark, data_dir, "st_customers"))


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_orders(read_staging(spark, data_dir, "st_orders"),
                                      read_staging(spark, data_dir, "st_customers"))


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_payments(read_staging(spark, data_dir, "st_payments"),
                                        read_staging(spark, data_dir, "st_orders"))


def flag_order_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.flag_order_before_signup(read_staging(spark, data_dir, "st_orders"),
                                               read_staging(spark, data_dir, "st_customers"))


def flag_duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.flag_duplicate_payments(read_staging(spark, data_dir, "st_payments"))


def log_rows(validated: dict[str, DataFrame], run_ts: dt.datetime | None = None) -> DataFrame:
    """Validation results as log rows of one run, by default of this moment."""
    return validation.consistency_log(validated, run_ts or _now())


def build_log(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None,
              with_ids: bool = True, every_rule: bool = False) -> DataFrame:
    """The consistency log of one run, computed lazily (not written).

    Reports do not need ``log_id``; ``with_ids=False`` leaves it NULL and
    skips the shuffle that numbers repeated rows.
    """
    customers, orders, payments = _staging(spark, data_dir)
    log = log_rows({
        "ST_CUSTOMERS": validation.validate_customers(customers),
        "ST_ORDERS": validation.validate_orders(orders, customers, every_rule),
        "ST_PAYMENTS": validation.validate_payments(payments, orders, every_rule)}, run_ts)
    if with_ids:
        log = validation.with_log_ids(log)
    else:
        log = log.withColumn("log_id", F.lit(None).cast("string"))
    return log.select(*validation.LOG_HEAD, *validation.LOG_FLAGS)


def report_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log rows that the quality reports aggregate (no ids needed)."""
    return build_log(spark, data_dir, with_ids=False)


def consistency_log_run(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None,
                        root: str | None = None, every_rule: bool = False) -> DataFrame:
    """Replace the consistency log, partitioned by source table, and return it as written."""
    path = table_path(spark, LOG_TABLE, root)
    refresh_table(build_log(spark, data_dir, run_ts, every_rule=every_rule), path, partition_by=["source_table"])
    return read_log(spark, root)


def consistency_log_all_rules(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None,
                              root: str | None = None) -> DataFrame:
    """The consistency log with orders before signup and duplicate payments flagged and counted too."""
    return consistency_log_run(spark, data_dir, run_ts, root, every_rule=True)


def read_log(spark: SparkSession, root: str | None = None) -> DataFrame:
    log = read_latest(spark, table_path(spark, LOG_TABLE, root))
    return log.select(*validation.LOG_HEAD, *validation.LOG_FLAGS)


def staging_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [read_staging(spark, data_dir, t).agg(F.count(F.lit(1)).alias("total_rows")).select(
        F.lit(t.upper()).alias("source_table"), "total_rows")
        for t in ("st_customers", "st_orders", "st_payments")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dq_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return qr.dq_run_counts(report_log(spark, data_dir))


def dq_severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return qr.dq_severity_summary(report_log(spark, data_dir))


def dq_headline_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return qr.dq_headline_rules(report_log(spark, data_dir))


def dq_critical_records(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return qr.dq_critical_records(report_log(spark, data_dir), n)


def dq_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return qr.dq_executive_summary(report_log(spark, data_dir))


def dq_issues_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return qr.dq_issues_by_table(report_log(spark, data_dir))


def dq_top_rules(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return qr.dq_top_rules(report_log(spark, data_dir), n=n)


def dq_severity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return qr.dq_severity_share(report_log(spark, data_dir))


def dq_worst_customers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return qr.dq_worst_customers(report_log(spark, data_dir), n)


def dq_worst_orders(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return qr.dq_worst_orders(report_log(spark, data_dir), n)


def dq_worst_payments(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return qr.dq_worst_payments(report_log(spark, data_dir), n)


def dq_table_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return qr.dq_table_scores(staging_counts(spark, data_dir), report_log(spark, data_dir))


def quality_report_export(spark: SparkSession, data_dir: str, root: str | None = None,
                          run_ts: dt.datetime | None = None) -> DataFrame:
    """Write the consistency log, then each quality report to its own header CSV folder.

    All reports read the one log that this run wrote.
    """
    consistency_log_run(spark, data_dir, run_ts, root)
    log = read_log(spark, root)
    reports = {
        "dq_executive_summary": qr.dq_executive_summary(log),
        "dq_issues_by_table": qr.dq_issues_by_table(log),
        "dq_top_rules": qr.dq_top_rules(log),
        "dq_severity_share": qr.dq_severity_share(log),
        "dq_critical_records": qr.dq_critical_records(log, 20),
        "dq_worst_customers": qr.dq_worst_customers(log),
        "dq_worst_orders": qr.dq_worst_orders(log),
        "dq_worst_payments": qr.dq_worst_payments(log),
        "dq_table_scores": qr.dq_table_scores(staging_counts(spark, data_dir), log),
    }
    rows = []
    for name, df in reports.items():
        path = posixpath.join(table_path(spark, "quality_reports", root), name)
        rows.append((name, export_csv(df, path)))
    return spark.createDataFrame(rows, "report string, rows_written bigint")
