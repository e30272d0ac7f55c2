"""Whole runs that write tables: full replacement, rerun safety, read-back counts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlens.plans import payments, quality, warehouse
from ledgerlens.runtime import table_path
from ledgerlens.sources.sinks import export_csv, latest_run, read_csv_export, read_latest, refresh_table


def test_warehouse_refresh_is_rerunnable(spark, sf001, tmp_path):
    root = str(tmp_path / "wh")
    first = {r.table_name: r for r in warehouse.warehouse_refresh(spark, sf001, root).collect()}
    second = {r.table_name: r for r in warehouse.warehouse_refresh(spark, sf001, root).collect()}
    assert first == second
    for name, r in first.items():
        assert read_latest(spark, table_path(spark, name, root)).count() == r.rows_written
    assert first["dw_customers"].rows_written == spark.read.parquet(
        os.path.join(sf001, "st_customers.parquet")).count()


def test_consistency_log_ids_and_partitions(spark, sf001, tmp_path):
    root = str(tmp_path / "wh")
    a = quality.consistency_log_run(spark, sf001, dt.datetime(2024, 1, 1), root)
    ids_a = {r.log_id for r in a.select("log_id").collect()}
    assert len(ids_a) == a.count()
    b = quality.consistency_log_run(spark, sf001, dt.datetime(2024, 2, 1), root)
    assert {r.log_id for r in b.select("log_id").collect()} == ids_a
    assert b.where(F.col("check_timestamp") != F.lit(dt.datetime(2024, 2, 1))).count() == 0
    parts = sorted(os.listdir(latest_run(spark, table_path(spark, quality.LOG_TABLE, root))))
    assert [p for p in parts if p.startswith("source_table=")] == [
        "source_table=ST_CUSTOMERS", "source_table=ST_ORDERS", "source_table=ST_PAYMENTS"]
    counts = {r.source_table: r.logged_rows for r in quality.dq_run_counts(spark, sf001).collect()}
    assert counts[None] == sum(v for k, v in counts.items() if k is not None) == b.count()


def test_report_exports_read_back(spark, sf001, tmp_path):
    root = str(tmp_path / "wh")
    out = {r.report: r.rows_written for r in payments.payment_report_export(spark, sf001, root).collect()}
    assert len(out) == 7 and out["payment_executive_summary"] == 1
    q = {r.report: r.rows_written for r in quality.quality_report_export(spark, sf001, root).collect()}
    assert len(q) == 9 and q["dq_table_scores"] == 3


def test_earlier_frames_stay_readable_and_empty_partitioned_tables_can_be_read(spark, tmp_path):
    path = str(tmp_path / "table")
    refresh_table(spark.range(5), path)
    first = read_latest(spark, path)
    refresh_table(spark.range(7), path)
    assert (first.count(), read_latest(spark, path).count()) == (5, 7)
    part = spark.createDataFrame([], "a int, b string")
    assert refresh_table(part, path, ["b"]) == 0
    assert read_latest(spark, path).columns == ["a", "b"]


def test_csv_exports_keep_spaces_quotes_and_line_breaks(spark, tmp_path):
    values = [" a ", 'say "x", y', "two\nlines", "back\\slash", "tab\t"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").coalesce(1)
    assert export_csv(df, str(tmp_path / "csv")) == len(values)
    assert {r.v for r in read_csv_export(spark, str(tmp_path / "csv"), df).collect()} == set(values)
