"""Preparation and feature runs over the earlier warehouse export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import features as feat
from ledgerlens.runtime import read_table, table_path
from ledgerlens.sources.exports import read_clean_export
from ledgerlens.sources.sinks import read_latest, refresh_table

EXPORTS = {"customers": "export_customers", "orders": "export_orders",
           "payments": "export_payments"}


def read_export(spark: SparkSession, data_dir: str, table: str = "export_customers") -> DataFrame:
    """One export table with staging names and typed values."""
    return read_clean_export(spark, data_dir, table)


def exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {k: read_clean_export(spark, data_dir, v) for k, v in EXPORTS.items()}


def kept_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {k: feat.drop_missing_keys(df, feat.KEY_FILTERS[k])
            for k, df in exports(spark, data_dir).items()}


def merged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged payment rows, computed lazily from the exports."""
    kept = kept_exports(spark, data_dir)
    return feat.merge_payments(kept["customers"], kept["orders"], kept["payments"])


def merged_payments_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write merged payments, all customers with an id, and the customer summary."""
    kept = kept_exports(spark, data_dir)
    merged = feat.merge_payments(kept["customers"], kept["orders"], kept["payments"])
    merged_path = table_path(spark, "merged_payments", root)
    refresh_table(merged, merged_path)
    written = read_latest(spark, merged_path)
    refresh_table(kept["customers"], table_path(spark, "customers_with_id", root))
    refresh_table(feat.customer_coverage(kept["customers"], written),
                  table_path(spark, "customer_summary", root))
    return written


def merge_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    read = exports(spark, data_dir)
    kept = {k: feat.drop_missing_keys(df, feat.KEY_FILTERS[k]) for k, df in read.items()}
    merged = feat.merge_payments(kept["customers"], kept["orders"], kept["payments"])
    return feat.merge_funnel(read, kept, merged)


def customer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = kept_exports(spark, data_dir)
    merged = feat.merge_payments(kept["customers"], kept["orders"], kept["payments"])
    return feat.customer_coverage(kept["customers"], merged)


def customer_features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features computed lazily from the exports (nothing written)."""
    return feat.customer_features(merged_payments(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the per-customer feature table and return it as written."""
    path = table_path(spark, "customer_features", root)
    refresh_table(customer_features_of(spark, data_dir), path)
    return read_latest(spark, path)


def standardize_features(spark: SparkSession, data_dir: str,
                         features: list[str] | None = None) -> DataFrame:
    scaled, _ = feat.standardize(customer_features_of(spark, data_dir), features or feat.FEATURES)
    return scaled


def expand_partial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.expand_partial_features(read_table(spark, data_dir, "prospects"))
