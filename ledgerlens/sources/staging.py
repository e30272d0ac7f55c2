"""Raw staging tables: five untyped text columns each.

The schema is explicit.  A file whose columns differ from it is rejected
instead of being silently padded with NULLs.  An empty string is the same as
no value (the source systems store it that way); every other text, including
only spaces, ``NULL`` and ``N/A``, is kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.functions.text import blank_to_null
from ledgerlens.runtime import read_table, spread

STAGING_COLUMNS: dict[str, list[str]] = {
    "st_customers": ["customer_id", "full_name", "email", "phone", "reg_date"],
    "st_orders": ["order_id", "customer_id", "order_date", "amount", "currency"],
    "st_payments": ["payment_id", "order_id", "payment_date", "amount", "method"],
}


def staging_schema(table: str) -> T.StructType:
    """All-text schema of one staging table."""
    try:
        cols = STAGING_COLUMNS[table]
    except KeyError as exc:
        raise ValueError(f"unknown staging table {table!r}") from exc
    return T.StructType([T.StructField(c, T.StringType(), True) for c in cols])


def check_columns(found: list[str], table: str) -> None:
    expected = STAGING_COLUMNS[table]
    missing = [c for c in expected if c not in found]
    extra = [c for c in found if c not in expected]
    if missing or extra:
        raise ValueError(f"{table}: missing columns {missing}, unexpected columns {extra}")


def conform_staging(df: DataFrame, table: str) -> DataFrame:
    """Check a raw frame against the staging schema and normalise empty strings."""
    check_columns(df.columns, table)
    return df.select(
        [blank_to_null(df[c].cast("string")).alias(c) for c in STAGING_COLUMNS[table]])


def read_staging(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load one raw staging table (``st_customers``, ``st_orders`` or ``st_payments``)."""
    schema = staging_schema(table)
    raw = read_table(spark, data_dir, table)
    check_columns(raw.columns, table)
    for field in raw.schema.fields:
        if not isinstance(field.dataType, T.StringType):
            raise ValueError(f"{table}.{field.name} is {field.dataType.simpleString()}, not text")
    return conform_staging(spread(raw.select(*schema.fieldNames())), table)


def read_all_staging(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_staging(spark, data_dir, t) for t in STAGING_COLUMNS}
