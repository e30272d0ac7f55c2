"""Earlier warehouse exports: typed again from CSV-shaped text.

Columns are renamed to the staging names (``*_clean`` and ``*_norm`` lose the
suffix, ``amount_num`` becomes ``amount``, ``payment_method_clean`` becomes
``method``).  Dates are ``dd-MON-yy``; numbers must be plain decimals.
Anything else becomes NULL rather than failing the job.

A data folder holds an export as a Parquet table or, where ``write_clean_export`` made
it, as runs of CSV files with a header.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import export_date
from ledgerlens.functions.text import MONEY_TYPE, blank_to_null
from ledgerlens.runtime import read_table, spread
from ledgerlens.sources.sinks import CSV_OPTIONS, latest_run, new_run, read_csv_export

EXPORT_TABLES = ("export_customers", "export_orders", "export_payments")

# A plain signed decimal number: digits with at most one dot.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

_RENAMES = {
    "customer_id_norm": "customer_id",
    "full_name_clean": "full_name",
    "email_clean": "email",
    "phone_clean": "phone",
    "reg_date_clean": "reg_date",
    "order_id_clean": "order_id",
    "order_id_norm": "order_id",
    "order_date_clean": "order_date",
    "amount_num": "amount",
    "currency_clean": "currency",
    "payment_id_clean": "payment_id",
    "payment_date_clean": "payment_date",
    "payment_method_clean": "method",
}

_DATE_COLUMNS = {"reg_date", "order_date", "payment_date"}
_KEY_COLUMNS = {"customer_id", "order_id"}
_INT_COLUMNS = {
    "email_valid_flag", "phone_valid_flag", "reg_date_valid_flag", "name_valid_flag",
    "customer_valid_flag", "order_date_valid_flag", "amount_valid_flag", "currency_valid_flag",
    "order_valid_flag", "date_valid_flag", "payment_method_clean_flag", "dq_score",
}


def _plain_number(c: Column, type_: str) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(type_))


def _integral(c: Column, type_: str) -> Column:
    """The number if the text is a plain decimal with an integral value."""
    t = F.trim(c)
    num = t.try_cast("decimal(38,8)")
    ok = t.rlike(PLAIN_DECIMAL) & (num == F.floor(num))
    return F.when(ok, num.try_cast(type_))


def conform_export(df: DataFrame) -> DataFrame:
    """Rename and type the columns of an export frame."""
    cols = []
    for name in df.columns:
        target = _RENAMES.get(name, name)
        c = F.col(name).cast("string")
        if target in _DATE_COLUMNS:
            cols.append(export_date(c).alias(target))
        elif target == "amount":
            cols.append(_plain_number(c, MONEY_TYPE).alias(target))
        elif target in _KEY_COLUMNS:
            cols.append(_integral(c, "bigint").alias(target))
        elif target in _INT_COLUMNS:
            cols.append(_integral(c, "int").alias(target))
        else:
            cols.append(blank_to_null(c).alias(target))
    return df.select(cols)


def read_clean_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``export_customers``, ``export_orders`` or ``export_payments``."""
    if table not in EXPORT_TABLES:
        raise ValueError(f"unknown export table {table!r}")
    run = latest_run(spark, posixpath.join(data_dir.rstrip("/"), table))
    return conform_export(spread(read_csv_export(spark, run) if run else read_table(spark, data_dir, table)))


def export_text(clean: DataFrame) -> DataFrame:
    """Cleansed columns as export text; dates that two-digit years can't hold are left out."""
    def text(name: str, type_: str) -> Column:
        c = F.col(name)
        if type_ != "date":
            return c.cast("string")
        return F.when(F.year(c).between(1969, 2068), F.upper(F.date_format(c, "dd-MMM-yy")))

    return clean.select(*[text(name, type_).alias(name) for name, type_ in clean.dtypes])


def write_clean_export(rows: DataFrame, folder: str, table: str) -> None:
    """Make text ``rows`` the content of one export below ``folder``."""
    rows.write.options(**CSV_OPTIONS).csv(new_run(posixpath.join(folder, table)))
