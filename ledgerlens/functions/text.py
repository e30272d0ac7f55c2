"""Text cleaning expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors' JVMs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address shape accepted as a valid e-mail; ``\z`` ends the text (unlike ``$``,
# which would also accept a trailing newline).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# ISO day shape tested on the first ten characters of a raw date.
ISO_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Raw texts that mean "no value" in the date and amount rules.
DATE_PLACEHOLDERS = ["", "NULL", "null", "N/A"]
AMOUNT_PLACEHOLDERS = ["", "NULL", "null", "N/A", "unknown"]

NUMERIC_READING_TYPE = "decimal(38,8)"
MONEY_TYPE = "decimal(18,4)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; every other value stays byte for byte."""
    c = col_(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def digits(c: str | Column) -> Column:
    """Only the characters 0-9 of a value, NULL when none are left."""
    d = F.regexp_replace(col_(c), r"[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def digits_as_long(c: str | Column) -> Column:
    """All digits of a value read as a whole number; NULL if none or too long."""
    return _try_cast(digits(c), "bigint")


def has_digit(c: str | Column) -> Column:
    """1 when the raw value holds at least one digit, else 0 (NULL gives 0)."""
    return F.when(col_(c).rlike("[0-9]"), 1).otherwise(0)


def numeric_text(c: str | Column) -> Column:
    """The value with everything but digits, '.' and '-' removed."""
    return F.regexp_replace(col_(c), r"[^0-9.\-]", "")


def numeric_reading(c: str | Column, type_: str = NUMERIC_READING_TYPE) -> Column:
    """The digits-dot-minus text read as a decimal, NULL when that fails."""
    return _try_cast(numeric_text(c), type_)


def is_missing(c: str | Column) -> Column:
    """NULL or only spaces."""
    c = col_(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def flag(cond: Column) -> Column:
    """A 0/1 integer flag; an unknown (NULL) condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def iso_prefix(c: str | Column) -> Column:
    """First ten characters of a raw date when they have the ISO day shape."""
    p = F.substring(col_(c), 1, 10)
    return F.when(p.rlike(ISO_PREFIX_PATTERN), p)


def _try_cast(c: Column, type_: str) -> Column:
    return c.try_cast(type_)
