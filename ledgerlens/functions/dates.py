"""Date parsing by the shape of the raw text.

Each raw date is matched against whole-value shapes; the first shape that
matches decides the parsing mask.  Month names are English and any case.
Impossible dates (such as 02/30/2021) give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import col_

# Whole-value shapes of raw dates.
SLASH_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"          # 03/05/2021
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"            # 2021-03-05
DASH_NUMERIC_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"   # 05-03-2021
DASH_MON_SHAPE = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z"    # 05-Mar-2021
DASH_MONTH_SHAPE = r"^[0-9]{2}-[A-Za-z]{3,9}-[0-9]{4}\z"  # 05-March-2021
MON_DD_YYYY_SHAPE = r"^[A-Za-z]{3} [0-9]{2}, [0-9]{4}\z"  # Mar 05, 2021
DD_MONTH_YYYY_SHAPE = r"^[0-9]{2} [A-Za-z]{3,9} [0-9]{4}\z"  # 05 March 2021

# Export dates: two-digit years and a month abbreviation, any case (05-MAR-21).
EXPORT_DATE_SHAPE = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}\z"


def _parse(c: Column, mask: str) -> Column:
    return F.try_to_date(c, mask)


def registration_date(c: str | Column) -> Column:
    """Customer registration date: MM/dd/yyyy, ISO, dd-Mon-yyyy, dd-Month-yyyy, Mon dd, yyyy."""
    c = col_(c)
    return (
        F.when(c.rlike(SLASH_SHAPE), _parse(c, "MM/dd/yyyy"))
        .when(c.rlike(ISO_SHAPE), _parse(c, "yyyy-MM-dd"))
        .when(c.rlike(DASH_MON_SHAPE), _parse(c, "dd-MMM-yyyy"))
        .when(c.rlike(DASH_MONTH_SHAPE),
              F.coalesce(_parse(c, "dd-MMMM-yyyy"), _parse(c, "dd-MMM-yyyy")))
        .when(c.rlike(MON_DD_YYYY_SHAPE), _parse(c, "MMM dd, yyyy"))
    )


def registration_date_flag(c: str | Column) -> Column:
    """Shape nn/nn/nnnn, nn-nn-nnnn or nn-Mon-nnnn."""
    c = col_(c)
    return c.rlike(SLASH_SHAPE) | c.rlike(DASH_NUMERIC_SHAPE) | c.rlike(DASH_MON_SHAPE)


def registration_date_scores(c: str | Column) -> Column:
    """The date part of the customer score: flag shape and a real date."""
    c = col_(c)
    return (
        (c.rlike(SLASH_SHAPE) & _parse(c, "MM/dd/yyyy").isNotNull())
        | (c.rlike(DASH_NUMERIC_SHAPE) & _parse(c, "dd-MM-yyyy").isNotNull())
        | (c.rlike(DASH_MON_SHAPE) & _parse(c, "dd-MMM-yyyy").isNotNull())
    )


def transaction_date(c: str | Column) -> Column:
    """Order and payment dates: MM/dd/yyyy, ISO, dd-Mon-yyyy, dd Month yyyy, dd Mon yyyy."""
    c = col_(c)
    return (
        F.when(c.rlike(SLASH_SHAPE), _parse(c, "MM/dd/yyyy"))
        .when(c.rlike(ISO_SHAPE), _parse(c, "yyyy-MM-dd"))
        .when(c.rlike(DASH_MON_SHAPE), _parse(c, "dd-MMM-yyyy"))
        .when(c.rlike(DD_MONTH_YYYY_SHAPE),
              F.coalesce(_parse(c, "dd MMMM yyyy"), _parse(c, "dd MMM yyyy")))
    )


def transaction_date_flag(c: str | Column) -> Column:
    """1 for the four transaction shapes, even when the date is impossible."""
    c = col_(c)
    return (c.rlike(SLASH_SHAPE) | c.rlike(ISO_SHAPE) | c.rlike(DASH_MON_SHAPE)
            | c.rlike(DD_MONTH_YYYY_SHAPE))


def export_date(c: str | Column) -> Column:
    """dd-MON-yy with the month in any case; years 69-99 are 19xx, 00-68 are 20xx."""
    c = F.trim(col_(c))
    parsed = _parse(c, "dd-MMM-yy")
    # Spark reads a two-digit year into 2000-2099; move 2069-2099 back a century.
    fixed = F.when(F.year(parsed) >= 2069, F.add_months(parsed, -1200)).otherwise(parsed)
    return F.when(c.rlike(EXPORT_DATE_SHAPE), fixed)
