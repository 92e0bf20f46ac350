"""Strict parsers for numeric values stored as strings in the published files."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    replace,
    rint,
    substring,
    trim,
    unix_seconds,
    when,
)


def parse_unsigned_int(text: Column | str) -> Column:
    """Parse one to nine digits as an int, ignoring surrounding spaces; otherwise return null."""
    digits = trim(text)
    return when(digits.rlike(r"\A[0-9]{1,9}\z"), digits.try_cast("int"))


def is_valid_price(col_name: str) -> Column:
    """Check whether the column is a price such as ``7``, ``7,5`` or ``7.50``. Null is invalid."""
    return col(col_name).rlike(r"\A[0-9]{1,6}(?:[.,][0-9]{1,2})?\z").eqNullSafe(True)


def cents(col_name: str) -> Column:
    """Parse a valid price into integer cents, which are cheaper to process than decimals."""
    # A price has at most eight digits, so the double is exact after rounding.
    euros = replace(col_name, lit(","), lit(".")).try_cast("double")
    return when(is_valid_price(col_name), rint(euros * 100).try_cast("int"))


def cents_to_decimal(amount_cents: Column) -> Column:
    """Convert cents to an exact decimal amount."""
    return (amount_cents.cast("decimal(18,0)") * lit(Decimal("0.01"))).cast(
        "decimal(18,2)"
    )


def is_valid_isbn(col_name: str) -> Column:
    """Check whether the column is exactly 13 digits with a valid check digit. Null is invalid."""
    weighted_digits = (
        (F.ascii(substring(col_name, position, 1)) - ord("0"))
        * (1 if position % 2 else 3)
        for position in range(1, 14)
    )
    is_well_formed = col(col_name).rlike(r"\A[0-9]{13}\z")
    return when(is_well_formed, sum(weighted_digits) % 10 == 0).otherwise(False)


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / (24 * 60 * 60)).cast("int")
    )
