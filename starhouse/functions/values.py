"""Names, ratios, exact money and typed defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType

# Money and rates in silver and gold: 38 digits, nine after the point.
MONEY = DecimalType(38, 9)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last) -> Column:
    """First and last name joined by one space; NULL if either is NULL."""
    return F.concat(_as_col(first), F.lit(" "), _as_col(last))


def exact_decimal(c, precision: int = 38, scale: int = 9) -> Column:
    """Round a number (double or decimal) half-up to ``scale`` places."""
    return _as_col(c).cast(DecimalType(precision, scale))


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as decimal(38,9), NULL when dividing by zero."""
    num = _as_col(numerator).cast(DecimalType(20, 0))
    den = _as_col(denominator).cast(DecimalType(20, 0))
    return F.try_divide(num, den).cast(MONEY)


def convert_amount(amount, rate) -> Column:
    """Exact product of an amount and a rate, kept to nine places.

    Multiplying two decimal(38,9) values would be cut to six places.  The whole
    billions of an amount are therefore split off: both parts times a
    decimal(18,9) rate fit 38 digits exactly, and only the sum's smaller part is rounded.
    Amounts may reach 10^19 and rates 10^9.
    """
    amount, rate = _as_col(amount).cast(DecimalType(28, 9)), _as_col(rate).cast(DecimalType(18, 9))
    billions = F.floor(amount / F.lit(10 ** 9)).cast(DecimalType(10, 0))
    rest = (amount - (billions * F.lit(10 ** 9)).cast(DecimalType(19, 0))).cast(DecimalType(19, 9))
    whole = (billions * rate).cast(DecimalType(28, 9)) * F.lit(10 ** 9).cast(DecimalType(10, 0))
    return ((rest * rate).cast(DecimalType(28, 9)) + whole.cast(DecimalType(28, 0))).cast(MONEY)


def default_if_null(c, default) -> Column:
    return F.coalesce(_as_col(c), default if isinstance(default, Column) else F.lit(default))


def typed(c, type_name: str) -> Column:
    """Strict cast (ANSI mode makes a bad value an error, not a NULL)."""
    return _as_col(c).cast(type_name)


def audit_columns(as_of=None, updated: bool = False) -> dict[str, Column]:
    """Build-time audit columns; ``as_of`` pins the clock for repeatable runs."""
    stamp = (F.lit(str(as_of)).cast(TimestampNTZType()) if as_of is not None
             else F.localtimestamp())
    cols = {"__created_timestamp": stamp}
    if updated:
        cols["__updated_timestamp"] = stamp
    return cols
