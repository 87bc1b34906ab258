"""Exact decimal arithmetic for report metrics. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def to_money(amount: str) -> Column:
    """Cast an amount to the standard decimal type for monetary values in reports."""
    return F.expr(to_money_sql(amount))


def ratio(numerator: str, denominator: str, places: int = 2) -> Column:
    """Divide counts or amounts exactly, rounding half away from zero; null for a zero divisor."""
    return F.expr(ratio_sql(numerator, denominator, places))


def percent(part: str, total: str, places: int = 2) -> Column:
    """Return ``part`` as an exact percentage of ``total``, rounded like :func:`ratio`."""
    return F.expr(percent_sql(part, total, places))


def to_money_sql(amount: str) -> str:
    """Return the SQL expression for :func:`to_money`."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def ratio_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """Return the SQL expression for :func:`ratio`.

    Spark rounds a high-precision decimal quotient to six places, so rounding it again can be off
    by one in the last digit. To avoid double rounding, the quotient is truncated to ``places + 1``
    decimal places and then rounded once. ``places`` must be at most 5.
    """
    if not 0 <= places <= 5:
        raise ValueError(f"places must be from 0 to 5, not {places}")
    scale_factor = 10 ** (places + 1)
    dividend = f"{to_money_sql(numerator)} * {scale_factor}"
    divisor = to_money_sql(denominator)
    truncated = f"{dividend} - try_mod({dividend}, {divisor})"
    return f"CAST(try_divide({truncated}, {divisor} * {scale_factor}) AS decimal(38,{places}))"


def percent_sql(part: str, total: str, places: int = 2) -> str:
    """Return the SQL expression for :func:`percent`."""
    return ratio_sql(f"{to_money_sql(part)} * 100", total, places)
