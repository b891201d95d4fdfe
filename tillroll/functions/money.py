"""Column expressions for monetary amounts.

Amounts stay decimal through every calculation, so totals are exact to the cent and independent of
partitioning. Only ratios and final reports use floating point.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when
from pyspark.sql.types import DecimalType

from tillroll.functions import ColumnOrName, as_column

MONEY_TYPE = DecimalType(12, 2)
_RATE_TYPE = DecimalType(6, 5)


def zero_if_null(amount: ColumnOrName) -> Column:
    return coalesce(amount, lit(0))


def total(amount: ColumnOrName) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(amount))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding, returning null when the denominator is 0."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def vat_rate(country: ColumnOrName, rates: Mapping[str, Decimal]) -> Column:
    """Look up the VAT rate by exact match on ``country``, returning null if there is no match."""
    matches = [
        when(as_column(country) == name, lit(rate).cast(_RATE_TYPE))
        for name, rate in rates.items()
    ]
    return coalesce(*matches, lit(None).cast(_RATE_TYPE))


def included_tax(price: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return the tax portion of a tax-inclusive price, rounded to cents (half away from zero)."""
    return F.round(as_column(price) * as_column(rate) / (as_column(rate) + 1), 2)
