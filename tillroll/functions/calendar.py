"""Calendar arithmetic on dates."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, month, trunc, year

from tillroll.functions import ColumnOrName


def month_start(date: ColumnOrName) -> Column:
    return trunc(date, "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return datediff(end, start).cast("long")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between ``start`` and ``end``, e.g. 1 from 31 January to 1 February."""
    return (_month_number(end) - _month_number(start)).cast("long")


def _month_number(date: ColumnOrName) -> Column:
    return year(date) * 12 + month(date)
