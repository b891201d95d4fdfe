"""Strict casts that never silently coerce invalid values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# From these limits up, floating-point types cannot represent every integer, so an ID may have lost precision.
_EXACT_INTEGER_LIMITS = {FloatType(): 2**24, DoubleType(): 2**53}
_DATETIME_TYPES = {DateType(), TimestampType(), TimestampNTZType()}


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it matches the type's accepted format.

    Spark's built-in casts are too lenient for accounting data: they trim whitespace, round off a third
    decimal place and accept ``2024-1`` as a date.
    """
    if isinstance(data_type, StringType):
        return text
    return when(
        text.rlike(rf"\A{_get_format_pattern(data_type)}\z"), text.try_cast(data_type)
    )


def require_converted(converted: Column, original: Column, description: str) -> Column:
    """Return ``converted``, raising an error with the original value if the conversion turned it into null.

    Raises even when ANSI mode is disabled.
    """
    message = concat(
        lit(f"{description} cannot hold the value "), original.cast("string")
    )
    return coalesce(converted, when(original.isNotNull(), raise_error(message)))


def exact_cast_sql(column: str, source_type: DataType, target_type: DataType) -> str:
    """Build a SQL expression that casts a column to ``target_type`` and fails if the cast is lossy.

    Strings must match the format accepted by ``parse_text``. Numbers must round-trip, so 2.7 is rejected as
    a count and 1.005 as a price. Only whole numbers can be cast to strings, and are rendered as plain digits
    to support IDs stored as doubles. Timestamps cast to dates are truncated. These rules apply even when
    ANSI mode is disabled.
    """
    value = f"`{column}`"
    target_sql = target_type.simpleString()
    converted = f"try_cast({value} AS {target_sql})"
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        is_exact = rf"{value} RLIKE r'\A{_get_format_pattern(target_type)}\z'"
    elif isinstance(source_type, FractionalType) and isinstance(
        target_type, StringType
    ):
        converted = f"string(try_cast({value} AS DECIMAL(38, 0)))"
        is_exact = f"{value} % 1 = 0"
        if source_type in _EXACT_INTEGER_LIMITS:
            is_exact += f" AND abs({value}) < {_EXACT_INTEGER_LIMITS[source_type]}"
    elif (
        isinstance(target_type, StringType)
        or isinstance(source_type, NullType)
        or {source_type, target_type} <= _DATETIME_TYPES
    ):
        return f"CAST({value} AS {target_sql})"
    else:
        is_exact = f"try_cast({converted} AS {source_type.simpleString()}) = {value}"
    error_sql = f"raise_error('column {column}:{target_sql} cannot hold the value ' || string({value}))"
    return f"coalesce(IF({is_exact}, {converted}, NULL), IF({value} IS NULL, NULL, {error_sql}))"


def _get_format_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "-?[0-9]+"
    if isinstance(data_type, DateType):
        return _DATE_PATTERN
    if isinstance(data_type, TimestampNTZType):
        return _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
    if isinstance(data_type, BooleanType):
        return "(?:true|false)"
    if isinstance(data_type, DecimalType):
        return rf"-?[0-9]{{1,{data_type.precision - data_type.scale}}}(?:\.[0-9]{{1,{data_type.scale}}})?"
    if isinstance(data_type, FractionalType):
        return r"-?[0-9]+(?:\.[0-9]+)?"
    raise TypeError(f"no text notation is defined for {data_type.simpleString()}")
