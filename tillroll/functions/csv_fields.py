"""Field parsing for single-line RFC 4180 CSV records.

Uses regular expressions because ``from_csv`` silently repairs malformed quoting, which ingestion must detect.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_record(line: Column, num_fields: int) -> Column:
    """Split a record into fields, keeping quotes. Return null on malformed quoting or a wrong field count."""
    fields = when(
        line.contains('"'),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    ).otherwise(split(line, ","))
    return when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"),
        fields,
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled ones. Return null for an empty field, quoted or not."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
