"""Column expressions for UTM tags."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from tillroll.rules import DIRECT_SOURCE, NO_TAG

TAG_DEFAULTS = {
    "utm_source": DIRECT_SOURCE,
    "utm_medium": NO_TAG,
    "utm_campaign": NO_TAG,
}
TAGS = tuple(TAG_DEFAULTS)
# Lowercase using Unicode rules, because plain ``lower`` depends on the executor's JVM locale.
UNICODE_LOWER_SQL = "CAST(lower(collate({}, 'UNICODE')) AS STRING)"


def unicode_lower(column: str) -> Column:
    return expr(UNICODE_LOWER_SQL.format(column))


def tag_or_default(tag: str) -> Column:
    """Fill nulls in a tag column with its default, keeping the column name. Empty strings are preserved."""
    return coalesce(tag, lit(TAG_DEFAULTS[tag])).alias(tag)


def traffic_source() -> Column:
    return tag_or_default("utm_source")
