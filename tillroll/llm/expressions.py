"""Column expressions shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

# Whitespace is ASCII only: space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"\S+"


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster, but is equivalent only for pure ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def count_matching_chars(text: Column, character_class: str) -> Column:
    """Count the characters that match a regex character class such as ``[0-9]``."""
    return (
        length(text) - length(regexp_replace(text, f"{character_class}+", ""))
    ).cast("long")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, or 0 when both are 0."""
    return numerator / greatest(denominator, lit(1))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so the optimiser cannot inline them into downstream filters."""
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )
