"""DataFrame utilities shared across operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, equal_null, lit, unix_date


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregates on their grouping keys, treating null keys as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        equal_null(key, right_key) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed_rows = union_by_name(
        [left.withColumn("_sign", lit(1)), right.withColumn("_sign", lit(-1))]
    )
    count_diffs = signed_rows.groupBy(*left.columns).agg(
        F.sum("_sign").alias("_balance")
    )
    return count_diffs.filter(col("_balance") != 0).drop("_balance")


def max_date_literal(df: DataFrame, column: str) -> Column:
    """Eagerly compute the column's maximum date and return it as a literal, which allows predicate pushdown."""
    return date_from_unix_date(lit(df.agg(unix_date(F.max(column))).first()[0]))
