"""Least-squares regression of daily revenue on lagged ad spend."""

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from tillroll.session import create_literal_df


def spend_lag_regression(
    revenue: DataFrame, spend: DataFrame, max_lag: int = 2
) -> DataFrame:
    """Regress daily revenue on same-day and lagged ad spend, controlling for a linear trend.

    A day is included if it has revenue, and spend was reported on it and on the ``max_lag`` days before.
    The normal equations are aggregated as Spark decimals and solved with exact fractions, so a singular
    system is always detected. In that case the coefficients are null.
    """
    day_number = unix_date("date")
    lag_columns = {
        f"spend_lag_{lag}": F.max("ad_spend_eur").over(
            Window.orderBy(day_number).rangeBetween(-lag, -lag)
        )
        for lag in range(max_lag + 1)
    }
    observations = (
        revenue.join(spend, "date", "full")
        .withColumns(lag_columns)
        .dropna(subset=["revenue_ht", *lag_columns])
        .withColumns(
            {
                "intercept": lit(1),
                "trend": day_number - F.min(day_number).over(Window.partitionBy()),
            }
        )
    )
    terms = ["intercept", "trend", *lag_columns]
    *equations, revenue_products = _gram_matrix(observations, [*terms, "revenue_ht"])
    num_days = equations[0][0]
    revenue_sum = revenue_products[0]
    revenue_sum_sq = revenue_products[-1]

    coefficients, r_squared = _solve_normal_equations(equations), None
    if coefficients and (ss_total := revenue_sum_sq - revenue_sum**2 / num_days):
        ss_residual = revenue_sum_sq - sum(
            b * xy for b, xy in zip(coefficients, revenue_products, strict=False)
        )
        r_squared = float(1 - ss_residual / ss_total)
    rows = [
        (
            term,
            float(coefficients[i]) if coefficients else None,
            int(num_days),
            r_squared,
        )
        for i, term in enumerate(terms)
    ]
    schema = "term string, coefficient double, n_days long, r_squared double"
    return create_literal_df(revenue.sparkSession, rows, schema)


def _gram_matrix(df: DataFrame, columns: list[str]) -> list[list[Fraction]]:
    decimal_columns = {name: col(name).cast("decimal(18, 2)") for name in columns}
    pairs = list(combinations_with_replacement(columns, 2))
    sums_row = df.agg(
        *[F.sum(decimal_columns[a] * decimal_columns[b]) for a, b in pairs]
    ).first()
    sums = {
        frozenset(pair): Fraction(value or 0)
        for pair, value in zip(pairs, sums_row, strict=True)
    }
    return [[sums[frozenset((a, b))] for b in columns] for a in columns]


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve by Gauss-Jordan elimination. No row swaps are needed: a zero pivot means the system is singular."""
    rows = equations
    for k in range(len(rows)):
        if not rows[k][k]:
            return None
        pivot_row = [value / rows[k][k] for value in rows[k]]
        rows = [
            [
                value - row[k] * pivot_value
                for value, pivot_value in zip(row, pivot_row, strict=True)
            ]
            for row in rows
        ]
        rows[k] = pivot_row
    return [row[-1] for row in rows]
