"""Statistical expressions that return null, rather than an error or NaN, when the statistic is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    isnotnull,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.money import safe_divide

_Z_95 = 1.959964


def has_variation(value: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct values, avoiding the rounding error of a variance."""
    return F.min(value) < F.max(value)


def pearson(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Compute Pearson's r over rows where both values are non-null.

    Returns null if there are fewer than two such rows or either column is constant.
    """
    x = when(isnotnull(second), as_column(first))
    y = when(isnotnull(first), as_column(second))
    return when(
        has_variation(x) & has_variation(y),
        safe_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def two_proportion_z(
    successes: Column, trials: Column, other_successes: Column, other_trials: Column
) -> Column:
    """Compute the pooled z statistic for the difference between two proportions."""
    pooled_rate = safe_divide(successes + other_successes, trials + other_trials)
    variance = pooled_rate * (1 - pooled_rate)
    std_error = sqrt(
        safe_divide(variance, trials) + safe_divide(variance, other_trials)
    )
    return safe_divide(
        safe_divide(successes, trials) - safe_divide(other_successes, other_trials),
        std_error,
    )


def margin_of_error_95(variance: Column, degrees_of_freedom: Column) -> Column:
    """Return the half-width of a 95% confidence interval, using a Cornish-Fisher expansion of the t quantile."""
    z = _Z_95
    dof = greatest(degrees_of_freedom, lit(1)).cast("double")
    t_quantile = (
        z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)
    )
    return t_quantile * sqrt(variance)
