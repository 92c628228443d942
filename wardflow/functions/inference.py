"""Test statistics as column expressions, so that any number of tests can run in a single query plan."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_samp,
    java_method,
    lit,
    signum,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from wardflow.functions.numeric import has_multiple_values

MIN_P_VALUE = 1e-300
# Conventional Cohen's d upper bounds for small and medium effects.
SMALL_EFFECT, MEDIUM_EFFECT = 0.5, 0.8


def pearson_corr(x_col: str, y_col: str) -> Column:
    """Aggregate: return the Pearson correlation of two non-null columns, or null if either is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode.
    """
    corr = try_divide(covar_samp(x_col, y_col), stddev_samp(x_col) * stddev_samp(y_col))
    return when(
        has_multiple_values(x_col) & has_multiple_values(y_col),
        when(F.abs(corr) > 1, signum(corr)).otherwise(corr),
    )


def pooled_std(
    first_size: Column, first_std: Column, second_size: Column, second_std: Column
) -> Column:
    """Return the pooled standard deviation of two groups, weighting each variance by its degrees of freedom."""
    sum_of_squares = (first_size - 1) * first_std**2 + (second_size - 1) * second_std**2
    return sqrt(try_divide(sum_of_squares, first_size + second_size - 2))


def two_sided_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value for a Student's t statistic.

    For small t, the beta function's argument is close to 1 and loses precision, so the complement is used.
    """
    t_squared, half = t * t, lit(0.5)
    denominator = degrees_of_freedom + t_squared
    tail_prob = _regularized_beta(
        degrees_of_freedom / denominator, degrees_of_freedom / 2, half
    )
    central_prob = _regularized_beta(
        t_squared / denominator, half, degrees_of_freedom / 2
    )
    return when(t_squared < 1, 1 - central_prob).when(
        t_squared >= 1, when(tail_prob >= MIN_P_VALUE, tail_prob).otherwise(0.0)
    )


def effect_size_label(cohens_d: Column) -> Column:
    magnitude = F.abs(cohens_d)
    return (
        when(magnitude < SMALL_EFFECT, "Small")
        .when(magnitude < MEDIUM_EFFECT, "Medium")
        .when(magnitude.isNotNull(), "Large")
    )


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the regularized incomplete beta function using Commons Math, which is bundled with Spark."""
    method = lit("org.apache.commons.math3.special.Beta"), lit("regularizedBeta")
    return java_method(*method, x, a, b).cast("double")
