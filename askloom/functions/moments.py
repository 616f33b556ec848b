"""Expressions for computing variance from partial aggregates in one pass, without the source rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, regr_sxx, regr_sxy, try_divide


def sum_squared_deviations(column: Column | str) -> Column:
    """Aggregate the sum of squared deviations from the mean; null if there are no non-null values."""
    return regr_sxx(column, column)


def pooled_deviations(count: str, total: str, deviations: str) -> Column:
    """Merge per-group partial aggregates into the overall ``sum_squared_deviations``.

    Adds the within-group and between-group sums of squares. The latter uses centred products, since
    a naive sum of squares suffers catastrophic cancellation when values are large and close together.
    """
    group_mean = try_divide(total, count)
    overall_mean = try_divide(F.sum(total), F.sum(count))
    between_group_deviations = regr_sxy(total, group_mean) - overall_mean * regr_sxy(
        count, group_mean
    )
    return F.sum(deviations) + greatest(between_group_deviations, lit(0.0))
