"""Exact quantiles for groups that may be too large for a single task.

Spark's ``percentile`` collects all distinct values of a group in one buffer. This module instead
uses a range-partitioned sort and block-wise cumulative counts to rank the values, then interpolates
between the two values on either side of the target rank, selected with a regular aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from askloom.functions.columns import ColumnOrName, as_column
from askloom.operators.joins import lookup
from askloom.operators.ordered import with_sort_index, running


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    frequency: ColumnOrName,
    fraction: ColumnOrName,
) -> DataFrame:
    """Return each group's ``quantile``, equivalent to ``percentile(value, fraction, frequency)``.

    Values are weighted by ``frequency``. ``fraction`` ranges from 0 to 1 and may vary by group.
    Null values are ignored, all-null groups are omitted, and null keys form their own group.
    """
    values = df.select(
        *keys,
        as_column(value).cast("double").alias("_number"),
        as_column(frequency).alias("_times"),
        as_column(fraction).cast("double").alias("_fraction"),
    ).filter("_number IS NOT NULL AND _times > 0")
    sorted_values = with_sort_index(values, [*keys, "_number"], "_rank")
    ranked = running(
        sorted_values,
        keys,
        "_rank",
        totals={"_before": col("_times")},
        include_current=False,
    )
    target_ranks = sorted_values.groupBy(*keys).agg(
        expr("(sum(_times) - 1) * max(_fraction) AS _sought"), expr("count(*) AS _rows")
    )
    grouped = lookup(
        ranked, target_ranks, keys, null_safe=True, counts="_rows"
    ).groupBy(*keys, "_sought")
    bounds = grouped.agg(
        expr("max(IF(_before <= floor(_sought), _number, NULL)) AS _lower"),
        expr("max(IF(_before <= ceil(_sought), _number, NULL)) AS _upper"),
    )
    interpolation_sql = (
        "(ceil(_sought) - _sought) * _lower + (_sought - floor(_sought)) * _upper"
    )
    return bounds.selectExpr(
        *keys, f"IF(_lower = _upper, _lower, {interpolation_sql}) AS quantile"
    )
