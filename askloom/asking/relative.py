"""Relative metrics that compare a group with earlier periods or with the overall average."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, try_divide, when

from askloom.asking.periods import PERIOD_LABEL_FORMATS, period_index_sql
from askloom.operators.joins import lookup
from askloom.sources.workspace import stage

_FIGURE_KEYS = ["plan_id", "figure_no"]


def with_relative_values(values_df: DataFrame) -> DataFrame:
    """Replace the base ``value`` of each ``relative`` figure with the metric defined by ``Figure``."""
    staged_df = stage(values_df, "values")
    absolute_df = staged_df.filter("relative IS NULL")
    time_series_df = _compute_time_series_values(
        staged_df.filter("relative.period IS NOT NULL")
    )
    excess_df = _subtract_average(staged_df.filter("relative.kind = 'excess'"))
    return absolute_df.unionByName(time_series_df).unionByName(excess_df)


def _compute_time_series_values(values_df: DataFrame) -> DataFrame:
    """Compute running totals and period-over-period change and growth.

    Each series has one row per period, so window size is bounded by the number of periods
    regardless of data volume.
    """
    period_label = get("labels", "relative.place")
    period_indexes = (
        when(col("relative.period") == period, expr(period_index_sql(period, "_label")))
        for period in PERIOD_LABEL_FORMATS
    )
    other_labels = F.filter("labels", lambda _, index: index != col("relative.place"))
    window = Window.partitionBy(*_FIGURE_KEYS, other_labels).orderBy(
        coalesce(*period_indexes)
    )
    previous_value = F.max("value").over(window.rangeBetween(-1, -1))
    change = col("value") - previous_value
    kind = col("relative.kind")
    value = (
        when(kind == "running", F.sum("value").over(window))
        .when(kind == "change", change)
        .when(kind == "growth", try_divide(100.0 * change, F.abs(previous_value)))
    )
    return (
        values_df.withColumn("_label", period_label)
        .withColumn("value", value)
        .drop("_label")
    )


def _subtract_average(values_df: DataFrame) -> DataFrame:
    average = expr(
        "IF(metric = 'mean', try_divide(sum(sum), sum(numbers)), avg(value))"
    )
    averages_df = (
        values_df.groupBy(*_FIGURE_KEYS, "metric")
        .agg(average.alias("_average"))
        .drop("metric")
    )
    joined_df = lookup(values_df, averages_df, _FIGURE_KEYS)
    return joined_df.withColumn("value", expr("value - _average")).drop("_average")
