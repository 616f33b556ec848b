"""Detect placeholder labels (disguised missing values) from table statistics.

Rows with a placeholder label tend to have nulls in other columns too, because there was no data to
record. A label's frequency and wording are not treated as evidence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    format_string,
    isnull,
    lit,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from askloom.functions.text import normalize_question
from askloom.operators.analytics import unpivot_as_text
from askloom.operators.joins import lookup
from askloom.operators.ordered import with_sort_index, running
from askloom.sources.bindings import quoted
from askloom.sources.workspace import stage

MAX_LISTED_LABELS = 10_000

# A label is significant if its likelihood ratio exceeds this factor times the number of labels tested.
_ODDS_AGAINST_CHANCE = 10


def infer_placeholders(
    df: DataFrame,
    columns: Sequence[str],
    detail_col: str,
    min_rows: int = 50,
    min_ratio: float = 2,
    max_uncertain_fraction: float = 0.01,
) -> DataFrame:
    """Return each column's non-null labels with a row count, ``is_placeholder`` flag and reason.

    Labels with no letters or digits are always placeholders. A label is a candidate if it has at
    least ``min_rows`` rows and its ``detail_col`` null rate is at least ``min_ratio`` times that of
    all other rows. Candidates are confirmed if they are statistically significant and their column
    best explains the nulls. Remaining candidates and spelling variants of confirmed placeholders
    are accepted in descending order of confidence, up to ``max_uncertain_fraction`` of the rows.
    """
    unpivoted = unpivot_as_text(df, columns, isnull(quoted(detail_col)).alias("gap"))
    counts = unpivoted.groupBy("column", "value").agg(count("*"), count_if("gap"))
    counts = stage(counts.toDF("column_name", "label", "row_count", "gaps"), "labels")
    labels = stage(
        _score_labels(counts, min_rows, min_ratio, len(columns)), "judged_labels"
    )
    join_keys = ["column_name", "spelling"]
    confirmed = (
        labels.filter("is_sure")
        .select(*join_keys, lit(True).alias("is_variant"))
        .distinct()
    )
    labels = lookup(labels, confirmed, join_keys)

    is_uncertain = expr(
        "NOT (is_blank OR is_sure) AND (is_variant OR evidence > 0) IS TRUE"
    )
    order_by = [
        "column_name",
        desc("is_variant"),
        desc("evidence"),
        "row_count",
        "label",
    ]
    uncertain = with_sort_index(labels.filter(is_uncertain), order_by, "rank")
    uncertain = running(
        uncertain, ["column_name"], "rank", totals={"taken": col("row_count")}
    )
    within_limit = col("taken") <= col("all_rows") * max_uncertain_fraction
    null_rate_reason = format_string(
        "%d of its %d rows have no %s, against %.1f%% of the others",
        *("gaps", "row_count", lit(detail_col), col("usual") * 100),
    )
    reason = (
        when(col("is_blank"), "It has no letter or digit")
        .when(col("is_sure") | within_limit & isnull("is_variant"), null_rate_reason)
        .when(within_limit, "It differs from a placeholder only in case or spacing")
    )
    return (
        labels.filter(~is_uncertain)
        .unionByName(uncertain, allowMissingColumns=True)
        .select(
            *("column_name", "label", "row_count"),
            reason.isNotNull().alias("is_placeholder"),
            reason.alias("reason"),
        )
    )


def collect_placeholder_labels(inferred: DataFrame, column: str) -> list[str]:
    """Collect a column's placeholder labels as a sorted list for the ranking and follow-up jobs."""
    placeholders = inferred.filter(
        col("is_placeholder") & (col("column_name") == column)
    )
    labels = sorted(
        label for (label,) in placeholders.select("label").take(MAX_LISTED_LABELS + 1)
    )
    if len(labels) > MAX_LISTED_LABELS:
        raise ValueError(
            f"{column} has too many placeholders for a list; join the table instead"
        )
    return labels


def _score_labels(
    counts: DataFrame, min_rows: int, min_ratio: float, n_columns: int
) -> DataFrame:
    """Add the log-likelihood ratio (``evidence``) and the ``is_blank`` and ``is_sure`` flags."""
    has_min_rows = col("row_count") >= min_rows
    totals = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("all_rows"),
        F.sum("gaps").alias("all_gaps"),
        count_if(has_min_rows).alias("tested"),
    )
    other_rows = expr("double(all_rows - row_count)")
    other_nulls = expr("double(all_gaps - gaps)")
    has_high_null_rate = (
        col("gaps") * other_rows >= other_nulls * col("row_count") * min_ratio
    )
    log_likelihood_ratio = (
        _log_likelihood(col("gaps"), col("row_count"))
        + _log_likelihood(other_nulls, other_rows)
        - _log_likelihood(col("all_gaps"), col("all_rows"))
    )
    labels = lookup(
        counts.dropna(), totals, ["column_name"], most_rows=n_columns
    ).withColumns(
        {
            "usual": try_divide(other_nulls, other_rows),
            "evidence": when(
                has_min_rows & has_high_null_rate & (other_rows > 0),
                log_likelihood_ratio,
            ).otherwise(0.0),
            "is_blank": ~col("label").rlike(r"[\p{L}\p{N}]"),
            "spelling": normalize_question("label"),
        }
    )
    evidence_totals = labels.groupBy("column_name").agg(F.sum("evidence").alias("sum"))
    # The unpartitioned window is safe because there is only one row per column.
    column_scores = evidence_totals.withColumn(
        "explains", col("sum") == F.max("sum").over(Window.partitionBy())
    )
    is_significant = col("evidence") >= log1p(col("tested") * _ODDS_AGAINST_CHANCE)
    scored = lookup(labels, column_scores, ["column_name"], most_rows=n_columns)
    return scored.withColumn("is_sure", col("explains") & is_significant)


def _log_likelihood(null_count: Column, row_count: Column) -> Column:
    """Return the Bernoulli log-likelihood of the counts at the maximum-likelihood null rate."""
    return sum(
        zeroifnull(n * log(try_divide(n, row_count)))
        for n in (null_count, row_count - null_count)
    )
