"""Evaluate all plans in one batch by joining them to their tables' partial aggregates.

The number of Spark jobs does not depend on the number of plans, and each plan is joined only to
the aggregates that match its lookup keys (``handles``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    forall,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from askloom.asking.relative import with_relative_values
from askloom.asking.rollup import FOLDS, roll_up
from askloom.functions.numbers import COUNT_UPPER_BOUND
from askloom.operators.joins import lookup, tiled_join
from askloom.operators.ordered import with_sort_index, running
from askloom.operators.quantiles import exact_quantiles
from askloom.operators.substrings import join_on_substring
from askloom.sources.bindings import Bindings
from askloom.sources.workspace import stage, stage_and_measure

# Optional steps, skipped unless at least one plan requires them.
_STEPS = {
    "texts": "texts IS NOT NULL",
    "members": "members IS NOT NULL",
    "distinct": "array_contains(figures.metric, 'distinct')",
    "share": "array_contains(figures.metric, 'share')",
    "percentile": "exists(figures, figure -> figure.fraction IS NOT NULL)",
    "spread": "arrays_overlap(figures.metric, array('variance', 'stddev'))",
    "relative": "exists(figures, figure -> figure.relative IS NOT NULL)",
    "tally": "tally IS NOT NULL",
    "renumber": "per > 0 OR skip > 0",
    "any": "true",
}


def run_plans(
    plans: DataFrame, tables: Bindings, stored_answers: DataFrame | None = None
) -> DataFrame:
    """Return the rows for each ``plan_id``: zero-based ``row_no``, text ``labels`` and ``values``.

    The rows and their order match the result of the plan's SQL. ``stored_answers`` holds the
    ``answer_id``, ``row_no`` and ``labels`` of earlier answers that plans may reference.
    """
    step_flags = struct(
        *(
            struct(
                *(
                    expr(f"any({scope_filter} AND {sql}) `{step}`")
                    for step, sql in _STEPS.items()
                )
            )
            for scope_filter in ("is_scope", "NOT is_scope")
        )
    )
    plans, (scope_steps, answer_steps) = stage_and_measure(
        plans, "distinct_plans", step_flags
    )
    totals = roll_up(plans, tables)
    members = stored_answers and stored_answers.select("answer_id", "row_no", "labels")
    if scope_steps["any"]:
        scopes = _evaluate_plans(
            plans.filter("is_scope"), scope_steps.asDict(), totals, members
        )
        scopes = stage(
            scopes.selectExpr("plan_id AS answer_id", "row_no", "labels"), "scopes"
        )
        members = members.union(scopes) if members else scopes
    return _evaluate_plans(
        plans.filter("NOT is_scope"), answer_steps.asDict(), totals, members
    )


def _evaluate_plans(
    plans: DataFrame,
    required_steps: dict[str, bool],
    totals: DataFrame,
    members: DataFrame | None,
) -> DataFrame:
    figures = plans.select(
        "*", posexplode("figures").alias("figure_no", "figure")
    ).selectExpr(
        *(
            "plan_id",
            "figure_no",
            "figure.metric",
            "figure.counted",
            "tests",
            "n_groups",
        ),
        *("xxhash64(figure.grain) AS grain", "figure.fraction", "figure.relative"),
        *("handles", "texts", "members"),
    )
    matched_totals = _join_matching_totals(figures, required_steps, totals, members)
    values = _values(figures, matched_totals, required_steps)
    if required_steps["percentile"]:
        values = _with_percentiles(values, matched_totals)
    if required_steps["relative"]:
        values = with_relative_values(values)
    if required_steps["share"]:
        values = _convert_to_shares(values)
    values_array = sort_array(collect_list(struct("figure_no", "value")))[
        "value"
    ].alias("values")
    settings = plans.select(
        "plan_id",
        "bounds",
        "tally",
        "rank_by",
        "descending",
        "per",
        "row_limit",
        "skip",
        "shown",
    )
    groups = lookup(
        values.groupBy("plan_id", "labels").agg(values_array), settings, ["plan_id"]
    )
    groups = groups.filter(forall("bounds", _is_within_bound))
    if required_steps["tally"]:
        groups = groups.filter("tally IS NULL").unionByName(
            _aggregate_inner_groups(groups, plans, settings)
        )
    return _rank_groups(groups.drop("bounds", "tally"), required_steps["renumber"])


def _join_matching_totals(
    figures: DataFrame,
    required_steps: dict[str, bool],
    totals: DataFrame,
    members: DataFrame | None,
) -> DataFrame:
    """Join each figure to the totals on grain and lookup key, then apply its other predicates."""
    probes = figures.withColumn("handle", explode("handles"))
    if required_steps["texts"]:
        probes = probes.unionByName(
            _join_lookup_keys(figures, _get_text_lookup_keys(figures, totals))
        )
    if required_steps["members"]:
        probes = probes.unionByName(
            _join_lookup_keys(figures, _get_member_lookup_keys(figures, members))
        )
    joined = tiled_join(
        totals, probes.drop("handles", "texts", "members"), ["grain", "handle"]
    )
    return joined.filter(forall("tests", _matches_any_predicate))


def _join_lookup_keys(figures: DataFrame, handles: DataFrame) -> DataFrame:
    distinct_keys = stage(handles.select("plan_id", "handle").distinct(), "handles")
    return lookup(distinct_keys, figures, ["plan_id"], "inner")


def _get_text_lookup_keys(figures: DataFrame, totals: DataFrame) -> DataFrame:
    search_terms = figures.filter("figure_no = 0").selectExpr(
        "plan_id", "grain", "explode(texts) AS text"
    )
    candidates = lookup(
        totals, search_terms.select("grain").distinct(), ["grain"], "left_semi"
    )
    cells = candidates.selectExpr("grain", "handle", "explode(handle) AS value")
    matches = join_on_substring(
        cells.withColumn("value", lower("value")), search_terms, ["grain"]
    )
    return tiled_join(matches, search_terms, ["grain", "text"])


def _get_member_lookup_keys(figures: DataFrame, members: DataFrame) -> DataFrame:
    references = figures.filter("figure_no = 0 AND members IS NOT NULL").select(
        "plan_id", "members.*"
    )
    rows = tiled_join(members, references, ["answer_id"])
    referenced_rows = rows.filter(
        isnull("spans") | _in_spans(col("row_no"), col("spans"))
    )
    return referenced_rows.withColumn(
        "handle", expr("transform(places, place -> labels[place])")
    )


def _matches_any_predicate(alternatives: Column) -> Column:
    return exists(alternatives, _matches_predicate)


def _matches_predicate(test: Column) -> Column:
    cells = transform(test.places, lambda place: get("cells", place))

    def contains_search_term(cell: Column) -> Column:
        return exists(test.texts, lambda term: lower(cell).contains(term))

    is_match = coalesce(
        array_contains(test.rows, cells),
        _in_spans(get(cells, 0).try_cast("bigint"), test.spans),
        exists(cells, contains_search_term),
        lit(False),
    )
    return is_match != test.negated


def _in_spans(place: Column, spans: Column) -> Column:
    return exists(spans, lambda span: (span[0] <= place) & (place < span[1]))


def _values(
    figures: DataFrame, matched_totals: DataFrame, required_steps: dict[str, bool]
) -> DataFrame:
    """Compute ``value`` per figure and group. Global aggregates yield a row even on empty input."""
    placeholder_rows = figures.filter("n_groups = 0").select(
        "plan_id", "figure_no", "metric"
    )
    rows = matched_totals.unionByName(placeholder_rows, allowMissingColumns=True)
    aggs = {name: agg_fn(name) for name, agg_fn in FOLDS.items()}
    match_count = zeroifnull(
        F.sum(when(forall("counted", _matches_any_predicate), col("rows")))
    )
    mean = try_divide(aggs["sum"], aggs["numbers"])
    overflow_safe_mean = try_divide(aggs["scaled"], aggs["numbers"]) * COUNT_UPPER_BOUND
    metric_exprs = {
        "count": match_count,
        "rate": try_divide(match_count * 100.0, aggs["rows"]),
        "mean": when(F.abs(mean) < math.inf, mean).otherwise(overflow_safe_mean),
        "share": aggs["sum"],
        **{name: aggs[name] for name in ("sum", "min", "max")},
    }
    if required_steps["spread"]:
        variance = try_divide(aggs["deviations"], aggs["numbers"] - 1)
        metric_exprs |= {"variance": variance, "stddev": sqrt(variance)}
    if required_steps["distinct"]:
        last_cell = expr("IF(metric = 'distinct', try_element_at(cells, -1), NULL)")
        metric_exprs["distinct"] = count_distinct(last_cell)
    return rows.groupBy(
        "plan_id", "figure_no", "metric", "relative", _group_labels()
    ).agg(
        _case_when("metric", metric_exprs).alias("value"),
        *(aggs[name].alias(name) for name in ("sum", "numbers")),
    )


def _case_when(column: str, choices: dict[str, Column]) -> Column:
    cases = (
        when(col(column) == key, value.cast("double")) for key, value in choices.items()
    )
    return coalesce(*cases)


def _group_labels() -> Column:
    return expr("coalesce(slice(cells, 1, n_groups), array()) AS labels")


def _with_percentiles(values: DataFrame, matched_totals: DataFrame) -> DataFrame:
    """Fill in exact percentiles. Their totals have one row per distinct value, held in ``min``."""
    keys = ["plan_id", "figure_no", "labels"]
    value_counts = matched_totals.filter("fraction IS NOT NULL").select(
        "*", _group_labels()
    )
    quantiles = exact_quantiles(value_counts, keys, "min", "numbers", "fraction")
    filled = values.join(quantiles, keys, "left").withColumn(
        "value", coalesce("value", "quantile")
    )
    return filled.drop("quantile")


def _convert_to_shares(values: DataFrame) -> DataFrame:
    keys = ["plan_id", "figure_no", "parent"]
    with_parent = values.withColumn("parent", _outer_labels())
    parent_totals = (
        with_parent.filter("metric = 'share'")
        .groupBy(*keys)
        .agg(F.sum("value").alias("whole"))
    )
    share = expr("IF(metric = 'share', try_divide(100D * value, whole), value)")
    return lookup(with_parent, parent_totals, keys).withColumn("value", share)


def _outer_labels() -> Column:
    return expr("slice(labels, 1, greatest(size(labels) - 1, 0))")


def _is_within_bound(bound: Column) -> Column:
    value = get("values", bound.figure)
    comparison = when(value < bound.number, "<").when(value > bound.number, ">")
    return value.isNotNull() & bound.operator.contains(comparison.otherwise("="))


def _aggregate_inner_groups(
    groups: DataFrame, plans: DataFrame, settings: DataFrame
) -> DataFrame:
    """Aggregate inner groups per outer group. A plan without outer groups always yields a row."""
    agg_input = expr("IF(tally = 'count', 1D, values[0])")
    inner_groups = groups.select("plan_id", "tally", _outer_labels(), agg_input)
    placeholder_rows = plans.filter("n_groups = 1").select(
        "plan_id", "tally", array(), lit(None)
    )
    rows = (
        inner_groups.union(placeholder_rows)
        .toDF("plan_id", "tally", "labels", "value")
        .filter("tally IS NOT NULL")
    )
    agg_fns = {"count": count, "mean": avg, "max": F.max, "min": F.min}
    value = _case_when(
        "tally", {metric: agg_fn("value") for metric, agg_fn in agg_fns.items()}
    )
    aggregated = rows.groupBy("plan_id", "tally", "labels").agg(
        array(value).alias("values")
    )
    return lookup(aggregated.drop("tally"), settings, ["plan_id"])


def _rank_groups(groups: DataFrame, renumber: bool) -> DataFrame:
    """Rank with a range-partitioned sort and block-wise numbering, as answer size is unbounded."""
    labels = transform("labels", lambda label: struct(label.isNull(), label))
    value = get("values", "rank_by")
    descending = col("descending")
    sort_keys = [
        "plan_id",
        F.slice(labels, 1, "per"),
        when(descending, value).desc_nulls_last(),
        when(~descending, value).asc_nulls_last(),
        labels,
    ]
    ranked = with_sort_index(groups, sort_keys, "rank").withColumn(
        "parent", F.slice("labels", 1, "per")
    )

    def with_row_number(df: DataFrame, *keys: str) -> DataFrame:
        return running(
            df, keys, "rank", totals={"row_no": lit(1)}, include_current=False
        )

    top_rows = with_row_number(ranked, "plan_id", "parent").filter(
        "row_limit IS NULL OR row_no < row_limit"
    )
    if renumber:
        top_rows = with_row_number(top_rows.filter("row_no >= skip"), "plan_id")
    return top_rows.selectExpr(
        "plan_id", "row_no", "labels", "slice(values, 1, shown) AS values"
    )
