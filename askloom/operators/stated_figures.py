"""Validate the figures stated in answer text against the same request's query results.

A number matches a figure if it is within half a unit of the figure's last digit. This range join
is rewritten as an equi-join: each number is rounded, using exact arithmetic, to every precision
used by its request's figures. Halfway values are rounded both up and down.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    expr,
    get,
    lit,
    regexp_extract_all,
    struct,
)

from askloom.functions import messages as msg
from askloom.functions.columns import explode_with_position
from askloom.functions.numbers import safe_number
from askloom.operators.joins import lookup
from askloom.operators.transports import ENVELOPE_PLACE, NATIVE_PLACE, PLACE
from askloom.operators.unfolding import extract_logged_cells
from askloom.sources.responses import read_parts
from askloom.sources.workspace import stage
from askloom.workers import map_rows

SUPPORT_TYPES = ("cell", "total", "share")

_FIGURE_PATTERN = r"[0-9]++(?:,[0-9]{3}(?![0-9]))*+(?:\.[0-9]++)?%?"
_REQUEST_KEY = ["transport", "request_id"]
_FIGURE_KEY = [*_REQUEST_KEY, "scale", "is_percentage", "units"]
_HALF = Fraction(1, 2)


def extract_stated_figures(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Extract each ``figure`` in both transports' final responses, with its position and request."""
    final_responses = messages.filter(msg.is_reply("text", "FINAL_RESPONSE"))
    native_parts = explode_with_position(
        final_responses, f"{msg.TEXT}.parts", "part_no", "prose"
    )
    native_parts = native_parts.selectExpr(
        *NATIVE_PLACE, "part_no", "request_id", "prose"
    )
    a2a_parts = read_parts(responses, "final_response")
    a2a_parts = a2a_parts.selectExpr(
        *ENVELOPE_PLACE, "part_no", "request_id", "part.text"
    )
    parts = native_parts.union(a2a_parts)
    with_figures = parts.withColumn(
        "figures", regexp_extract_all("prose", lit(_FIGURE_PATTERN), 0)
    )
    deduplicated = (
        with_figures.drop("prose").filter("array_size(figures) > 0").distinct()
    )
    return explode_with_position(deduplicated, "figures", "figure_no", "figure").drop(
        "figures"
    )


def check_figures(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Label each figure with the first ``support`` type found in its request's results, or ``none``.

    A ``cell`` is a number in a result. A ``total`` is a column sum, over all rows or grouped by the
    first column, and never matches a percentage. A ``share`` is a cell's percentage of such a
    total, and only matches percentages. Signs are ignored, and a number that underflows a double
    is treated as 0.
    """
    figures = extract_stated_figures(messages, responses).selectExpr(
        "*",
        r"length(regexp_extract(figure, r'\.([0-9]+)')) AS scale",
        "endswith(figure, '%') AS is_percentage",
        "trim(LEADING '0' FROM translate(figure, ',.%', '')) AS units",
    )
    figures = stage(figures, "figures")
    precisions = figures.groupBy(*_REQUEST_KEY).agg(
        collect_set(struct("scale", "is_percentage")).alias("precisions")
    )
    cells = extract_logged_cells(messages, responses).withColumn(
        "number", safe_number("value")
    )
    # collect_list is bounded: each group is one result, which was a single value in the log.
    relevant_cells = cells.filter("col_no = 0 OR number IS NOT NULL")
    results = relevant_cells.groupBy(*PLACE, "part_no", "request_id")
    results = results.agg(
        expr("collect_list(struct(row_no, col_no, value, number)) AS cells")
    )
    results_to_check = lookup(results, precisions, _REQUEST_KEY, "inner").select(
        *_REQUEST_KEY, "precisions", "cells"
    )
    evidence = map_rows(
        results_to_check,
        _iter_supported_figures,
        """transport string, request_id bigint,
        scale int, is_percentage boolean, units string, strength int""",
    )
    best_evidence = evidence.groupBy(*_FIGURE_KEY).agg(
        F.min("strength").alias("strength")
    )
    support = coalesce(get(lit(list(SUPPORT_TYPES)), "strength"), lit("none")).alias(
        "support"
    )
    checked = lookup(figures, stage(best_evidence, "evidence"), _FIGURE_KEY)
    return checked.select(
        *PLACE, "part_no", "figure_no", "figure", support, "request_id"
    )


def _iter_supported_figures(results: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each figure that a result supports, as the digits of its unscaled integer value."""
    for *request_key, precisions, cells in results:
        for support, number in set(_iter_result_values(cells)):
            for scale, is_percentage in (
                precision.values() for precision in precisions
            ):
                if support == ("total" if is_percentage else "share"):
                    continue
                units = abs(number) * 10**scale
                for rounded in range(
                    math.ceil(units - _HALF), math.floor(units + _HALF) + 1
                ):
                    digits = f"{Decimal(rounded):f}".lstrip("0")
                    yield *request_key, scale, is_percentage, digits, SUPPORT_TYPES.index(
                        support
                    )


def _iter_result_values(cells: Sequence[dict]) -> Iterator[tuple[str, Fraction]]:
    """Yield a result's cells, totals and shares as fractions, since 38-digit decimals would round."""
    row_labels = {
        cell["row_no"]: cell["value"] for cell in cells if cell["col_no"] == 0
    }
    group_values, totals = [], Counter()
    for row_no, col_no, text, float_value in (cell.values() for cell in cells):
        if float_value is not None:
            number = Fraction(Decimal(text)) if float_value else Fraction(0)
            yield "cell", number
            for group in ((col_no,), (col_no, row_labels[row_no])):
                group_values.append((group, number))
                totals[group] += number
    yield from (("total", total) for total in totals.values())
    yield from (
        ("share", 100 * value / totals[group])
        for group, value in group_values
        if totals[group]
    )
