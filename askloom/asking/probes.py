"""Encode plan trees as rows, so that a single join can evaluate any number of plans.

Each figure reads the table's aggregates at a *grain*, which is shared by all questions that differ
only in their literal values. The plan's most selective condition becomes the lookup key
(``handle``) that joins it to those aggregates. The remaining conditions become predicates on the
grouping values (``cells``), each stored as a disjunction.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from decimal import Decimal
from typing import NamedTuple

from askloom.asking import tree

# Numbers are compared by bucket index. A range of buckets splits into a few blocks of size 16^level.
BLOCK_BITS = 4
TOP_LEVEL = 13

_GRID_DIGITS = 15
_GRID_END = 2 ** (BLOCK_BITS * TOP_LEVEL)
_SPANS_SCHEMA = "array<array<bigint>>"
_PREDICATES_SCHEMA = f"""array<array<struct<
    places array<int>, negated boolean, texts array<string>, rows array<array<string>>,
    spans {_SPANS_SCHEMA}>>>"""
PLAN_SCHEMA = f"""struct<
    plan_id bigint, is_scope boolean, scan_filter string,
    handles array<array<string>>, texts array<string>,
    members struct<answer_id bigint, spans {_SPANS_SCHEMA}, places array<int>>,
    tests {_PREDICATES_SCHEMA}, n_groups int,
    figures array<struct<
        metric string, fraction double, grain string, counted {_PREDICATES_SCHEMA},
        relative struct<kind string, period string, place int>>>,
    bounds array<struct<figure int, operator string, number double>>,
    tally string, rank_by int, descending boolean, per int, row_limit bigint, skip bigint,
    shown int>"""


class Grain(NamedTuple):
    """A source's grouping keys and the value to aggregate, as SQL expressions over ``fields``."""

    source: tree.Source
    fields: tuple[tree.Field, ...]
    handle: tuple[str, ...]
    in_blocks: bool
    cells: tuple[str, ...]
    number: str

    def written(self) -> str:
        return json.dumps(tree.to_plain(tuple(self)))

    @classmethod
    def parse(cls, serialized: str) -> Grain:
        return cls(*tree.from_plain(json.loads(serialized)))


def plan_id(ranking: tree.Ranking) -> int:
    """Return a hash of the plan's SQL, so plans with identical SQL share an ID."""
    return int.from_bytes(
        hashlib.sha256(ranking.sql.encode()).digest()[:8], signed=True
    )


def build_plan_rows(ranking: tree.Ranking, is_scope: bool = False) -> Iterator[dict]:
    """Yield the plan's row, preceded by the row of any nested ranking that filters it."""
    summary = ranking.summary
    key_condition = max(summary.conditions, key=_score_selectivity, default=None)
    key_condition = (
        key_condition if key_condition and _score_selectivity(key_condition) else None
    )
    lookup_key, probe_columns = _build_lookup_key(key_condition)
    if isinstance(key_condition, tree.Among) and isinstance(
        key_condition.members, tree.Ranking
    ):
        yield from build_plan_rows(key_condition.members, is_scope=True)
    group_exprs = [field.text for field in summary.groups]
    predicates = [
        _compile_disjunction(c, group_exprs)
        for c in summary.conditions
        if c is not key_condition
    ]
    fields = tuple(sorted(set(summary.fields), key=lambda field: field.sql))

    def build_figure_row(figure: tree.Figure) -> dict:
        grain_exprs, value_sql = list(group_exprs), "1"
        count_predicates = [
            _compile_disjunction(condition, grain_exprs) for condition in figure.when
        ]
        if figure.metric == "distinct":
            # Normalize -0.0 and 0.0, which cast to different strings but count as one value.
            is_number = figure.field.kind == "number"
            grain_exprs.append(
                f"STRING({figure.field.sql} + 0)" if is_number else figure.field.text
            )
        elif figure.field:
            value_sql = figure.field.number
            if figure.fraction:
                grain_exprs.append(f"STRING({value_sql})")
        in_blocks = isinstance(key_condition, tree.Compares)
        grain = Grain(
            summary.source, fields, lookup_key, in_blocks, tuple(grain_exprs), value_sql
        )
        metric_spec = {"metric": figure.metric, "fraction": figure.fraction}
        relative_spec = _build_relative_spec(figure, summary.groups)
        return metric_spec | {
            "grain": grain.written(),
            "counted": count_predicates,
            "relative": relative_spec,
        }

    yield probe_columns | {
        "plan_id": plan_id(ranking),
        "is_scope": is_scope,
        "scan_filter": tree.conjunction_sql(
            c for c in summary.conditions if not isinstance(c, tree.Among)
        ),
        "tests": predicates,
        "n_groups": len(summary.groups),
        "figures": list(map(build_figure_row, summary.figures)),
        "bounds": [
            (
                summary.figures.index(step.figure),
                operator.replace("!=", "<>"),
                float(threshold),
            )
            for step in ranking.steps
            if isinstance(step, tree.Having)
            for operator, threshold in step.bounds
        ],
        "tally": (
            ranking.child.metric if isinstance(ranking.child, tree.Tally) else None
        ),
        "rank_by": ranking.child.figures.index(ranking.by),
        "descending": ranking.descending,
        "per": ranking.per,
        "row_limit": ranking.limit,
        "skip": ranking.skip,
        "shown": ranking.shown,
    }


def _build_relative_spec(
    figure: tree.Figure, groups: Sequence[tree.Field]
) -> dict | None:
    if not figure.follows_time:
        return {"kind": figure.relative} if figure.relative else None
    (index,) = (index for index, field in enumerate(groups) if field.period)
    return {"kind": figure.relative, "period": groups[index].period, "place": index}


def _score_selectivity(condition: tree.Condition) -> int:
    """Score a condition as a lookup key, or return 0 if it cannot be used as one.

    ``Among`` scores highest because it can only be evaluated by a join.
    """
    if isinstance(condition, tree.Compares):
        return int(_discretize_bounds(condition) is not None)
    return {tree.Among: 4, tree.OneOf: 3, tree.Contains: 2}.get(type(condition), 0)


def _build_lookup_key(
    key_condition: tree.Condition | None,
) -> tuple[tuple[str, ...], dict]:
    """Return the lookup key's SQL expressions and the plan columns specifying the keys to match."""
    key_exprs = (
        tuple(field.text for field in key_condition.fields) if key_condition else ()
    )
    match key_condition:
        case tree.Among(members=tree.StoredRows() as rows):
            return key_exprs, {"members": vars(rows)}
        case tree.Among(members=ranking):
            members = {
                "answer_id": plan_id(ranking),
                "places": list(range(len(key_exprs))),
            }
            return key_exprs, {"members": members}
        case tree.OneOf(rows=rows):
            return key_exprs, {"handles": rows}
        case tree.Contains(texts=substrings):
            return key_exprs, {"texts": substrings}
        case tree.Compares():
            bucket_sql, spans = _discretize_bounds(key_condition)
            return (bucket_sql,), {
                "handles": [
                    block for span in spans for block in _split_range_into_blocks(*span)
                ]
            }
    return key_exprs, {"handles": [[]]}


def _compile_disjunction(
    condition: tree.Condition, group_exprs: list[str]
) -> list[dict]:
    disjuncts = (
        condition.conditions if isinstance(condition, tree.Either) else [condition]
    )
    return [_compile_predicate(disjunct, group_exprs) for disjunct in disjuncts]


def _compile_predicate(condition: tree.Condition, group_exprs: list[str]) -> dict:
    """Compile a condition to a predicate, appending its inputs to ``group_exprs`` in place."""
    if isinstance(condition, tree.Not):
        return _compile_predicate(condition.condition, group_exprs) | {"negated": True}
    inputs = [field.text for field in condition.fields]
    match condition:
        case tree.Contains(texts=substrings):
            predicate = {"texts": substrings}
        case tree.OneOf(rows=rows):
            predicate = {"rows": rows}
        case tree.Compares() if discretized := _discretize_bounds(condition):
            inputs = [discretized[0]]
            predicate = {"spans": discretized[1]}
        case _:
            inputs = [f"STRING({condition.sql})"]
            predicate = {"rows": [["true"]]}
    group_exprs += inputs
    return predicate | {
        "places": list(range(len(group_exprs) - len(inputs), len(group_exprs))),
        "negated": False,
    }


def _discretize_bounds(
    condition: tree.Compares,
) -> tuple[str, list[tuple[int, int]]] | None:
    """Return SQL for a value's bucket index and the half-open bucket ranges within the bounds.

    Buckets follow a grid aligned to the bounds. The k-th grid point maps to bucket 2k, and values
    between two points map to the odd bucket in between. "Over 40" therefore aggregates prices in
    steps of ten rather than per distinct value. Returns None if a bound needs more digits than a
    double can represent exactly.
    """
    thresholds = [Decimal(threshold) for _, threshold in condition.bounds]
    scale = max(-threshold.normalize().as_tuple().exponent for threshold in thresholds)
    if any(
        max(threshold.adjusted() + 1, 0) + max(scale, 0) > _GRID_DIGITS
        for threshold in thresholds
    ):
        return None
    spans = [(-_GRID_END, _GRID_END)]
    for (operator, _), threshold in zip(condition.bounds, thresholds):
        bucket = 2 * int(threshold.scaleb(scale))
        span_by_op = {
            "<": (-_GRID_END, bucket),
            "=": (bucket, bucket + 1),
            ">": (bucket + 1, _GRID_END),
        }
        allowed_spans = [span_by_op[op] for op in operator.replace("!=", "<>")]
        spans = [(max(a, c), min(b, d)) for a, b in spans for c, d in allowed_spans]
    value_sql = condition.fields[0].number
    scale_factor = f"1e{abs(scale)}"
    scale_op, unscale_op = "*/" if scale >= 0 else "/*"
    limit = f"1e{_GRID_DIGITS}"
    grid_index = f"RINT(GREATEST(LEAST({value_sql} {scale_op} {scale_factor}, {limit}), -{limit}))"
    grid_point = f"{grid_index} {unscale_op} {scale_factor}"
    return (
        f"STRING(2 * BIGINT({grid_index}) + INT({value_sql} > {grid_point}) - INT({value_sql} < {grid_point}))",
        spans,
    )


def _split_range_into_blocks(start: int, end: int) -> Iterator[Sequence[str]]:
    """Yield ``(level, index)`` for the fewest aligned blocks that exactly cover ``[start, end)``."""
    while start < end:
        sizes = (2 ** (BLOCK_BITS * level) for level in range(1, TOP_LEVEL + 1))
        level = sum(start % size == 0 and start + size <= end for size in sizes)
        yield str(level), str(start >> BLOCK_BITS * level)
        start += 2 ** (BLOCK_BITS * level)
