"""Typed logical plan nodes for an answer, and their translation to Spark SQL.

``Summary`` filters and groups rows, ``Having`` filters the groups, ``Tally`` aggregates over them,
and the root ``Ranking`` sorts and limits the result. A condition may contain a nested ranking,
which is how "the five most common species" filters a breakdown.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from askloom.asking.grammar import Bounds
from askloom.asking.periods import (
    PERIOD_LABEL_FORMATS,
    PERIOD_NUMBER_SQL,
    period_index_sql,
    get_period_range,
)
from askloom.functions.numbers import safe_number_sql
from askloom.sources.bindings import quoted

# Table name used in SQL to read stored conversation results.
STORED_RESULTS_TABLE = "conversations.stored.results"


def identifier(name: str) -> str:
    """Format a name as a SQL identifier, quoting it if needed."""
    return name if re.fullmatch("[a-z][a-z0-9_]*", name) else quoted(name)


@dataclass(frozen=True)
class Source:
    """The fact table, or a relation joined by matching its ``key`` to the field ``via``."""

    relation: str
    alias: str = ""
    via: Field | None = None
    key: str = ""

    @property
    def lineage(self) -> tuple[Source, ...]:
        return (*self.via.source.lineage, self) if self.via else (self,)

    @property
    def sql(self) -> str:
        table_ref = (
            f"{self.relation} AS {identifier(self.alias)}"
            if self.alias
            else self.relation
        )
        if not self.via:
            return f"FROM {table_ref}"
        return f"LEFT JOIN {table_ref} ON {Field(self, self.key).sql} = {self.via.sql}"


@dataclass(frozen=True)
class Field:
    """A source column whose ``kind`` is ``text``, ``number``, ``other`` or ``count`` (a row count).

    If ``period`` is set, a date is formatted as its year, quarter, month or day in the session
    time zone.
    """

    source: Source
    column: str
    kind: str = "text"
    period: str = ""

    @property
    def name(self) -> str:
        return f"{self.column}_{self.period}" if self.period else self.column

    @property
    def stored(self) -> str:
        return ".".join(map(identifier, filter(None, [self.source.alias, self.column])))

    @property
    def sql(self) -> str:
        if self.period:
            return f"DATE_FORMAT({self.stored}, '{PERIOD_LABEL_FORMATS[self.period]}')"
        return self.stored

    @property
    def text(self) -> str:
        return self.sql if self.kind == "text" else f"STRING({self.sql})"

    @property
    def number(self) -> str:
        if self.kind == "count":
            return f"ZEROIFNULL({self.sql})"
        if self.period:
            return PERIOD_NUMBER_SQL[self.period].format(self.stored)
        return self.sql if self.kind == "number" else safe_number_sql(self.sql)


@dataclass(frozen=True)
class Contains:
    """Matches rows where any field contains any of the lowercase ``texts``, ignoring case."""

    fields: tuple[Field, ...]
    texts: tuple[str, ...]

    @property
    def sql(self) -> str:
        pairs = ((field, text) for field in self.fields for text in self.texts)
        return _disjunction_sql(
            f"CONTAINS(LOWER({field.text}), {_string_literal_sql(text)})"
            for field, text in pairs
        )


@dataclass(frozen=True)
class Compares:
    """Matches rows where the field's numeric value or period is within ``bounds``."""

    fields: tuple[Field]
    bounds: Bounds

    @property
    def sql(self) -> str:
        (field,) = self.fields
        if field.period:
            return " AND ".join(
                _period_filter_sql(field, *bound) for bound in self.bounds
            )
        return _bounds_sql(field.number, self.bounds)


@dataclass(frozen=True)
class Beyond:
    """Matches rows where the field's numeric value is above or below a scalar subquery's result."""

    fields: tuple[Field]
    operator: str
    benchmark: Summary

    @property
    def sql(self) -> str:
        return f"{self.fields[0].number} {self.operator} {subquery_sql(self.benchmark.sql)}"


@dataclass(frozen=True)
class Lacks:
    """Matches rows where the field is null or blank or, if ``a_number`` is set, not numeric."""

    fields: tuple[Field]
    a_number: bool = False

    @property
    def sql(self) -> str:
        (field,) = self.fields
        if self.a_number:
            return f"{field.number} IS NULL"
        if field.period:
            return f"{field.stored} IS NULL"
        return f"({field.sql} IS NULL OR TRIM({field.text}) = '')"


@dataclass(frozen=True)
class OneOf:
    """Matches rows whose fields, as strings, equal one of ``rows``. Equality is null-safe."""

    fields: tuple[Field, ...]
    rows: tuple[tuple[str | None, ...], ...]

    @property
    def sql(self) -> str:
        def equality_sql(field: Field, text: str | None) -> str:
            return (
                f"{field.sql} IS NULL"
                if text is None
                else f"{field.text} = {_string_literal_sql(text)}"
            )

        return _disjunction_sql(
            " AND ".join(map(equality_sql, self.fields, row)) for row in self.rows
        )


@dataclass(frozen=True)
class StoredRows:
    """Selects the labels at indexes ``places`` from the row ranges ``spans`` of a stored answer."""

    answer_id: int
    spans: tuple[tuple[int, int], ...]
    places: tuple[int, ...]

    @property
    def sql(self) -> str:
        labels = ", ".join(f"GET(labels, {index})" for index in self.places)
        row_filter = _disjunction_sql(
            f"row_no >= {start} AND row_no < {end}" for start, end in self.spans
        )
        table = quoted(STORED_RESULTS_TABLE)
        return f"SELECT {labels}\nFROM {table}\nWHERE answer_id = {self.answer_id} AND {row_filter}"


@dataclass(frozen=True)
class Among:
    """Matches rows whose fields equal a row's labels in another result (a null-safe semi join)."""

    fields: tuple[Field, ...]
    members: Ranking | StoredRows

    @property
    def sql(self) -> str:
        aliases = [f"_member_{index}" for index in range(len(self.fields))]
        join_condition = " AND ".join(
            f"{alias} <=> {field.text}" for alias, field in zip(aliases, self.fields)
        )
        subquery = f"{subquery_sql(self.members.sql)} AS _members({', '.join(aliases)})"
        return f"EXISTS (SELECT 1 FROM {subquery} WHERE {join_condition})"


@dataclass(frozen=True)
class Not:
    """Matches rows where the condition is false or null."""

    condition: Condition

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.condition.fields

    @property
    def sql(self) -> str:
        return f"({self.condition.sql}) IS NOT TRUE"


@dataclass(frozen=True)
class Either:
    """Matches rows that satisfy at least one of the conditions."""

    conditions: tuple[Condition, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        return tuple(
            field for condition in self.conditions for field in condition.fields
        )

    @property
    def sql(self) -> str:
        return _disjunction_sql(condition.sql for condition in self.conditions)


Condition = Contains | Compares | Beyond | Lacks | OneOf | Among | Not | Either


@dataclass(frozen=True)
class Figure:
    """An aggregate metric computed for each group.

    ``count`` is the number of rows matching the ``when`` conditions, and ``rate`` their percentage.
    ``share`` is the group's percentage of its parent group's row count or field total.
    ``distinct``, ``mean``, ``sum``, ``max``, ``min``, sample ``variance`` and ``stddev``, and the
    exact percentiles ``p1`` to ``p99`` aggregate a field and ignore nulls.

    ``relative`` derives one of the following from the metric:

    - ``running``: the cumulative total up to each period.
    - ``change``, ``growth``: the difference or percentage change from the previous period, or null
      if that period has no rows.
    - ``excess``: the difference from the average, taken over all rows for ``mean`` and over all
      groups for any other metric.
    """

    metric: str = "count"
    field: Field | None = None
    when: tuple[Condition, ...] = ()
    relative: str = ""

    @property
    def name(self) -> str:
        base_name = (
            f"{self.metric}_{self.field.name}" if self.field else f"row_{self.metric}"
        )
        return f"{self.relative}_{base_name}" if self.relative else base_name

    @property
    def follows_time(self) -> bool:
        return self.relative not in ("", "excess")

    @property
    def fraction(self) -> float | None:
        """The percentile as a fraction between 0 and 1, or None for other metrics."""
        return int(self.metric[1:]) / 100 if self.metric[1:].isdigit() else None

    def sql(self, groups: Sequence[Field]) -> str:
        base_sql = self._own_sql(groups)
        if self.follows_time:
            return _time_series_sql(base_sql, self.relative, groups)
        if self.relative and self.metric == "mean":
            total, count = (
                f"SUM({f}({self.field.number})) OVER ()" for f in ("SUM", "COUNT")
            )
            return f"{base_sql} - TRY_DIVIDE({total}, {count})"
        return f"{base_sql} - AVG({base_sql}) OVER ()" if self.relative else base_sql

    def _own_sql(self, groups: Sequence[Field]) -> str:
        count = f"COUNT_IF({conjunction_sql(self.when)})" if self.when else "COUNT(*)"
        if self.fraction:
            return f"PERCENTILE({self.field.number}, {self.fraction}D)"
        match self.metric:
            case "count":
                return count
            case "rate":
                return f"TRY_DIVIDE(100D * {count}, COUNT(*))"
            case "share":
                group_total = f"SUM({self.field.number})" if self.field else count
                window = _partition_by_sql(field.text for field in groups[:-1])
                return f"TRY_DIVIDE(100D * {group_total}, SUM({group_total}) OVER ({window}))"
            case "distinct":
                return f"COUNT(DISTINCT {self.field.sql})"
        return _aggregate_sql(self.metric, self.field.number)


@dataclass(frozen=True)
class Summary:
    """Filters the source by ``conditions`` and computes ``figures`` for each group."""

    source: Source
    conditions: tuple[Condition, ...]
    groups: tuple[Field, ...]
    figures: tuple[Figure, ...]

    @property
    def fields(self) -> list[Field]:
        predicates = [
            *self.conditions,
            *(predicate for figure in self.figures for predicate in figure.when),
        ]
        measures = [figure.field for figure in self.figures if figure.field]
        return [
            *self.groups,
            *measures,
            *(field for predicate in predicates for field in predicate.fields),
        ]

    @property
    def sources(self) -> list[Source]:
        """The distinct sources in join dependency order."""
        joined_sources = (
            source for field in self.fields for source in field.source.lineage
        )
        return list(dict.fromkeys([self.source, *joined_sources]))

    @property
    def sql(self) -> str:
        exprs = [field.text for field in self.groups] + [
            f.sql(self.groups) for f in self.figures
        ]
        named_exprs = zip(exprs, get_column_names(self))
        columns = (
            expr if expr == name else f"{expr} AS {name}" for expr, name in named_exprs
        )
        clauses = [
            f"SELECT {', '.join(columns)}",
            *(source.sql for source in self.sources),
        ]
        if self.conditions:
            clauses.append(f"WHERE {conjunction_sql(self.conditions)}")
        if self.groups:
            clauses.append(f"GROUP BY {', '.join(field.text for field in self.groups)}")
        return "\n".join(clauses)


@dataclass(frozen=True)
class Having:
    """Keeps the groups whose ``figure`` is within ``bounds``."""

    child: Summary | Having
    figure: Figure
    bounds: Bounds

    @property
    def groups(self) -> tuple[Field, ...]:
        return self.child.groups

    @property
    def figures(self) -> tuple[Figure, ...]:
        return self.child.figures

    @property
    def sql(self) -> str:
        predicate = _bounds_sql(_get_figure_column(self, self.figure), self.bounds)
        return f"SELECT *\nFROM {subquery_sql(self.child.sql)}\nWHERE {predicate}"


@dataclass(frozen=True)
class Tally:
    """Rolls up the innermost grouping level into its parent groups.

    ``count`` counts the subgroups, while ``mean``, ``max`` and ``min`` aggregate their first figure.
    """

    child: Summary | Having
    metric: str = "count"

    @property
    def groups(self) -> tuple[Field, ...]:
        return self.child.groups[:-1]

    @property
    def figures(self) -> tuple[Figure, ...]:
        innermost = self.child.groups[-1]
        if self.metric == "count":
            return (Figure("distinct", innermost),)
        return (
            Figure(self.metric, Field(innermost.source, self.child.figures[0].name)),
        )

    @property
    def sql(self) -> str:
        *group_columns, name = get_column_names(self)
        agg_input = (
            "*"
            if self.metric == "count"
            else _get_figure_column(self.child, self.child.figures[0])
        )
        columns = ", ".join(
            [*group_columns, f"{_aggregate_sql(self.metric, agg_input)} AS {name}"]
        )
        group_by = f"\nGROUP BY {', '.join(group_columns)}" if group_columns else ""
        return f"SELECT {columns}\nFROM {subquery_sql(self.child.sql)}{group_by}"


@dataclass(frozen=True)
class Ranking:
    """Keeps the top ``limit`` rows per partition, ordered by the figure ``by``.

    Partitions are defined by the first ``per`` grouping columns, and the first ``skip`` of the top
    rows are dropped. Nulls sort last, and ties are broken by group labels in ascending order.
    Only the first ``shown`` figures are included in the output.
    """

    child: Summary | Having | Tally
    by: Figure
    shown: int
    descending: bool = True
    per: int = 0
    limit: int | None = None
    skip: int = 0

    @property
    def steps(self) -> Iterator[Summary | Having | Tally]:
        """The descendant nodes, from the direct child down to the ``Summary``."""
        node = self
        while not isinstance(node, Summary):
            node = node.child
            yield node

    @property
    def summary(self) -> Summary:
        return list(self.steps)[-1]

    @property
    def sql(self) -> str:
        columns = get_column_names(self.child)
        group_columns = columns[: len(self.child.groups)]
        select_list = ", ".join(columns[: len(group_columns) + self.shown])
        rank_key = f"{_get_figure_column(self.child, self.by)} {'DESC' if self.descending else 'ASC'}"
        sort_keys = [
            f"{key} NULLS LAST"
            for key in (
                *group_columns[: self.per],
                rank_key,
                *group_columns[self.per :],
            )
        ]
        order_by = f"\nORDER BY {', '.join(sort_keys)}" if group_columns else ""
        query = self.child.sql
        if self.per and self.limit is not None:
            window = f"{_partition_by_sql(group_columns[: self.per])} ORDER BY {', '.join(sort_keys[self.per :])}"
            ranked_query = f"SELECT *, ROW_NUMBER() OVER ({window}) AS _place\nFROM {subquery_sql(query)}"
            rank_filter = (
                f"_place > {self.skip} AND " * bool(self.skip)
                + f"_place <= {self.limit}"
            )
            return f"SELECT {select_list}\nFROM {subquery_sql(ranked_query)}\nWHERE {rank_filter}{order_by}"
        if self.shown < len(self.child.figures):
            query = f"SELECT {select_list}\nFROM {subquery_sql(query)}"
        limit = "" if self.limit is None else f"\nLIMIT {self.limit - self.skip}"
        return query + order_by + limit + (f" OFFSET {self.skip}" if self.skip else "")


_NODE_TYPES = {
    node.__name__: node
    for node in (Source, Field, StoredRows, Figure, Summary, Having, Tally, Ranking)
    + Condition.__args__
}


def to_plain(node: object) -> object:
    """Convert a plan tree to a JSON-serializable structure."""
    if dataclasses.is_dataclass(node):
        return {type(node).__name__: to_plain(tuple(vars(node).values()))}
    return list(map(to_plain, node)) if isinstance(node, tuple) else node


def from_plain(plain: object) -> object:
    """Rebuild a plan tree from the output of ``to_plain``."""
    if isinstance(plain, dict):
        ((type_name, field_values),) = plain.items()
        return _NODE_TYPES[type_name](*from_plain(field_values))
    return tuple(map(from_plain, plain)) if isinstance(plain, list) else plain


def get_column_names(node: Summary | Having | Tally) -> list[str]:
    """Return a node's grouping and figure column names, adding numeric suffixes to duplicates."""
    names: list[str] = []
    for name in [field.name for field in node.groups] + [f.name for f in node.figures]:
        while name.lower() in map(str.lower, names):
            name = f"{name}_{len(names)}"
        names.append(name)
    return list(map(identifier, names))


def conjunction_sql(conditions: Iterable[Condition]) -> str:
    """Combine the conditions with ``AND``, or return ``TRUE`` if there are none."""
    return " AND ".join(condition.sql for condition in conditions) or "TRUE"


def subquery_sql(query: str) -> str:
    """Indent and parenthesize a query for use as a subquery."""
    return "(\n  " + query.replace("\n", "\n  ") + "\n)"


def _get_figure_column(node: Summary | Having | Tally, figure: Figure) -> str:
    return get_column_names(node)[len(node.groups) + node.figures.index(figure)]


def _disjunction_sql(predicates: Iterable[str]) -> str:
    predicates = list(predicates) or ["FALSE"]
    return predicates[0] if len(predicates) == 1 else f"({' OR '.join(predicates)})"


def _bounds_sql(expr: str, bounds: Bounds) -> str:
    return " AND ".join(
        f"{expr} {operator} {threshold}" for operator, threshold in bounds
    )


def _aggregate_sql(metric: str, expr: str) -> str:
    return f"{'AVG' if metric == 'mean' else metric.upper()}({expr})"


def _time_series_sql(expr: str, relative: str, groups: Sequence[Field]) -> str:
    (period_field,) = (field for field in groups if field.period)
    partition_by = _partition_by_sql(
        field.text for field in groups if field != period_field
    )
    window = f"{partition_by} ORDER BY {period_index_sql(period_field.period, period_field.sql)}".strip()
    if relative == "running":
        return f"SUM({expr}) OVER ({window})"
    previous_value = (
        f"MAX({expr}) OVER ({window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    change = f"{expr} - {previous_value}"
    return (
        change
        if relative == "change"
        else f"TRY_DIVIDE(100D * ({change}), ABS({previous_value}))"
    )


def _period_filter_sql(field: Field, operator: str, period_number: str) -> str:
    """Express a period bound as a range filter on the raw date column to enable file skipping."""
    date_column = field.stored
    start, end = (f"'{day}'" for day in get_period_range(field.period, period_number))
    return {
        "<": f"{date_column} < {start}",
        "<=": f"{date_column} < {end}",
        "=": f"{date_column} >= {start} AND {date_column} < {end}",
        "!=": f"({date_column} < {start} OR {date_column} >= {end})",
        ">=": f"{date_column} >= {start}",
        ">": f"{date_column} >= {end}",
    }[operator]


def _partition_by_sql(keys: Iterable[str]) -> str:
    keys_sql = ", ".join(keys)
    return keys_sql and f"PARTITION BY {keys_sql}"


def _string_literal_sql(text: str) -> str:
    """Return a single-line SQL string literal, escaping braces to prevent ``${x}`` substitution."""
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text).replace("\n", r"\n") + "'"
