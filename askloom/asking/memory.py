"""Resolve follow-up references to rows of earlier answers, or to a logged result's top row."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from typing import NamedTuple

from askloom.asking import tree
from askloom.asking.binding import Binder
from askloom.asking.grammar import Declined, Reference

# Number of leading rows cached per answer, which can be inlined in a follow-up's SQL. A
# reference to any later row is resolved by a join to the stored answer.
MAX_REMEMBERED_ROWS = 50

Spans = Sequence[Sequence[int]]


class UnresolvedReferenceError(Declined):
    """Raised when a reference cannot be resolved from the conversation history."""

    status = "no_referent"


class Answer(NamedTuple):
    """An earlier answer of ``size`` rows, with all spans ``taken`` and those ``picked`` last."""

    table: str
    plan: object
    answer_id: int = 0
    size: int = 0
    rows: Sequence[Sequence[str | None]] = ()
    taken: Spans = ()
    picked: Spans | None = None

    @property
    def ranking(self) -> tree.Ranking:
        return tree.from_plain(self.plan)


class ResolvedReference(NamedTuple):
    """The grouping fields and filters that a reference resolves to, and the answers to retain."""

    groups: tuple[tree.Field, ...] = ()
    conditions: tuple[tree.Condition, ...] = ()
    answers: Sequence[Answer] = ()


class ConversationMemory:
    """A question's conversation history, parsed from a JSON object whose keys are all optional.

    ``earlier`` lists the questions that "the same" repeats. A live conversation has a ``state``
    and the ``outcome`` of its last turn. A logged conversation has only the ``focus`` values.
    """

    def __init__(self, history: str | None) -> None:
        payload = json.loads(history or "{}")
        payload |= json.loads(payload.get("state", "{}"))
        self.earlier: list[str] = payload.get("earlier", [])
        self._focus = {
            name: v for name, v in payload.get("focus", {}).items() if v is not None
        }
        self._answers = [Answer(*answer) for answer in payload.get("answers", ())]
        if payload.get("awaits_outcome"):
            self._answers[0] = self._answers[0]._replace(**payload["outcome"])

    @property
    def table(self) -> str | None:
        """The table of the latest answer."""
        return self._answers[0].table if self._answers else None

    def unchanged(self) -> str:
        """Serialize the current state, for use after a declined question."""
        return json.dumps({"earlier": self.earlier, "answers": self._answers})

    def following(
        self,
        earlier: Sequence[str],
        table: str,
        plan: tree.Ranking,
        resolved: ResolvedReference,
    ) -> str:
        """Serialize the state after an answer, keeping the latest earlier answer per grouping."""
        latest_by_groups = {
            answer.ranking.child.groups: answer for answer in reversed(resolved.answers)
        }
        deduplicated = [
            answer for answer in resolved.answers if answer in latest_by_groups.values()
        ]
        answers = [Answer(table, tree.to_plain(plan)), *deduplicated]
        return json.dumps(
            {"earlier": earlier, "answers": answers, "awaits_outcome": True}
        )

    def narrow(
        self,
        reference: Reference,
        binder: Binder,
        queried_fields: Collection[tree.Field],
        is_repeat: bool,
    ) -> ResolvedReference:
        """Resolve a reference. A follow-up also inherits the filters of the referenced answer."""
        if self._focus:
            return self._to_focus(reference, binder, queried_fields)
        column = reference.name and binder.field(reference.name)
        candidates = [
            (answer, spans)
            for answer in self._answers
            if column is None or column in answer.ranking.child.groups
            if (spans := _resolve_row_spans(reference, answer)) is not None
        ]
        if not candidates:
            raise UnresolvedReferenceError(
                "It refers to an earlier answer, and none fits"
            )

        def get_priority(answer: Answer) -> tuple[bool, bool]:
            is_positional = reference.pick != "all" or reference.count is not None
            reuses_selection = is_repeat or reference.pick == "all" and is_positional
            matches_grouping = is_positional and answer.ranking.child.groups == (
                column,
            )
            return reuses_selection and answer.picked is not None, matches_grouping

        answer, spans = max(
            candidates, key=lambda candidate: get_priority(candidate[0])
        )
        groups, conditions = _narrowed(answer, spans, column)
        selected_spans = (
            ()
            if reference.pick == "all"
            else sorted({*map(tuple, answer.taken), *spans})
        )
        other_answers = (other for other in self._answers if other is not answer)
        return ResolvedReference(
            groups,
            conditions,
            [answer._replace(taken=selected_spans, picked=spans), *other_answers],
        )

    def _to_focus(
        self,
        reference: Reference,
        binder: Binder,
        queried_fields: Collection[tree.Field],
    ) -> ResolvedReference:
        """Filter on the focus values, excluding the columns that the question asks about."""
        values = {
            tree.Field(binder.source(), name): value
            for name, value in self._focus.items()
        }
        values = {
            field: value
            for field, value in values.items()
            if field not in queried_fields
        }
        refers_to_top_row = reference[:2] in (
            ("all", None),
            ("again", None),
            ("first", 1),
        )
        has_column = reference.name is None or binder.field(reference.name) in values
        if not (values and refers_to_top_row and has_column):
            raise UnresolvedReferenceError(
                "It refers to an earlier answer, and none fits"
            )
        return ResolvedReference(
            conditions=(tree.OneOf(tuple(values), (tuple(values.values()),)),)
        )


def _resolve_row_spans(
    reference: Reference, answer: Answer
) -> list[tuple[int, int]] | None:
    """Return the referenced row ranges, or None if the reference cannot apply to this answer.

    A "top 3" answer counts as having three rows even if it returned fewer.
    """
    ranking = answer.ranking
    count = reference.count
    size = answer.size
    nominal_size = (
        size if ranking.per or ranking.limit is None else ranking.limit - ranking.skip
    )
    if reference.pick == "again":
        return None if answer.picked is None else list(map(tuple, answer.picked))
    if not ranking.child.groups:
        return [(0, size)] if reference[:2] in (("all", None), ("first", 1)) else None
    if reference.pick == "all":
        return [(0, size)] if count in (None, size, nominal_size) else None
    if reference.pick == "remaining":
        gaps, covered_end = [], 0
        for start, end in [*answer.taken, (nominal_size, nominal_size)]:
            gaps += [(covered_end, start)] if covered_end < start else []
            covered_end = max(covered_end, end)
        remaining_counts = (
            sum(len(range(total)[slice(*gap)]) for gap in gaps)
            for total in (size, nominal_size)
        )
        return (
            gaps
            if answer.taken and gaps and count in (None, *remaining_counts)
            else None
        )
    starts = {"first": 0, "nth": count - 1, "last": max(size - count, 0)}
    end = size if reference.pick == "last" else count
    return [(starts[reference.pick], end)] if count <= nominal_size else None


def _narrowed(
    answer: Answer, spans: Sequence[tuple[int, int]], column: tree.Field | None
) -> tuple[tuple[tree.Field, ...], tuple[tree.Condition, ...]]:
    ranking = answer.ranking
    if isinstance(ranking.child, tree.Tally):
        raise UnresolvedReferenceError(
            "The earlier answer counted groups without listing them"
        )
    answer_groups = ranking.child.groups
    inherited_conditions = tuple(
        condition
        for condition in ranking.summary.conditions
        if not (
            isinstance(condition, tree.OneOf | tree.Among)
            and {*condition.fields} <= {*answer_groups}
        )
    )
    if not (groups := (column,) if column else answer_groups):
        return (), inherited_conditions
    group_indices = tuple(map(answer_groups.index, groups))
    if any(min(end, answer.size) > len(answer.rows) for _, end in spans):
        stored_rows = tree.StoredRows(answer.answer_id, tuple(spans), group_indices)
        return groups, (*inherited_conditions, tree.Among(groups, stored_rows))
    rows = (row for start, end in spans for row in answer.rows[start:end])
    labels = dict.fromkeys(tuple(row[index] for index in group_indices) for row in rows)
    return groups, (*inherited_conditions, tree.OneOf(groups, tuple(labels)))
