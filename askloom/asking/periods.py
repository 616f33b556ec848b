"""Parse calendar period phrases and resolve them to date columns."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, timedelta

from askloom.asking.guides import Context

# Date format of each period's label. Labels sort chronologically.
PERIOD_LABEL_FORMATS = {
    "year": "yyyy",
    "quarter": "yyyy-QQQ",
    "month": "yyyy-MM",
    "day": "yyyy-MM-dd",
}

# SQL for the numeric period key used in comparisons: the label's digits, so 202003 is March 2020.
PERIOD_NUMBER_SQL = {
    "year": "YEAR({0})",
    "quarter": "(YEAR({0}) * 10L + QUARTER({0}))",
    "month": "(YEAR({0}) * 100L + MONTH({0}))",
    "day": "(YEAR({0}) * 10000L + MONTH({0}) * 100 + DAY({0}))",
}

_PERIOD_DIGITS = {"year": 4, "quarter": 5, "month": 6, "day": 8}
_MONTHS_PER_PERIOD = {"year": 12, "quarter": 3, "month": 1}
_MONTHS = (
    """january february march april may june july august september october november
    december""".split()
)
_PERIOD_ALTERNATION = "|".join(PERIOD_LABEL_FORMATS)
_PERIOD_PATTERN = re.compile(
    f"(?:(.+) )?({_PERIOD_ALTERNATION})|({_PERIOD_ALTERNATION}) of (.+)"
)
_DATE_SUFFIX_PATTERN = re.compile(r"(?:date|timestamp|time|_ts|_at|_on)\Z")
_PREPOSITION_OPERATORS = {
    "in": "=",
    "on": "=",
    "during": "=",
    "before": "<",
    "after": ">",
    "since": ">=",
}
_DATE_BOUND_PATTERN = re.compile(
    rf"(?P<sign>{'|'.join(_PREPOSITION_OPERATORS)}) (?:q(?P<quarter>[1-4]) |(?P<month>{'|'.join(_MONTHS)}) )?"
    r"(?P<year>(?:18|19|20)[0-9]{2})(?(quarter)|(?(month)|(?P<rest>(?:-[0-9]{2}){0,2})))"
)
_TREND_PATTERN = re.compile("(?:changed? )?over (?:time|the years)")
_PERIOD_OVER_PERIOD_PATTERN = re.compile(
    rf"({_PERIOD_ALTERNATION})[ -](?:over|on)[ -]\1"
)

ColumnRefs = frozenset[tuple[str, str]]


def get_period_range(period: str, period_key: str) -> tuple[date, date] | None:
    """Return the half-open date range for a numeric period key, or None if the key is invalid."""
    if (
        not re.fullmatch("[12][0-9]+", period_key)
        or len(period_key) != _PERIOD_DIGITS[period]
    ):
        return None
    try:
        if period == "day":
            return (day := date.fromisoformat(period_key)), day + timedelta(days=1)
        year = int(period_key[:4])
        months = _MONTHS_PER_PERIOD[period]
        end_month = int(period_key[4:] or 1) * months
        return date(year, end_month - months + 1, 1), date(
            year + end_month // 12, end_month % 12 + 1, 1
        )
    except ValueError:
        return None


def period_index_sql(period: str, label: str) -> str:
    """Return SQL that converts a period label to an index, with consecutive periods 1 apart."""
    if period == "day":
        return f"UNIX_DATE(TRY_CAST({label} AS DATE))"
    if period == "year":
        return f"TRY_CAST({label} AS INT)"
    year = f"TRY_CAST(LEFT({label}, LENGTH({label}) - 3) AS INT)"
    period_of_year = f"TRY_CAST(RIGHT({label}, {_PERIOD_DIGITS[period] - 4}) AS INT)"
    return f"{year} * {12 // _MONTHS_PER_PERIOD[period]} + {period_of_year}"


class DateColumnResolver:
    """An index of a context's date and timestamp columns, keyed by the event that each records."""

    def __init__(self, context: Context) -> None:
        self._events = defaultdict(set)
        for table, guide in context.guides.items():
            for column in guide.dates:
                for phrase in map(str.lower, guide.phrases(column)):
                    for event in (phrase, _DATE_SUFFIX_PATTERN.sub("", phrase)):
                        self._events[re.sub(r"[\W_]", "", event)].add((table, column))
        self.dates: ColumnRefs = frozenset().union(*self._events.values())
        self._events.pop("", None)

    def period(self, phrase: str) -> tuple[str, ColumnRefs] | None:
        """Resolve "year", "ship month" or "day of order date" to a period and its date columns."""
        if not (match := _PERIOD_PATTERN.fullmatch(phrase)):
            return None
        event = match[1] or match[4]
        columns = (
            self._recording(event.replace(" ", "").replace("_", ""))
            if event
            else self.dates
        )
        return (match[2] or match[3], columns) if columns else None

    def dated_by(self, verb: str) -> ColumnRefs:
        """Return the date columns matching a verb such as "shipped", "created" or "planted"."""
        stem = verb.removesuffix("ed")
        variants = [
            verb,
            stem,
            f"{stem}e",
            f"{stem}ing",
            re.sub(r"(.)\1\Z", r"\1", stem),
        ]
        return self._recording(*variants) if stem != verb else frozenset()

    def in_plain_words(self, phrase: str) -> str | None:
        """Normalize a date phrase: "since 1995" to a year filter, "over time" to "per year"."""
        if not self.dates:
            return None
        if bound := _DATE_BOUND_PATTERN.fullmatch(phrase):
            month = bound["month"] and f"{_MONTHS.index(bound['month']) + 1:02}"
            period_key = bound["year"] + (
                bound["quarter"] or month or bound["rest"].replace("-", "")
            )
            period = next(
                period
                for period, digits in _PERIOD_DIGITS.items()
                if digits == len(period_key)
            )
            return f"in {period} {_PREPOSITION_OPERATORS[bound['sign']]} {period_key}"
        if period_match := _PERIOD_OVER_PERIOD_PATTERN.fullmatch(phrase):
            return f"per {period_match[1]}"
        return "per year" if _TREND_PATTERN.fullmatch(phrase) else None

    def _recording(self, *events: str) -> ColumnRefs:
        return frozenset().union(*(self._events.get(event, ()) for event in events))
