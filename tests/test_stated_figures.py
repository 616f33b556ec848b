"""Figures stated in answer text are validated against the query results.

The answers, including the incorrect figures, are synthetic.
"""

from __future__ import annotations

import re
from collections import defaultdict
from fractions import Fraction

from askloom.operators.stated_figures import check_figures
from askloom.operators.unfolding import extract_logged_cells
from askloom.sources.tables import read_tables
from tests.comparing import collect_sorted

ROWS = [
    ("Oak", "8511", "0.125"),
    ("Oak", " 2898 ", "-2.5e1"),
    (None, "1", "0.1"),
    (None, "12d", "0.2"),
    ("2024", "1e40", "n/a"),
]
EXPECTED_SUPPORT_BY_FIGURE = {
    "8,511": "cell",
    "08511.0": "cell",
    "0.12": "cell",
    "0.13": "cell",
    "25%": "cell",
    "2024": "cell",
    "11,409": "total",
    "0.30000000000000000000": "total",
    "1" + "0" * 35 + "11410": "total",
    "74.6%": "share",
    "67%": "share",
    "0.14": "none",
    "8,512": "none",
    "12": "none",
    "74.6": "none",
    "74.5%": "none",
    "11409%": "none",
    "1" + "0" * 35 + "11411": "none",
    "3." + "3" * 5000: "none",
}


def test_logged_figure_support_matches_brute_force(spark, data_dir):
    log_dfs = read_tables(spark, data_dir, "chat_messages", "a2a_responses")
    tables = defaultdict(dict)
    evidence = defaultdict(lambda: defaultdict(set))
    for cell in (
        extract_logged_cells(*log_dfs).filter("request_id IS NOT NULL").collect()
    ):
        table_key = (
            cell.transport,
            cell.request_id,
            cell.source_id,
            cell.message_no,
            cell.part_no,
        )
        tables[table_key][cell.row_no, cell.col_no] = cell.value
    for table_key, cells in tables.items():
        groups = defaultdict(list)
        request_evidence = evidence[table_key[:2]]
        for (row, column), text in cells.items():
            if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)? *", text or ""):
                groups[column].append(Fraction(text))
                groups[column, cells[row, 0]].append(Fraction(text))
        for numbers in groups.values():
            request_evidence["cell"].update(numbers)
            request_evidence["total"].add(total := sum(numbers))
            request_evidence["share"].update(
                100 * number / total for number in numbers if total
            )
    figures = check_figures(*log_dfs).collect()
    for row in figures:
        digits = re.sub("[,%]", "", row.figure)
        stated, tolerance = Fraction(digits), Fraction(
            1, 2 * 10 ** len(digits.partition(".")[2])
        )
        matching_kinds = (
            kind
            for kind in ("cell", "share" if "%" in row.figure else "total")
            for number in evidence[row.transport, row.request_id][kind]
            if abs(abs(number) - stated) <= tolerance
        )
        assert row.support == next(matching_kinds, "none")
    assert {"cell", "none"} <= {row.support for row in figures}
