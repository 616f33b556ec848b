"""Expected results for each query, defined independently in DuckDB SQL over the same tables.

A statement can include CTEs from ``shared`` by listing them on a ``-- uses: a, b`` line.
``collapsed(x)``, ``stripped(x)``, ``normalized(x)`` and ``tokens(x)`` are macros that expand to
text-processing expressions on column ``x``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _SQL_DIR / "shared"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_WHITESPACE_PATTERN = r"[\pZ\x09-\x0d\x1c-\x1f\x85]+"
_TEXT_MACROS = {
    "collapsed": f"trim(regexp_replace(%s, '{_WHITESPACE_PATTERN}', ' ', 'g'), ' ')",
    "stripped": f"regexp_replace(%s, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')",
    "normalized": f"nullif(lower(trim(regexp_replace(%s, '{_WHITESPACE_PATTERN}', ' ', 'g'), ' ')), '')",
    "tokens": r"list_distinct(regexp_extract_all(lower(coalesce(%s, '')), '[\pL\pN]+'))",
}
_TEXT_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_TEXT_MACROS)})\(([\w.]+)\)")


def load_expected_sql() -> dict[str, str]:
    """Map each query name to a self-contained statement over views named after the tables."""
    files = sorted(
        path for path in _SQL_DIR.glob("*/*.sql") if path.parent != _SHARED_SQL_DIR
    )
    return {path.stem: _expand_statement(path.read_text("utf-8")) for path in files}


def _expand_statement(statement: str) -> str:
    ctes = _resolve_dependencies(statement)
    if ctes:
        definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        statement = f"WITH {definitions}\nSELECT * FROM (\n{statement})"
    return _TEXT_MACRO_PATTERN.sub(
        lambda match: _TEXT_MACROS[match[1]] % match[2], statement
    )


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return the shared CTEs a statement uses, directly or transitively, in dependency order."""
    ctes: dict[str, str] = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text("utf-8")
            ctes |= _resolve_dependencies(sql) | {name: sql}
    return ctes
