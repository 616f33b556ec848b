"""Test column expressions against pure-Python equivalents and known expected values.

All error messages and malformed JSON are synthetic.
"""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, expr, lit

from askloom.functions import names, text
from askloom.functions.errors import find_denial_marker
from askloom.functions.json_text import with_json, with_typed_json
from askloom.functions.numbers import round_measure, safe_number, safe_number_sql
from askloom.sources.tables import local_table

BATCH_SETTINGS = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)
TEXT_WITH_WHITESPACE = st.text(
    st.sampled_from(text.WHITESPACE + "aé🌳$\\" * 8 + "\u200b\u180e"), max_size=30
)


def evaluate(spark, expression, values, data_type="string"):
    df = local_table(spark, [{"x": value} for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def check(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


@BATCH_SETTINGS
@given(st.lists(TEXT_WITH_WHITESPACE, min_size=30, max_size=30))
def test_whitespace_handling_matches_python(spark, texts):
    collapsed = [" ".join(value.split()) for value in texts]
    previews = [value if len(value) <= 8 else value[:7] + "…" for value in collapsed]
    assert evaluate(spark, text.preview_text("x", 8), texts) == previews
    assert evaluate(spark, text.strip_whitespace("x"), texts) == [
        value.strip() for value in texts
    ]


def test_collapse_whitespace_uses_python_whitespace_set(spark):
    characters = [chr(code) for code in range(0x3100)]
    collapsed = evaluate(
        spark, text.collapse_whitespace("x"), [f"a{c}b" for c in characters]
    )
    assert (
        "".join(c for c, result in zip(characters, collapsed) if result == "a b")
        == text.WHITESPACE
    )
    assert len(text.WHITESPACE) == 29


def test_preview_truncates_only_above_max_length(spark):
    check(
        spark,
        text.preview_text("x"),
        {"🌳" * 140: "🌳" * 140, "🌳" * 141: "🌳" * 139 + "…", None: None},
    )


@BATCH_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.text("aé€🌳", max_size=5), st.integers(-1, 12), st.integers(-1, 12)
        ),
        min_size=40,
        max_size=40,
    )
)
def test_substring_by_bytes_matches_python_byte_slicing(spark, cases):
    def slice_bytes(value, start, end):
        encoded = value.encode()
        try:
            return (
                encoded[start:end].decode()
                if 0 <= start <= end <= len(encoded)
                else None
            )
        except UnicodeDecodeError:
            return None

    expression = text.substring_by_bytes(col("x.text"), col("x.start"), col("x.end"))
    actual = evaluate(
        spark, expression, cases, "struct<text: string, start: int, end: int>"
    )
    assert actual == [slice_bytes(*case) for case in cases]


def test_safe_number_parses_only_decimal_literals(spark):
    valid_cases = {
        ".5": 0.5,
        "7.": 7.0,
        "-3": -3.0,
        "+8": 8.0,
        " 12 ": 12.0,
        "2.5E1": 25.0,
        "1e300": 1e300,
    }
    invalid_inputs = [
        "",
        ".",
        "12d",
        "9f",
        "1_000",
        "NaN",
        "inf",
        "1e999",
        "0x10",
        "3,5",
        "１２",
        "1\n",
        None,
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    check(spark, safe_number("x"), cases)
    check(spark, expr(safe_number_sql("x")), cases)


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        0.125: 0.13,
        12.344999999999999: 12.35,
        12.3449: 12.34,
    }
    check(spark, round_measure("x", 2), cases, "double")


def test_extract_sql_strips_prefix_and_code_fences(spark):
    cases = {
        " SELECT\n  1 ": "SELECT\n  1",
        "Executing: SELECT 1": "SELECT 1",
        "\n```sql\nSELECT `a`\n```\n": "SELECT `a`",
        "```SELECT 1```": "SELECT 1",
        "```sql SELECT 1": "```sql SELECT 1",
        "SELECT 'Executing: '": "SELECT 'Executing: '",
        "```sql```": None,
        "": None,
    }
    check(spark, text.extract_sql("x"), cases)


def test_tokens_ignore_case_and_punctuation_but_not_accents(spark):
    cases = {
        "Größe_größe, 2x? 何件": ["größe", "2x", "何件"],
        "café cafe": ["café", "cafe"],
        "?": [],
    }
    check(spark, text.word_tokens("x"), cases)


def test_table_names_require_three_parts(spark):
    null_ids = [None] * 3
    cases = {
        "p.d.t": ["p", "d", "t"],
        "d.t": null_ids,
        "p..t": null_ids,
        "p.d.t.v2": null_ids,
    }
    check(spark, array(*names.table_ids("x")), cases)
    check(
        spark,
        names.table_resource("x"),
        {"p.d.t": "projects/p/datasets/d/tables/t", "p:d.t": None},
    )


def test_conversation_names_round_trip(spark):
    ids = array(*names.conversation_ids(names.conversation_name(lit("p"), "x")))
    check(
        spark, ids, {"c-1": ["p", "global", "c-1"], "a/b": [None] * 3, "": [None] * 3}
    )


def test_enclosing_scopes_include_resource_and_ancestors(spark):
    cases = {"a/b/c": ["a", "a/b", "a/b/c"], "serviceAccount:x": ["serviceAccount:x"]}
    check(spark, names.enclosing_scopes("x"), cases)


def test_denial_markers_are_configurable(spark):
    check(
        spark,
        find_denial_marker("x"),
        {"403 Access Denied": "access denied", "14031 rows": "403"},
    )
    check(
        spark,
        find_denial_marker("x", ["Quota"]),
        {"QUOTA exceeded": "Quota", "403": None},
    )
    check(spark, find_denial_marker("x", []), {"403": None})


def test_json_parsing_requires_single_complete_value(spark):
    texts = [
        '{"a": 1}',
        ' {"a": "x"}\n',
        '{"a": 1} x',
        '{"a": 1},{}',
        '[{"a": 1}]',
        '{"a": 1',
        "",
        None,
    ]
    parsed = with_json(
        local_table(spark, [{"x": t} for t in texts], "x string"),
        "j",
        "x",
        "struct<a: int>",
    )
    assert [row.j and tuple(row.j) for row in parsed.collect()] == [
        (1,),
        (None,),
        *[None] * 6,
    ]


def test_typed_json_rejects_field_type_mismatches(spark):
    schema = "struct<n: int, s: string, items: array<struct<tags: array<string>>>, free: string>"
    valid = [
        {},
        {"s": None, "other": 1},
        {"items": [{"tags": ["a", None]}, None]},
        {"free": {"k": 1}},
    ]
    invalid = [
        {"n": "1"},
        {"n": 1.5},
        {"s": 1},
        {"s": {}},
        {"items": {}},
        {"items": [{"tags": [True]}]},
    ]
    df = local_table(
        spark, [{"x": json.dumps(value)} for value in valid + invalid], "x string"
    )
    parsed = [
        row.j for row in with_typed_json(df, "j", "x", schema, ["free"]).collect()
    ]
    assert [value is not None for value in parsed] == [True] * len(valid) + [
        False
    ] * len(invalid)
    assert (parsed[1].s, parsed[2].items[0].tags, parsed[3].free) == (
        None,
        ["a", None],
        '{"k":1}',
    )
