"""Regression tests for the physical plan properties that queries need to scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from askloom.plans import discover_queries

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def plan_of(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain_query(name):
        with redirect_stdout(io.StringIO()) as output:
            QUERIES[name](session, data_dir).explain("formatted")
        return output.getvalue()

    return explain_query


def test_top_species_reads_one_column_and_shuffles_once(plan_of):
    plan = plan_of("top_species")
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<species:string>"]
    assert (
        len(re.findall(r"\) Exchange", plan)) == 1 and "TakeOrderedAndProject" in plan
    )


def test_species_filter_is_pushed_down(plan_of):
    assert re.search(r"PushedFilters: .*EqualTo\(species", plan_of("dbh_by_caretaker"))
    assert re.search(
        r"PushedFilters: .*In\(species", plan_of("caretakers_of_listed_species")
    )


@pytest.mark.parametrize("name", ["summarize_turns", "verified_answer_rate"])
def test_message_classification_prunes_text_row_and_chart_fields(plan_of, name):
    schemas = re.findall(r"ReadSchema: .*system_message.*", plan_of(name))
    assert schemas and not any(
        re.search("parts:|map<|vega_config", schema) for schema in schemas
    )


@pytest.mark.parametrize("name", ["split_envelopes", "decode_envelopes"])
def test_json_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "audit_access",
        "data_grant_usage",
        "match_verified_fuzzy",
        "main_caretaker_per_species",
    ],
)
def test_uses_equi_joins_and_broadcasts_only_hot_keys(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput.*?: (.*)", plan)
    assert broadcast_inputs and all(
        "_key_hash" in columns for columns in broadcast_inputs
    )


def test_top_species_join_broadcasts_without_staging_or_salting(plan_of):
    plan = plan_of("caretaker_shares_of_top_species")
    assert "BroadcastHashJoin" in plan and not re.search(
        "join_side|_key_hash|SortMergeJoin", plan
    )
