"""Check queries against hand-computed results. Accounts, chats and statements are synthetic."""

from __future__ import annotations

import json

from askloom.operators import history
from askloom.plans import discover_queries
from tests import builders as b
from tests.comparing import collect_sorted

QUERIES = discover_queries()
ROLES = [
    {"role": f"roles/{role}", "permission": permission}
    for role, permissions in {
        "metadataViewer": ["tables.get"],
        "dataViewer": ["tables.get", "tables.getData"],
        "owner": ["tables.get", "tables.getData", "tables.delete"],
        "jobUser": ["jobs.create"],
        "chatter": ["locations.chat"],
        "agentUser": ["dataAgents.get", "dataAgents.chat"],
        **{name: [name] for name in ("invoker", "actAs", "tokenCreator")},
    }.items()
    for permission in permissions
]
TABLE = "projects/town-open-data/datasets/greenery/tables/trees"


def test_proposed_grants_are_minimal_and_cover_missing_permissions(spark, tmp_path):
    folder = b.write_tables(
        tmp_path,
        chat_requests=[b.request(n, inline_context="{}") for n in (1, 2, 3)],
        request_errors=[b.error(n, "exception", "403") for n in (1, 2)],
        role_permissions=ROLES,
    )
    missing_permissions = "jobs.create,locations.chat,tables.get,tables.getData"
    audit_df = QUERIES["audit_access"](spark, folder)
    assert collect_sorted(audit_df)[0] == (
        1,
        "user:ann",
        True,
        False,
        False,
        missing_permissions,
    )
    proposed_grants = QUERIES["unblocking_grants"](spark, folder).collect()
    assert sorted(map(tuple, proposed_grants)) == [
        ("user:ann", "roles/chatter", "projects/p", 2),
        ("user:ann", "roles/dataViewer", TABLE, 2),
        ("user:ann", "roles/jobUser", "projects/p", 2),
    ]
    b.write_tables(tmp_path, role_grants=[row.asDict() for row in proposed_grants])
    assert (
        collect_sorted(QUERIES["audit_access"](spark, folder), "missing") == [("",)] * 3
    )


def test_services_and_agents_are_audited_against_grants(spark, tmp_path):
    def make_service_request(n, mode):
        service_fields = {
            "service": f"projects/p/services/{n}",
            "runtime_principal": f"serviceAccount:{n}",
        }
        return b.request(
            n, identity_mode=mode, target_principal="serviceAccount:t", **service_fields
        )

    grants = [
        b.grant("user:ann", "invoker", "projects/p"),
        b.grant("*", "invoker", "projects/p/services/1"),
        b.grant("user:ann", "unknown", "serviceAccount:t"),
        b.grant("serviceAccount:1", "jobUser", "projects/elsewhere"),
        b.grant("user:ann", "actAs", "serviceAccount:2"),
        b.grant("serviceAccount:2", "tokenCreator", "serviceAccount:t"),
        *(b.grant(user, "agentUser", "projects/p") for user in ("user:ann", "user:bo")),
        b.grant("*", "metadataViewer", "projects/town-open-data"),
        b.grant("user:bo", "dataViewer", TABLE),
    ]
    folder = b.write_tables(
        tmp_path,
        chat_requests=[
            make_service_request(1, " Impersonate"),
            make_service_request(2, "impersonate"),
            make_service_request(3, "other"),
        ],
        agents=[b.agent("a", b.context()), b.agent("bare", None)],
        role_grants=grants,
        role_permissions=ROLES,
    )
    all_findings = "open_to_all,no_deployer,cannot_impersonate,runtime_has_data_roles,caller_holds_account"
    assert [
        row[2:]
        for row in collect_sorted(QUERIES["audit_service_deployments"](spark, folder))
    ] == [
        ("impersonate", 0, 2, all_findings),
        ("impersonate", 1, 1, ""),
        ("adc", 0, 1, "no_deployer"),
    ]
    assert collect_sorted(
        QUERIES["agent_data_access_gaps"](spark, folder), "principal", "missing"
    ) == [("user:ann", "tables.getData")]


def test_publish_impact_and_context_at_request_time(spark, tmp_path):
    old_context = b.context(
        b.entry("Kept?", "1"), b.entry("Gone?", "2"), b.entry("Moved?", None)
    )
    new_context = b.context(
        b.entry(" kept? ", "1"), b.entry("moved?", "3"), b.entry("New?", None)
    )
    requests = [b.request(n, agent=b.agent_name("a"), question="GONE?") for n in (4, 5)]
    folder = b.write_tables(
        tmp_path,
        agents=[b.agent("a", old_context)],
        agent_changes=[b.change(5, "a", new_context)],
        chat_requests=requests * 2,
    )
    assert [
        row[1:-1]
        for row in collect_sorted(QUERIES["preview_publish_impact"](spark, folder))
    ] == [
        ("gone?", "removed", "2", None, 2, 1),
        ("moved?", "changed", None, "3", 0, 0),
        ("new?", "added", None, None, 0, 0),
    ]
    contexts_df = QUERIES["context_at_request_time"](spark, folder)
    assert collect_sorted(contexts_df, "request_id", "change_id") == [(4, None), (5, 5)]


def test_sql_validation_ignores_text_in_comments_and_string_literals(spark, tmp_path):
    cases = {
        "/* a /* nested; */ comment */ SELECT 1": "ok",
        "SELECT ';', \"`x.y.z`\", r'\\', `a;b`; -- it's `x.y.z`": "ok",
        "-- nothing": "no_sql",
        "SELECT 1; 'more'": "not_a_query",
        "-- SELECT\nDROP TABLE t": "not_a_query",
        "SELECT '--' FROM `x.y.z`": "foreign_table",
    }
    agents = [
        b.agent("a", b.context(*(b.entry(f"q{n}", sql) for n, sql in enumerate(cases))))
    ]
    validated_df = QUERIES["validate_verified_catalog"](
        spark, b.write_tables(tmp_path, agents=agents)
    )
    assert collect_sorted(validated_df, "entry_no", "status") == list(
        enumerate(cases.values())
    )


def test_array_element_type_mismatch_does_not_affect_other_elements(spark, tmp_path):
    contexts = [
        {"tables": ["a.b.c"]},
        {"tables": [b.TREES_REF, 3], "example_queries": [7, b.entry("Q?", "SELECT 1")]},
    ]
    texts = [
        *map(json.dumps, contexts),
        '{"tables":[{}]}],"closed":true} junk',
        '{},{}],"x":[1',
    ]
    body = [
        b.artifact("t", "a", {"text": "a"}, "x", {"text": "b"}),
        b.status("t", final="yes"),
    ]
    folder = b.write_tables(
        tmp_path,
        chat_requests=[
            b.request(n, inline_context=text, question="q?")
            for n, text in enumerate(texts)
        ],
        a2a_responses=[b.response("r", 1, body)],
    )
    resolved_df = QUERIES["resolve_context"](spark, folder)
    assert collect_sorted(resolved_df, "request_id", "table_count") == [
        (0, 1),
        (1, 2),
        (2, None),
        (3, None),
    ]
    chats_df = QUERIES["inline_chat_job"](spark, folder)
    assert collect_sorted(chats_df.filter("context_ok"), "request_id") == [(0,), (1,)]
    answers_df = QUERIES["answer_verified_questions"](spark, folder)
    assert collect_sorted(answers_df.filter("status = 'answered'"), "request_id") == [
        (1,)
    ]
    decoded_df = QUERIES["decode_envelopes"](spark, folder)
    assert collect_sorted(
        decoded_df, "envelope_no", "part_no", "value", "is_final"
    ) == [
        (0, 0, "a", None),
        (0, 1, "(empty)", None),
        (0, 2, "b", None),
        (1, 0, None, False),
    ]


def test_mean_diameter_does_not_overflow_and_unusable_values_are_counted(
    spark, tmp_path
):
    diameters = ["1e308", "1e308", "n/a", None]
    trees = [
        {"tree_id": n, "care_taker": "Town", "dbh": dbh}
        for n, dbh in enumerate(diameters)
    ]
    folder = b.write_tables(tmp_path, trees=trees)
    assert QUERIES["dbh_overall"](spark, folder).first()[0] == 1e308
    assert collect_sorted(QUERIES["unusable_dbh_by_caretaker"](spark, folder)) == [
        ("Town", 4, 2)
    ]


def test_join_on_large_in_list_excludes_sql_text(spark, tmp_path, monkeypatch):
    values = [f"value {n}" for n in range(5000)] + ["it's"]
    in_list = ", ".join(f"'{value}'" for value in values[1000:])
    first_turn = b.user_message("Which?"), b.result(
        "r", "name:STRING", *[(value,) for value in values]
    )
    second_turn = b.user_message("And value 4999?"), b.generated(
        f"SELECT 1 WHERE name IN ({in_list})"
    )
    join_input_bytes = []
    tiled_join = history.tiled_join

    def spy_tiled_join(*args):
        size_dfs = (df.selectExpr("sum(length(to_json(struct(*))))") for df in args[:2])
        join_input_bytes.extend(size_df.first()[0] for size_df in size_dfs)
        return tiled_join(*args)

    monkeypatch.setattr(history, "tiled_join", spy_tiled_join)
    folder = b.write_tables(
        tmp_path, chat_messages=b.conversation("c", *first_turn, *second_turn)
    )
    assert collect_sorted(QUERIES["history_carry_check"](spark, folder)) == [
        ("c", 2, 5001, 4000, "it's", True)
    ]
    assert 0 < sum(join_input_bytes) < 500 * len(values)


def test_history_replay_cost_by_turn(spark, tmp_path):
    first_turn = (
        b.user_message("Why?"),
        b.text_message("THOUGHT", "Hm"),
        b.job("j"),
        b.answer("So."),
    )
    messages = b.conversation("c", *first_turn, request_id=1)
    messages += b.conversation("c", b.user_message("And?"), start=10, request_id=2)
    requests = [b.request(1), b.request(2)]
    folder = b.write_tables(tmp_path, chat_messages=messages, chat_requests=requests)
    costs_df = QUERIES["replay_cost_by_turn"](spark, folder)
    assert collect_sorted(costs_df) == [(1, 1, 0, 0, 0, None), (2, 1, 4, 9, 2, 0.5)]


def test_holdout_contains_only_answered_requests_from_last_seven_days(spark, tmp_path):
    week_seconds = 7 * 86_400
    answered_ids = (1, 100, 101, week_seconds + 100)
    requests = [
        b.request(n, agent="a", question="Q?")
        for n in (*answered_ids, 2 * week_seconds)
    ]
    messages = [
        b.conversation(str(n), b.answer("A."), request_id=n)[0] for n in answered_ids
    ]
    folder = b.write_tables(tmp_path, chat_messages=messages, chat_requests=requests)
    scored_df = QUERIES["learned_verified_match"](spark, folder)
    assert collect_sorted(scored_df, "request_id") == [(101,), (week_seconds + 100,)]
