"""Test batch job outputs and idempotency.

All chat turns, accounts and errors are synthetic.
"""

from __future__ import annotations

import json

import pytest

from askloom.jobs import access, catalog, chat, transcripts
from askloom.operators.catalog import AGENT_COLUMNS, BINDING_COLUMNS
from askloom.plans.access.queries import identity_controls_job
from askloom.plans.chat import queries as chat_queries
from askloom.plans.messages.queries import export_message_log
from askloom.plans.trees.table import TREES
from askloom.schemas import TABLES
from askloom.sources.snapshots import read_snapshot
from askloom.sources.tables import read_table, read_tables
from tests import builders as b
from tests import odd_rows
from tests.comparing import collect_sorted


def collect_messages_by_key(messages):
    return {(row.conv_id, row.seq): row for row in messages.collect()}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_export_is_lossless_and_summarizes_every_reply(spark, request, folder, out):
    folder = request.getfixturevalue(folder)
    summaries = collect_messages_by_key(export_message_log(spark, folder, out))
    replies = collect_messages_by_key(
        read_table(spark, folder, "chat_messages").filter("user_message IS NULL")
    )
    verbatim = read_snapshot(spark, f"{out}/verbatim", TABLES["chat_messages"], "json")
    assert collect_messages_by_key(verbatim) == replies and verbatim.count() == len(
        replies
    ) == len(summaries)
    for key, row in summaries.items():
        reply = replies[key].system_message
        expected_lines = 1
        if reply and reply.text and reply.text.text_type == "FOLLOWUP_QUESTIONS":
            expected_lines += len(reply.text.parts or [])
        if reply and reply.citation and reply.citation.sources:
            expected_lines += len(reply.citation.sources) + len(
                reply.citation.anchors or []
            )
        assert row.summary.startswith(row.head)
        assert row.line_count == len(row.summary.splitlines()) == expected_lines


def test_message_log_summarizes_each_message_kind(spark, out):
    source = {
        "id": "ex_0",
        "title": "Verified:\nIt's tall",
        "example_query": b.entry("q", "s"),
    }
    cases = [
        (b.user_message("How\ttall?"), "[grp 0] QUESTION: How tall?"),
        (
            b.answer(
                "Very",
                "tall",
                group_id=1,
                citation=b.citation([source], (None, 4, ["ex_0"])),
            ),
            "[grp 1] TEXT/FINAL_RESPONSE: Very | tall"
            "\n  source 'ex_0' is \"Verified: It's tall\", of kind 'example_query'"
            "\n  bytes 0 to 4 rest on 'ex_0'",
        ),
        (
            b.text_message("FOLLOWUP_QUESTIONS", "Why?"),
            "[grp 0] TEXT/FOLLOWUP_QUESTIONS: 1 suggested\n  next: Why?",
        ),
        (b.query(b.TREES_REF, None), f"[grp 0] DATA/query: reads '{TREES}', None"),
        (b.generated("SELECT\n1"), "[grp 0] DATA/generated_sql: SELECT 1"),
        (
            b.matched("Q", "SELECT\n1"),
            "[grp 0] DATA/matched_query: 'Q' is answered by 'SELECT 1'",
        ),
        (b.job("j1"), "[grp 0] DATA/big_query_job: j1 runs in EU"),
        (
            b.result("r", "n:INTEGER", ("1",)),
            "[grp 0] DATA/result: 'r' with row count 1 and fields 'n:INTEGER'",
        ),
        (b.system_message(data={}), "[grp 0] DATA/None"),
        (b.chart_request("r"), "[grp 0] CHART/query: draws 'r'"),
        (
            b.chart({"mark": "bar", "title": "T"}, b"abc"),
            "[grp 0] CHART/result: 'bar' chart titled 'T', with a 3-byte image",
        ),
        (b.system_message(schema='{"query": 1}'), "[grp 0] SCHEMA/query"),
        (b.system_message(analysis="{}"), "[grp 0] ANALYSIS/None"),
        (b.system_message(error={"text": "No\nluck"}), "[grp 0] ERROR: No luck"),
        (b.system_message(example_queries="{}"), "[grp 0] EXAMPLE_QUERIES"),
        (b.system_message(), "[grp 0] <unknown kind: None>"),
    ]
    messages, summaries = zip(*cases)
    messages_df = b.table(spark, "chat_messages", b.conversation("c", *messages))
    log = transcripts.write_message_log(messages_df, out, "parsed")
    assert collect_sorted(log, "seq", "summary") == list(enumerate(summaries))


def test_invalid_lines_are_quarantined_with_raw_payload(spark, odd_dir, out):
    lines = read_table(spark, odd_dir, "message_lines")
    for _ in range(2):
        transcripts.ingest_lines(lines, out)
    messages, quarantine = (
        read_snapshot(spark, f"{out}/{name}") for name in ("messages", "quarantine")
    )
    assert collect_sorted(messages, "line_id") == [(2,), (3,), (5,), (9,), (100_000,)]
    assert collect_messages_by_key(messages)[
        "three-turns", 1
    ].system_message.text.parts == ["later"]
    rejected_lines = lines.join(messages, "line_id", "left_anti").distinct()
    assert collect_sorted(quarantine, "line_id", "payload") == collect_sorted(
        rejected_lines, "line_id", "payload"
    )


def test_incremental_append_adds_only_new_lines(spark, odd_dir, out):
    existing_messages, lines = read_tables(
        spark, odd_dir, "chat_messages", "message_lines"
    )
    first_run = transcripts.append_lines(existing_messages, lines, out)
    late_lines = b.table(
        spark,
        "message_lines",
        [b.line(1, {"conv_id": "brand-new", **b.user_message("Late?")})],
    )
    second_run = transcripts.append_lines(first_run, lines.union(late_lines), out)
    messages_by_key = collect_messages_by_key(second_run)
    assert second_run.count() == len(messages_by_key)
    assert messages_by_key.pop(("brand-new", 3)).user_message.text == "Late?"
    assert messages_by_key == collect_messages_by_key(first_run)


def test_publish_agents_is_idempotent(spark, odd_dir, out):
    agents, changes = read_tables(spark, odd_dir, "agents", "agent_changes")
    first_run = catalog.publish_agents(agents, changes, out)
    second_run = catalog.publish_agents(first_run, changes, out)
    assert collect_sorted(first_run, *AGENT_COLUMNS) == collect_sorted(
        second_run, *AGENT_COLUMNS
    )
    invalid = read_snapshot(spark, f"{out}/invalid_changes")
    assert collect_sorted(invalid, "change_id", "reason") == [
        (11, "no agent id"),
        (12, "no project id"),
    ]


@pytest.mark.parametrize(
    "job, tables, columns",
    [
        (catalog.ensure_agents, ("agents", "agent_changes"), AGENT_COLUMNS),
        (
            catalog.ensure_conversations,
            ("conversation_bindings", "chat_requests"),
            BINDING_COLUMNS,
        ),
    ],
)
def test_get_or_create_jobs_are_idempotent(spark, odd_dir, out, job, tables, columns):
    current, incoming = read_tables(spark, odd_dir, *tables)
    first_run = job(current, incoming, out)
    second_run = job(first_run, incoming, out)
    assert (
        not first_run.filter("created").isEmpty()
        and second_run.filter("created").isEmpty()
    )
    assert collect_sorted(first_run, *columns) == collect_sorted(second_run, *columns)


def test_plan_service_grants_is_idempotent(spark, odd_dir, out):
    requests, grants = read_tables(spark, odd_dir, "chat_requests", "role_grants")
    first_run = access.plan_service_grants(requests, grants, out)
    second_run = access.plan_service_grants(requests, first_run, out)
    assert (
        second_run.count() == first_run.count() and second_run.filter("added").isEmpty()
    )
    assert collect_sorted(
        read_snapshot(spark, f"{out}/incomplete_requests"), "request_id", "reason"
    ) == [
        (6, "no_token"),
        (8, "no_target"),
        (10, "no_billing_project"),
    ]


def test_identity_controls_confirm_access_depends_on_caller(spark, tmp_path, out):
    reader, other = "user:reader", "user:other"
    credentials = [(reader, None), (other, None), (other, reader), (reader, other)]
    data_dir = b.write_tables(
        tmp_path,
        chat_requests=[
            b.request(
                n, inline_context="{}", caller=caller, extra_principal=extra_principal
            )
            for n, (caller, extra_principal) in enumerate(credentials)
        ],
        request_errors=[
            b.error(1, "exception", "403"),
            b.error(2, "stream", "Access Denied"),
        ],
        role_grants=[b.grant(reader, "dataViewer", "projects/town-open-data")],
        role_permissions=odd_rows.TABLES["role_permissions"],
    )
    assert collect_sorted(identity_controls_job(spark, data_dir, out)) == [
        (TREES, 1, 1, 1, 1, 0, True)
    ]
    controls = read_snapshot(spark, f"{out}/controls")
    assert collect_sorted(controls, "control", "exit_code") == [
        ("A", 0),
        ("B", 3),
        ("C", 3),
        ("D", 0),
    ]


def test_inline_chat_job_writes_replies_and_invalid_contexts(spark, odd_dir, out):
    chat_queries.inline_chat_job(spark, odd_dir, out, "verbatim")
    replies = read_snapshot(spark, f"{out}/replies", TABLES["chat_messages"], "json")
    logged_replies = read_table(spark, odd_dir, "chat_messages").filter(
        "request_id = 3 AND user_message IS NULL"
    )
    assert (
        collect_messages_by_key(replies) == collect_messages_by_key(logged_replies)
        and replies.count() == 3
    )
    assert collect_sorted(
        read_snapshot(spark, f"{out}/bad_contexts"), "request_id", "reason"
    ) == [
        (12, "not a JSON object"),
        (13, "no tables"),
        (14, "not a JSON object"),
    ]


def test_agent_chat_job_writes_catalog_and_all_reported_replies(spark, odd_dir, out):
    report = chat_queries.agent_chat_job(spark, odd_dir, out)
    reply_counts = read_snapshot(spark, f"{out}/replies").groupBy("request_id").count()
    assert collect_sorted(reply_counts) == collect_sorted(
        report.filter("replies > 0"), "request_id", "replies"
    )
    assert (b.agent_name("fresh"),) in collect_sorted(
        read_snapshot(spark, f"{out}/agents"), "name"
    )


def test_unknown_output_format_raises_before_writing(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="parsed or verbatim"):
        chat_queries.agent_chat_job(spark, odd_dir, str(tmp_path), "raw")
    assert not list(tmp_path.iterdir())


def test_stateful_chat_job_is_idempotent(spark, odd_dir, out):
    first_run = chat_queries.stateful_chat_job(spark, odd_dir, out)
    agents, bindings = (
        read_snapshot(spark, f"{out}/{name}")
        for name in ("agents", "conversation_bindings")
    )
    changes, *logs = read_tables(
        spark, odd_dir, "agent_changes", "chat_requests", "chat_messages"
    )
    second_run = chat.process_stateful_chats(agents, changes, bindings, *logs, out)
    assert collect_sorted(first_run.filter("created"), "conv_id") == [("new",)]
    assert second_run.filter("created").isEmpty()
    assert collect_sorted(first_run.drop("created")) == collect_sorted(
        second_run.drop("created")
    )
    assert read_snapshot(spark, f"{out}/agents").filter("action = 'created'").isEmpty()
    history = read_snapshot(spark, f"{out}/history")
    assert collect_sorted(history.groupBy("conv_id").count()) == [("held", 19)]


def test_endpoint_returns_events_or_error(spark, tmp_path, out):
    request_fields = {"service": odd_rows.SERVICE, "agent": "a", "question": "Q?"}
    replies = [b.answer("Ten"), b.job("j1"), b.result("r", "n:INTEGER", ("1",))]
    data_dir = b.write_tables(
        tmp_path,
        chat_requests=[b.request(1, **request_fields), b.request(2, **request_fields)],
        request_errors=[b.error(2, "exception", "Broke")],
        chat_messages=[
            m
            for n in (1, 2)
            for m in b.conversation(f"c{n}", *replies, step=10**5, request_id=n)
        ],
    )
    chat_queries.ask_endpoint_job(spark, data_dir, out)
    lines = collect_sorted(read_snapshot(spark, f"{out}/responses", file_format="text"))
    common_fields = {"question": "Q?", "identity_mode": "adc", "agent": "a"}
    events = [
        {"type": "text/FINAL_RESPONSE", "preview": "Ten"},
        {"type": "data/big_query_job", "job_id": "j1", "location": "EU"},
        {"type": "data/result", "name": "r", "rows": 1},
    ]
    assert [json.loads(line) for (line,) in lines] == [
        {"request_id": 1, **common_fields, "http_status": 200, "events": events},
        {"request_id": 2, **common_fields, "http_status": 502, "error": "Broke"},
    ]
