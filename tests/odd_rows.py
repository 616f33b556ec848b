"""Edge-case rows for every table.

All data is synthetic, including the chat turns, accounts, and truncated or malformed text.
"""

from __future__ import annotations

import json
from datetime import date

from askloom.plans.trees.queries import FEATURED_SPECIES
from askloom.plans.trees.table import TREES
from tests import builders as b

DAY = 86_400
SERVICE = "projects/p/locations/east/services/desk"
RUNNER = "serviceAccount:runner"
READER = "serviceAccount:reader"
GUIDE_AGENT = b.agent_name("guide")
TOP_QUESTION = "Which species is most frequent?"
TOP_SQL = f"""SELECT species, COUNT(*) AS n FROM `{TREES}`
GROUP BY species ORDER BY n DESC, species NULLS LAST LIMIT 3"""
COUNT_SQL = f" select count(*) AS n from `{TREES}`;\n"
CACHED_TABLE = {"project_id": "p", "dataset_id": "cache", "table_id": "anon1"}
INLINE_CONTEXT = json.dumps(
    b.context(b.entry("How many?", COUNT_SQL), b.entry("Broken", None))
)
CONVERSATION_NAME = "projects/p/locations/global/conversations/held"
SUGGESTIONS = json.dumps(
    {"recommendedQuestionsResponse": {"questions": ["A?", "", None, "A?"]}}
)

_TREES = [
    *[
        ("Unlisted ::", "Town", dbh)
        for dbh in ("1", "2", None, "", "n/a", "12d", "1_000", "１２")
    ],
    *[(FEATURED_SPECIES, "Town", dbh) for dbh in ("1.005", " 1.005 ")],
    *[(FEATURED_SPECIES, "Owner's Yard", dbh) for dbh in (".5", "7.")],
    *[(FEATURED_SPECIES, None, dbh) for dbh in ("-3", "+8", "2.5E1")],
    *[(None, caretaker, "NaN") for caretaker in (None, "", "Town")],
    ("Oak", None, "1e999"),
    ("oak ", "Émile", "12\n"),
    (" a ::  b: c :: d", "🌳", "0x10"),
    (" a ::  b: c :: d", "～", "9999"),
    ("::", "Town", "."),
    (":: only common", "Town", "1e"),
]

_SOURCES = [
    {"id": "s", "title": "First", "uri": "", "glossary_term": "{}"},
    {"id": "s", "title": "Second", "uri": "u"},
    {"id": None, "title": "No id", "example_query": b.entry("q", None)},
    {"id": "bare", "title": "Two\nlines"},
]
_ANCHORS = [
    (0, 5, ["s", "gone", None, "bare"]),
    (None, None, []),
    (0, 4, None),
    (4, 4, ["s"]),
    (6, 10, ["s"]),
    (6, 11, ["s"]),
    (-1, 2, ["s"]),
    (3, 2, ["s"]),
    (2**31 - 1, 2**31 - 1, ["s"]),
]
_CHART = {
    "mark": {"type": "bar"},
    "title": "  Trees\tby keeper ",
    "encoding": {"x": {"field": "a.b"}, "y": {"field": "n"}},
    "data": {
        "values": [
            {"a.b": "O&#39;Hara", "n": 1.5},
            {"a.b": 2, "n": "3"},
            {"n": True, "N": 1},
            7,
            None,
        ]
    },
}

_MESSAGES = [
    *b.conversation(
        "three-turns",
        b.user_message(TOP_QUESTION),
        b.text_message(
            "THOUGHT", "Running a query", f"Executing: ```sql\n{TOP_SQL}\n```\n"
        ),
        b.text_message(
            "THOUGHT", "Query execution completed", "Query returned 1 row in 2s."
        ),
        b.answer(
            "Café 🌳",
            None,
            "second",
            citation=b.citation(_SOURCES, *_ANCHORS),
            group_id=2,
        ),
        b.query(
            b.TREES_REF, None, {"project_id": "p"}, {**CACHED_TABLE, "table_id": "a.b"}
        ),
        b.matched(TOP_QUESTION, TOP_SQL),
        b.job("job-1", CACHED_TABLE),
        b.result(
            "top",
            "species:STRING n:INTEGER",
            (FEATURED_SPECIES, "6"),
            ("Oak", "3"),
            (None, "1"),
        ),
        b.matched(TOP_QUESTION, "SELECT 1"),
        b.job("job-1", CACHED_TABLE),
        b.chart_request("top"),
        b.chart(_CHART, b"\x89PNG"),
        b.text_message(
            "FOLLOWUP_QUESTIONS",
            "  FOR that top species, who manages the most?",
            None,
            " ",
            "{x",
        ),
        request_id=1,
    ),
    *b.conversation(
        "three-turns",
        b.user_message("For that top species, who manages\xa0the most?"),
        b.generated(
            f"SELECT care_taker FROM t WHERE species IN ('{FEATURED_SPECIES}', 'Oaks', '6')"
        ),
        b.job("job-2", CACHED_TABLE),
        b.chart_request("top"),
        b.result(
            "",
            "care_taker:STRING n:INTEGER",
            {"n": "2", "care_taker": "Owner's Yard", "x": "y"},
            {},
        ),
        b.chart_request(""),
        b.answer("x" * 141),
        b.text_message("THOUGHT", "Running a query"),
        start=100,
        request_id=2,
    ),
    *b.conversation(
        "three-turns",
        b.user_message("And what is the average DBH of those trees?"),
        b.text_message(
            "THOUGHT", "Query execution completed", "Query returned 5 rows in 1.50s."
        ),
        b.generated(
            "SELECT avg(dbh) FROM t WHERE care_taker = 'Owner's Yard' OR x = \"y\""
        ),
        b.answer("y" * 140),
        start=200,
        request_id=3,
    ),
    *b.conversation(
        "held",
        b.answer("before any question"),
        b.result("early", "species:STRING", ("Elm",)),
        b.chart_request("early"),
        b.user_message(None),
        b.user_message(""),
        b.query(),
        b.generated(""),
        b.job("job-3"),
        b.result("same", "species:STRING", ("Oak",), ("Fir",)),
        b.matched(None, None),
        b.job(None),
        b.result("same", ""),
        b.chart_request("same"),
        b.chart_request(None),
        b.user_message("Tell me about OAK", request_id=None),
        b.generated('WHERE a = "Oak" OR a = "Fir"'),
        b.text_message("THOUGHT", "Running a query", None),
        b.text_message("THOUGHT", "Running a query", "``````"),
        b.text_message(
            "THOUGHT", "Query execution completed", "Query returned 5 rows in 1.5s.\n"
        ),
        start=-(2**62),
        step=2**58,
        request_id=4,
    ),
    *b.conversation(
        "kinds",
        {**b.user_message("both", request_id=99), **b.answer("hidden by the question")},
        {},
        b.system_message(group_id=1),
        b.system_message(text={}),
        b.text_message(None, "untyped"),
        b.text_message("PROGRESS", "a\x1c\u2003b\u200b " + "é" * 300),
        b.answer(citation=b.citation([], (0, 1, ["s"]))),
        b.text_message(
            "FOLLOWUP_QUESTIONS", SUGGESTIONS, '{"recommendedQuestionsResponse": {}}'
        ),
        b.system_message(data={}),
        b.system_message(
            data={"generated_sql": "first", "result": {"name": "second"}},
            error={"text": "third"},
        ),
        b.system_message(chart={}, citation=b.citation(_SOURCES, (0, 0, ["s"]))),
        b.system_message(schema='{"result": 1, "query": 2}', chart={"query": {}}),
        b.system_message(analysis="{}"),
        b.system_message(analysis='{"cut": '),
        b.system_message(error={}),
        b.system_message(example_queries="{}"),
        b.chart(json.dumps(_CHART)[:-3]),
        b.chart({"mark": 3, "data": {"values": [{"a": 1}]}}),
        b.chart({"mark": "line", "data": {"values": {"a": 1}}}, b""),
        b.chart(None),
        b.job("", CACHED_TABLE),
        request_id=5,
        ts=None,
    ),
]

_REQUESTS = [
    b.request(1, agent=GUIDE_AGENT, question=" which SPECIES\tis most frequent? "),
    b.request(
        2, agent=GUIDE_AGENT, question="For that top species, who manages the most?"
    ),
    b.request(
        3,
        inline_context=INLINE_CONTEXT,
        question="And what is the average DBH of those trees?",
    ),
    b.request(4, conv_id="held", question="Most frequent species is which"),
    b.request(
        5,
        service=SERVICE,
        agent=GUIDE_AGENT,
        caller="user:bob",
        runtime_principal=READER,
    ),
    b.request(
        6,
        service=SERVICE,
        agent=GUIDE_AGENT,
        identity_mode=" End_User\n",
        question="Drop it",
    ),
    b.request(
        7,
        service=SERVICE,
        agent=GUIDE_AGENT,
        identity_mode="end_user",
        has_user_token=True,
        question="",
    ),
    b.request(
        8,
        service=SERVICE,
        agent=GUIDE_AGENT,
        identity_mode="impersonate",
        target_principal="",
    ),
    b.request(
        9,
        service=SERVICE,
        agent=GUIDE_AGENT,
        caller=None,
        identity_mode="\u3000IMPERSONATE",
        runtime_principal=RUNNER,
        target_principal=READER,
        question="Which species is the most frequent one?",
    ),
    b.request(
        10,
        service=SERVICE,
        agent="",
        identity_mode="",
        billing_project="",
        table_name="a..c",
    ),
    b.request(
        11,
        inline_context=INLINE_CONTEXT,
        agent=GUIDE_AGENT,
        caller="user:bob",
        question="how many?",
    ),
    b.request(
        12,
        inline_context=INLINE_CONTEXT[:-1],
        caller="user:bob",
        extra_principal="user:ann",
        question="How many?",
    ),
    b.request(
        13,
        inline_context='{"tables": [], "example_queries": [{}]}',
        extra_principal="user:bob",
    ),
    b.request(
        14,
        inline_context=f"[{INLINE_CONTEXT}]",
        extra_principal="user:ann",
        question="How many?",
    ),
    b.request(
        15, inline_context=INLINE_CONTEXT, table_name="open.data.set", question="broken"
    ),
    b.request(
        16,
        conv_id="new",
        table_name="a.b.c.d",
        billing_project=None,
        runtime_principal=None,
    ),
    b.request(
        17, conv_id="new", agent=b.agent_name("fresh"), question="?!", table_name=None
    ),
    b.request(
        18,
        conv_id="unbound",
        agent=b.agent_name("nobody"),
        question="!?",
        ts=b.at(8 * DAY - 1),
    ),
    b.request(19, agent=b.agent_name("blank"), question=TOP_QUESTION, ts=b.at(-1)),
    b.request(
        20,
        transport="a2a",
        agent=GUIDE_AGENT,
        question="Which species is the most frequent?",
    ),
    b.request(
        21, transport="a2a", agent=GUIDE_AGENT, conv_id="held", question="Which colour?"
    ),
    b.request(
        22,
        transport="a2a",
        agent=GUIDE_AGENT,
        conv_id="elsewhere",
        question="Other table",
    ),
]

_ERRORS = [
    b.error(2, "stream", "Read 24035 points"),
    b.error(2, "exception", "PERMISSION_DENIED", after=300),
    b.error(4, "stream", None),
    b.error(4, "stream", ""),
    b.error(4, "other", "slow", after=0),
    b.error(7, "exception", None),
    b.error(7, "exception", "403: Access Denied " + "🌳" * 300),
    b.error(
        11, "stream", "User does not have bigquery.tables.getData", after=300.000001
    ),
    b.error(12, "exception", "Permission denied", after=-1),
    b.error(18, "exception", "403", after=8 * DAY),
    b.error(404, "stream", "403"),
]

_AGENTS = [
    b.agent(
        "guide",
        b.context(
            b.entry(TOP_QUESTION, TOP_SQL),
            b.entry(TOP_QUESTION.upper(), COUNT_SQL),
            b.entry(TOP_QUESTION, None),
            b.entry(None, COUNT_SQL),
            b.entry("\xa0", COUNT_SQL),
            b.entry("Blank", " \n"),
            b.entry("Drop it", f"SELECT 1; DROP VIEW `{TREES}`"),
            b.entry("Selection", "SELECTION"),
            b.entry("Which colour?", f"SELECT colour FROM `{TREES}`"),
            b.entry("Other table", "SELECT `a` FROM `x.y.z`"),
        ),
    ),
    b.agent("blank", None),
    b.agent("tableless", {"example_queries": [b.entry("How many?", COUNT_SQL)]}),
    b.agent("steady", b.context(b.entry(None, None))),
]

_CHANGES = [
    b.change(7, "fresh", b.context(b.entry("Late", "SELECT 2"), instruction="Last.")),
    b.change(3, "fresh", None, display_name=None),
    b.change(5, "fresh", b.context(), location_id="global", submitted_at=b.at(7)),
    b.change(4, "tableless", b.context()),
    b.change(6, "tableless", None),
    b.change(8, "blank", b.context()),
    b.change(2, "blank", None, submitted_at=b.at(-1)),
    b.change(9, "steady", b.context(b.entry(None, None), instruction="New.")),
    b.change(10, "guide", None, location_id=""),
    b.change(11, "", None),
    b.change(12, "guide", None, project_id=None),
]

_LINES = [
    b.line(9, {"conv_id": "three-turns", **b.answer("later"), "trace": [1]}),
    b.line(
        2,
        {
            "conv_id": "three-turns",
            "timestamp": {"seconds": 5, "nanos": 1999},
            **b.user_message("More?"),
        },
    ),
    b.line(3, {"conv_id": "brand-new", "timestamp": {"nanos": 1}, "user_message": {}}),
    b.line(
        100_000, {"conv_id": "brand-new", "timestamp": {"nanos": 1}, "user_message": {}}
    ),
    b.line(
        5, {"conv_id": "brand-new", "timestamp": {"seconds": 0}, "system_message": {}}
    ),
    b.line(6, {"conv_id": "", **b.user_message("No conversation")}),
    b.line(7, {"conv_id": "c", "user_message": None}),
    b.line(
        8, {"conv_id": "c", "timestamp": "2025-03-03", **b.user_message("Time as text")}
    ),
    b.line(10, {"conv_id": "c", "user_message": "text"}),
    b.line(11, {"conv_id": 17, **b.user_message("Conversation as a number")}),
    b.line(12, '{"conv_id": "c", "user_message": {"text": "cut'),
    b.line(13, '{"conv_id": "c", "user_message": {}} {}'),
    b.line(14, '[{"conv_id": "c", "user_message": {}}]'),
    b.line(15, "{'conv_id': 'c', 'user_message': {}}"),
    *(
        b.line(16 + n, payload)
        for n, payload in enumerate(["null", "7", "", None, "{}"])
    ),
]

_GRANTS = [
    b.grant("user:ann", "analyst", "projects/p"),
    b.grant("user:ann", "dataViewer", "projects/p"),
    b.grant("user:ann", "dataViewer", "projects/town-open-data/datasets/greenery"),
    b.grant("user:ann", "dataAgentUser", GUIDE_AGENT),
    b.grant("user:bob", "dataViewer", "projects/town-open"),
    b.grant("user:bob", "retired", "projects/town-open-data"),
    b.grant("user:bob", "tokenCreator", RUNNER),
    b.grant("user:bob", "tokenCreator", "projects/p"),
    b.grant("*", "invoker", SERVICE),
    b.grant("*", "dataViewer", "projects/open/datasets/data/tables/set"),
    b.grant(READER, "dataViewer", "projects"),
    b.grant(READER, "tokenCreator", READER),
    b.grant(READER, "tokenCreator", RUNNER),
    b.grant(RUNNER, "tokenCreator", READER),
]

_ROLES = {
    "invoker": ["invoker"],
    "tokenCreator": ["tokenCreator"],
    "dataAgentUser": ["dataAgents.get", "dataAgents.chat"],
    "dataViewer": ["tables.get", "tables.getData"],
    "analyst": ["jobs.create", "tables.get", "tables.getData", "locations.chat"],
}


def _with_duplicates(rows: list[dict]) -> list[dict]:
    """Append a duplicate of every other row to simulate late, out-of-order redelivery."""
    return rows + rows[::-2]


# Covers null and orphaned foreign keys, duplicate names, ties, and duplicate line items.
_SALES = {
    "region": [(0, "EAST"), (1, None)],
    "nation": [(0, "Alba", 0), (1, "Alba", 1), (2, "Éire", 9), (3, None, None)],
    "supplier": [(1, "s", 0), (2, "t", 1), (3, None, 2), (4, "u", None)],
    "customer": [
        (1, "a", 0, "Heavy MACHINERY"),
        (2, "b", 1, None),
        (3, None, 7, "machinery"),
    ],
    "part": [
        (1, "B", "TIN", 41),
        (2, "a", None, 41),
        (3, None, "TIN", 41),
        (4, "C", "OAK", None),
    ],
    "orders": [
        (1, 1, "F", 10.0, "1-URGENT", date(1996, 12, 31)),
        (2, 1, "F", None, "2-HIGH", date(1997, 1, 1)),
        (3, 2, None, 30.0, None, date(1997, 3, 31)),
        (4, None, None, 40.0, None, None),
        (5, 404, "O", None, "1-URGENT", date(1997, 4, 1)),
        (6, 3, "O", 60.0, "5-LOW", date(1997, 2, 1)),
    ],
    "lineitem": [
        *[(1, 1, 1, 46.0, 5.0, 0.25, "R", date(1996, 1, 1))] * 2,
        (1, 2, 2, 45.0, None, 0.5, None, date(1996, 12, 31)),
        (2, 404, 3, None, 7.0, None, "A", date(1996, 2, 29)),
        (3, None, 4, 50.0, 9.0, 0.0, "N", date(1997, 1, 1)),
        (6, 3, None, 45.5, 11.0, 1.0, "N", None),
        (404, 4, 404, 99.0, 13.0, 0.5, "R", date(1995, 12, 31)),
    ],
}


def _sales_rows(table_name: str) -> list[dict]:
    columns = [column.split()[0] for column in b.SALES_TABLES[table_name].split(",")]
    return [dict(zip(columns, row)) for row in _SALES[table_name]]


TABLES = {
    **{name: _sales_rows(name) for name in _SALES},
    "trees": [
        {"tree_id": -n, "species": species, "care_taker": caretaker, "dbh": dbh}
        for n, (species, caretaker, dbh) in enumerate(_TREES)
    ],
    "chat_messages": _with_duplicates(_MESSAGES),
    "chat_requests": _with_duplicates(_REQUESTS),
    "request_errors": _with_duplicates(_ERRORS),
    "message_lines": _with_duplicates(_LINES),
    "agent_changes": _with_duplicates(_CHANGES),
    "role_grants": _with_duplicates(_GRANTS),
    "agents": _AGENTS,
    "conversation_bindings": [
        {
            "conv_id": "held",
            "agents": [GUIDE_AGENT, None, "second"],
            "created_at": b.at(0),
        },
        {"conv_id": "unbound", "agents": [], "created_at": b.at(0)},
        {"conv_id": "idle", "agents": None, "created_at": b.at(0)},
    ],
    "role_permissions": [
        {"role": f"roles/{role}", "permission": permission}
        for role, permissions in _ROLES.items()
        for permission in permissions
    ],
}
