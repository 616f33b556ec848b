"""Table and wire format schemas, declared as DDL strings."""

TABLE_REF = "struct<project_id: string, dataset_id: string, table_id: string>"

VERIFIED_QUERY = "struct<natural_language_question: string, sql_query: string>"

CONTEXT = f"""struct<
    system_instruction: string,
    tables: array<{TABLE_REF}>,
    example_queries: array<{VERIFIED_QUERY}>>"""

USER_MESSAGE = "struct<text: string>"

SYSTEM_MESSAGE = f"""struct<
    group_id: int,
    text: struct<parts: array<string>, text_type: string>,
    data: struct<
        query: struct<datasources: array<struct<bigquery_table_reference: {TABLE_REF}>>>,
        generated_sql: string,
        matched_query: struct<example_query: {VERIFIED_QUERY}>,
        big_query_job: struct<
            project_id: string, job_id: string, location: string, destination_table: {TABLE_REF}>,
        result: struct<
            name: string,
            data: array<map<string, string>>,
            schema: struct<fields: array<struct<name: string, type_: string, mode: string>>>>>,
    chart: struct<
        query: struct<data_result_name: string>,
        result: struct<vega_config: string, image: struct<data: binary>>>,
    error: struct<text: string>,
    schema: string,
    analysis: string,
    example_queries: string,
    citation: struct<
        sources: array<struct<
            id: string, title: string, uri: string, glossary_term: string,
            example_query: {VERIFIED_QUERY}>>,
        anchors: array<struct<text_message_anchor: struct<
            start_offset_bytes: int, end_offset_bytes: int, source_ids: array<string>>>>>>"""

# Reply fields that hold JSON documents.
JSON_MEMBERS = ("vega_config", "schema", "analysis", "example_queries", "glossary_term")

MESSAGE_LINE = f"""struct<
    conv_id: string,
    timestamp: struct<seconds: bigint, nanos: int>,
    user_message: {USER_MESSAGE},
    system_message: {SYSTEM_MESSAGE}>"""

# Part data is an arbitrary object. A map retains null-valued keys and holds nested values as JSON.
PART = """struct<
    text: string,
    data: struct<data: map<string, string>>,
    metadata: struct<gda_message: struct<subType: string>>>"""

# Unused fields, such as message IDs, are omitted so that the parser skips them.
ENVELOPE = f"""struct<
    task: struct<id: string, contextId: string, status: struct<state: string>>,
    statusUpdate: struct<
        taskId: string, contextId: string, final: boolean,
        status: struct<state: string, message: struct<content: array<{PART}>>>>,
    artifactUpdate: struct<
        taskId: string, contextId: string, artifact: struct<name: string, parts: array<{PART}>>>>"""

# Variant fields preserve the JSON type, which determines whether a value is a label or a number.
CHART = """struct<
    mark: variant,
    title: variant,
    encoding: struct<x: struct<field: variant>, y: struct<field: variant>>,
    data: struct<values: array<variant>>>"""

SUGGESTIONS = "struct<recommendedQuestionsResponse: struct<questions: array<string>>>"

# Deduplication key for message tables.
MESSAGE_KEY = ("conv_id", "seq")

TABLES = {
    "trees": "tree_id bigint, species string, care_taker string, dbh string, legal_status string",
    "chat_requests": """
        request_id bigint, ts timestamp, transport string, service string, caller string,
        identity_mode string, runtime_principal string, target_principal string,
        has_user_token boolean, extra_principal string, inline_context string, agent string,
        conv_id string, billing_project string, table_name string, question string""",
    "chat_messages": f"""
        conv_id string, seq bigint, request_id bigint, ts timestamp,
        user_message {USER_MESSAGE}, system_message {SYSTEM_MESSAGE}""",
    "message_lines": "line_id bigint, request_id bigint, received_at timestamp, payload string",
    "a2a_responses": """
        response_id string, request_id bigint, turn_no int, question string, ingest_ts timestamp,
        body binary""",
    "request_errors": "request_id bigint, ts timestamp, origin string, text string",
    "agents": f"name string, display_name string, description string, published_context {CONTEXT}",
    "agent_changes": f"""
        change_id bigint, submitted_at timestamp, project_id string, location_id string,
        agent_id string, display_name string, description string, published_context {CONTEXT}""",
    "conversation_bindings": "conv_id string, agents array<string>, created_at timestamp",
    "role_grants": "principal string, role string, resource string",
    "role_permissions": "role string, permission string",
}
