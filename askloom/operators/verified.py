"""Verified queries: authored pairs of a question and the SQL that answers it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    get,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from askloom.functions import messages as msg
from askloom.functions.columns import with_column_evaluated_once, explode_with_position
from askloom.functions.names import dotted_name, quoted_table_names
from askloom.functions.sql_text import sql_code
from askloom.functions.text import (
    normalize_question,
    strip_whitespace,
    token_similarity,
    word_tokens,
)
from askloom.operators.catalog import apply_changes, compact_changes, locate_context
from askloom.operators.joins import lookup
from askloom.operators.similarity.bands import find_approximate_matches
from askloom.operators.similarity.nearest import find_best_matches
from askloom.operators.sql_checks import bound_tables, checked_query
from askloom.sources.bindings import Bindings

# Up to this many entries, scoring a question against each is cheaper than a token index.
SMALL_CATALOG_THRESHOLD = 64


def explode_catalog_entries(agents: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode agents into one row per verified query.

    Returns ``agent``, ``entry_no``, ``entry_question``, ``sql_query`` and any ``extra_columns``.
    """
    return explode_with_position(
        agents, "published_context.example_queries", "entry_no", "entry"
    ).selectExpr(
        "name AS agent",
        "entry_no",
        "entry.natural_language_question AS entry_question",
        "entry.sql_query",
        *extra_columns,
    )


def filter_stored_agent_requests(requests: DataFrame) -> DataFrame:
    """Keep the requests that reference an agent and have no inline context."""
    return requests.filter("agent IS NOT NULL AND inline_context IS NULL")


def match_verified_queries(
    questions: DataFrame, agents: DataFrame, min_score: float | None = None
) -> DataFrame:
    """Match each row's ``question`` to at most one catalog entry of its ``agent``.

    Adds ``entry_no``, ``matched_question``, ``sql_query`` and ``score``, all null without a match.
    By default the questions must be equal apart from case and spacing. With ``min_score``, the
    entry with the highest token similarity is used if it reaches that score. Ties go to the
    earliest entry.
    """
    if min_score is None:
        return match_by_wording(questions, deduplicate_entries(agents))
    normalized_questions = questions.select(
        "agent", normalize_question("question").alias("wording")
    )
    closest_entries = _find_closest_entries(
        normalized_questions.dropna().distinct(), agents, min_score
    )
    return match_by_wording(questions, closest_entries)


def deduplicate_entries(agents: DataFrame) -> DataFrame:
    """Keep the earliest entry per agent and normalized question (``wording``)."""
    entries = explode_catalog_entries(agents).withColumn(
        "wording", normalize_question("entry_question")
    )
    first_entry = F.min(struct("entry_no", "entry_question", "sql_query")).alias(
        "first"
    )
    deduplicated = (
        entries.filter("wording IS NOT NULL")
        .groupBy("agent", "wording")
        .agg(first_entry)
    )
    return deduplicated.selectExpr("agent", "wording", "first.*", "1D AS score")


def match_by_wording(questions: DataFrame, entries: DataFrame) -> DataFrame:
    """Join questions to prepared entries, such as the output of ``deduplicate_entries``.

    The join key is agent and normalized question. Adds the same columns as
    ``match_verified_queries``.
    """
    normalized_questions = questions.withColumn(
        "wording", normalize_question("question")
    )
    return lookup(normalized_questions, entries, ["agent", "wording"]).selectExpr(
        *questions.columns,
        "entry_no",
        "entry_question AS matched_question",
        "sql_query",
        "score",
    )


def match_in_context(
    requests: DataFrame, agents: DataFrame, bindings: DataFrame
) -> DataFrame:
    """Match each request against its inline or stored context, adding ``matched`` and ``sql_query``."""
    normalized_question = normalize_question("question")
    inline_hits = F.filter(
        "inline.example_queries",
        lambda entry: normalize_question(entry["natural_language_question"])
        == normalized_question,
    )
    passthrough_columns = [
        name for name in requests.columns if name not in ("inline_context", "agent")
    ]
    with_context = locate_context(requests, bindings).select(
        *passthrough_columns,
        col("agent_name").alias("agent"),
        get(inline_hits, 0).alias("inline_hit"),
    )
    return match_verified_queries(with_context, agents).selectExpr(
        *passthrough_columns,
        "inline_hit IS NOT NULL OR entry_no IS NOT NULL AS matched",
        "coalesce(inline_hit.sql_query, sql_query) AS sql_query",
    )


def run_verified_query(
    agents: DataFrame, agent: str, question: str, tables: Bindings
) -> DataFrame:
    """Run the agent's verified query for ``question`` unchanged and return its result.

    Raises ``LookupError`` if the agent has no such query, and ``RefusedStatement`` if the query is
    not allowed to run.
    """
    spark = agents.sparkSession
    entries = explode_catalog_entries(agents.filter(col("name") == agent))
    matches_question = normalize_question("entry_question") == normalize_question(
        lit(question)
    )
    entry = entries.filter(matches_question).orderBy("entry_no").first()
    if entry is None:
        raise LookupError(f"{agent} has no verified query for {question!r}")
    with bound_tables(spark, tables):
        return checked_query(spark, entry.sql_query or "", tables)


def validate_catalog(agents: DataFrame) -> DataFrame:
    """Return each entry's first validation error, or ``ok``. Checks are static; no SQL is run."""
    tables = transform("published_context.tables", dotted_name)
    entries = explode_catalog_entries(agents.withColumn("tables", tables), "tables")
    entries = with_column_evaluated_once(
        entries, "statement", strip_whitespace(sql_code("sql_query"))
    )
    statement = col("statement")
    is_query = statement.rlike(
        r"(?i)\A(?:SELECT|WITH)(?![\p{L}\p{N}_])(?:`[^`]*+`|[^;])*+;?\z"
    )
    undeclared_tables = array_except(
        quoted_table_names(statement), coalesce("tables", array())
    )
    sql_error = (
        when(coalesce(statement, lit("")) == "", "no_sql")
        .when(~is_query, "not_a_query")
        .when(array_size(undeclared_tables) > 0, "foreign_table")
    )
    validated = entries.select(
        "agent",
        "entry_no",
        normalize_question("entry_question").alias("wording"),
        sql_error.alias("sql_fault"),
    )
    # Each window partition is bounded by the size of the entry array in one agent's row.
    duplicate_rank = row_number().over(
        Window.partitionBy("agent", "wording").orderBy("entry_no")
    )
    status = "IF(wording IS NULL, 'no_question', coalesce(sql_fault, IF(repeat, 'shadowed', 'ok')))"
    return validated.withColumn("repeat", duplicate_rank > 1).selectExpr(
        "agent", "entry_no", f"{status} AS status"
    )


def verified_query_usage(
    agents: DataFrame, requests: DataFrame, messages: DataFrame
) -> DataFrame:
    """Report each entry's hits, stale hits (requests that ran different SQL) and last hit time."""
    entry_key = ["agent", "entry_question"]
    # Shuffle a digest instead of the full SQL text; an empty digest represents null SQL.
    digest_template = "coalesce(sha2({}, 256), '') AS sql_digest"
    matches = messages.filter(msg.is_match()).selectExpr(
        "request_id",
        f"{msg.MATCH}.natural_language_question AS entry_question",
        digest_template.format(f"{msg.MATCH}.sql_query"),
    )
    unique_digest = expr(
        "IF(min(sql_digest) = max(sql_digest), min(sql_digest), NULL) AS sql_digest"
    )
    agent_requests = filter_stored_agent_requests(requests)
    hits = lookup(
        matches.groupBy("request_id", "entry_question").agg(unique_digest),
        agent_requests.select("request_id", "agent", "ts").distinct(),
        ["request_id"],
        "inner",
    )
    totals = hits.groupBy(*entry_key).agg(
        count("*").alias("hits"), F.max("ts").alias("last_hit")
    )
    hits_by_digest = hits.groupBy(*entry_key, "sql_digest").agg(
        count("*").alias("faithful_hits")
    )
    entries = explode_catalog_entries(agents).selectExpr(
        *entry_key, "entry_no", digest_template.format("sql_query")
    )
    return (
        entries.join(totals, entry_key, "left")
        .join(hits_by_digest, [*entry_key, "sql_digest"], "left")
        .fillna(0, ["hits", "faithful_hits"])
        .selectExpr(
            "agent",
            "entry_no",
            "hits",
            "hits - faithful_hits AS stale_hits",
            "last_hit",
        )
    )


def compute_publish_impact(
    agents: DataFrame, changes: DataFrame, requests: DataFrame, bindings: DataFrame
) -> DataFrame:
    """List the verified queries that publishing the changes would add, remove or change.

    Each row includes the number of logged requests and callers for that agent and question.
    Nothing is written, and only the changed agents are compared.
    """
    published = apply_changes(agents, compact_changes(changes), keep_unchanged=False)
    stored = agents.join(published.select("name"), "name", "left_semi")
    old, new = (
        entries.selectExpr(
            "agent", "wording AS question", f"struct(sql_query) AS {side}"
        )
        for side, entries in (
            ("old", deduplicate_entries(stored)),
            ("new", deduplicate_entries(published)),
        )
    )
    entry_key = ["agent", "question"]
    changed_entries = old.join(new, entry_key, "full").filter(
        "old IS DISTINCT FROM new"
    )
    agent_requests = locate_context(requests, bindings).filter("agent_name IS NOT NULL")
    normalized_requests = agent_requests.withColumns(
        {"agent": col("agent_name"), "question": normalize_question("question")}
    )
    request_stats = (
        normalized_requests.select(*entry_key, "request_id", "caller", "ts")
        .distinct()
        .groupBy(*entry_key)
        .agg(
            count("*").alias("requests"),
            count_distinct("caller").alias("callers"),
            F.max("ts").alias("last_asked"),
        )
    )
    return (
        changed_entries.join(request_stats, entry_key, "left")
        .fillna(0)
        .selectExpr(
            *entry_key,
            "IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'changed')) AS effect",
            "old.sql_query AS old_sql",
            "new.sql_query AS new_sql",
            *request_stats.columns[len(entry_key) :],
        )
    )


def find_nearest_verified_questions(
    requests: DataFrame,
    agents: DataFrame,
    min_score: float = 0.6,
    tolerance: float = 0.095,
) -> DataFrame:
    """Find a similar verified question, from any agent, for each question not in any catalog.

    Scores are exact. The search is approximate, but rarely misses a match scoring 0.7 or more.
    When many questions share a template, it accepts a match within ``tolerance`` of the best.
    """
    verified_questions = explode_catalog_entries(agents).select(
        normalize_question("entry_question").alias("question")
    )
    verified_questions = verified_questions.dropna().distinct()
    request_questions = (
        requests.select(normalize_question("question").alias("question"))
        .dropna()
        .distinct()
    )
    return find_approximate_matches(
        request_questions.join(verified_questions, "question", "left_anti").withColumn(
            "tokens", word_tokens("question")
        ),
        verified_questions.select(
            col("question").alias("verified_question"),
            word_tokens("question").alias("tokens"),
        ),
        min_score,
        tolerance,
    )


def _find_closest_entries(
    questions: DataFrame, agents: DataFrame, min_score: float
) -> DataFrame:
    """Find the most similar entry reaching ``min_score`` for each agent and normalized question."""
    entry_count = array_size("published_context.example_queries")
    brute_force_matches = _score_all_entries(
        questions, agents.filter(entry_count <= SMALL_CATALOG_THRESHOLD), min_score
    )
    large_catalogs = agents.filter(entry_count > SMALL_CATALOG_THRESHOLD)
    if large_catalogs.isEmpty():
        return brute_force_matches
    large_catalog_questions = lookup(
        questions, large_catalogs.selectExpr("name AS agent"), ["agent"], "left_semi"
    )
    indexed_matches = find_best_matches(
        large_catalog_questions.withColumn("tokens", word_tokens("wording")),
        explode_catalog_entries(large_catalogs).withColumn(
            "tokens", word_tokens("entry_question")
        ),
        keys=["agent"],
        min_score=min_score,
    )
    return brute_force_matches.unionByName(indexed_matches)


def _score_all_entries(
    questions: DataFrame, agents: DataFrame, min_score: float
) -> DataFrame:
    entries_column = "published_context.example_queries"
    catalogs = agents.select(
        col("name").alias("agent"),
        col(entries_column).alias("entries"),
        transform(f"{entries_column}.natural_language_question", word_tokens).alias(
            "entry_tokens"
        ),
    )
    tokenized = questions.withColumn("tokens", word_tokens("wording"))
    scores = transform(
        "entry_tokens", lambda tokens: token_similarity("tokens", tokens)
    )
    return (
        with_column_evaluated_once(
            lookup(tokenized, catalogs, ["agent"], "inner"), "scores", scores
        )
        .selectExpr("*", "array_max(scores) AS score")
        .filter(col("score") >= min_score)
        .selectExpr("*", "array_position(scores, score) - 1 AS entry_no")
        .selectExpr(
            "agent",
            "wording",
            "entry_no",
            "entries[entry_no].natural_language_question AS entry_question",
            "entries[entry_no].sql_query AS sql_query",
            "score",
        )
    )
