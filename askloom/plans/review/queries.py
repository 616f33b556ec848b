"""Queries that review the service's SQL and answers, and the labels of a source table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from askloom.operators import spelling
from askloom.operators.placeholders import infer_placeholders
from askloom.plans.trees.table import TREE_GUIDE, tree_bindings
from askloom.sources.bindings import Bindings
from askloom.sources.tables import read_tables, table_path
from askloom.sources.workspace import new_staging_path, run_concurrently

_LOG_TABLES = ("chat_messages", "a2a_responses")


def correct_misspellings(
    spark: SparkSession,
    data_dir: str,
    table: str = "trees",
    columns: Sequence[str] = TREE_GUIDE.dimensions,
    max_distance: int = 2,
    min_ratio: float = 10,
) -> DataFrame:
    """Map misspelled questions to verified questions, and rare spellings to canonical labels."""
    requests, agents = read_tables(spark, data_dir, "chat_requests", "agents")
    source = spark.read.parquet(table_path(data_dir, table))
    questions, values = run_concurrently(
        spark,
        lambda: spelling.find_misspelled_questions(requests, agents, max_distance),
        lambda: spelling.find_misspelled_values(
            source, columns, max_distance, min_ratio
        ),
    )
    return questions.selectExpr("'question' AS kind", "*").union(
        values.selectExpr("'value'", "*")
    )


def infer_placeholder_labels(
    spark: SparkSession,
    data_dir: str,
    table: str = "trees",
    columns: Sequence[str] = TREE_GUIDE.dimensions,
    detail_column: str = "dbh",
) -> DataFrame:
    """Infer which labels are placeholders for missing values, using only the table's data."""
    return infer_placeholders(
        spark.read.parquet(table_path(data_dir, table)), columns, detail_column
    )
