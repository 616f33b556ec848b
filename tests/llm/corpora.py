"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askloom.llm.tables import CORPUS_TABLES

SYLLABLES = "ba ko li mu ne ra si to ve du".split()
# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = "digest count row row_key label score size block cell findings id owner kept".split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." if rng.random() < 0.1 else word for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "oNE",
    "Äpfel İstanbul ΣΊΣΥΦΟΣ é K",
    "äpfel İstanbul ΣΊΣΥΦΟΣ é K",
    "🌳🌳 a\x00b \x01 \x1c\x85\xa0  中文。 it's we'LL 12345 <|endoftext|> !",
    "x" * 20_000,
    prose(99, 60_000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text, ...)`` tuples. Omitted columns are null."""
    return spark.createDataFrame(_table("documents", rows), CORPUS_TABLES["documents"])


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "One"),
        (-7, "first"),
        (-7, "second"),
        (None, "no id"),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of the edge-case rows, with extra columns to test name collisions."""
    extra_columns = {name: lit("extra") for name in [*CLASHING_COLUMNS, "with.dot"]}
    return documents(spark, edge_case_rows()).withColumns(extra_columns)


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in CORPUS_TABLES:
        pq.write_table(_table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str]:
    """Read document texts keyed by ``doc_id``, replacing nulls with empty strings."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def _table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(CORPUS_TABLES[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
