"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last preserve the input columns, and empty input produces empty output. Every stage
processes each text in full, in time and memory linear in its length, and tolerates extra
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from askloom.llm.corpus import (
    build_corpus_ownership,
    train_corpus_toxicity_model,
    pack_corpus,
)
from askloom.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from askloom.llm.jaccard.join import drop_near_duplicates
from askloom.llm.secret_scan import mask_secrets
from askloom.llm.tables import read_corpus_table
from askloom.llm.toxicity import drop_toxic
from askloom.sources.snapshots import write_snapshot
from askloom.sources.workspace import new_staging_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop documents scoring 0.7 or higher.

    Each row is scored on its text alone, with null treated as an empty string.
    """
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Null text is treated as empty. Rows with a null id are dropped, and each id is kept at most once.
    """
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_staging_path(spark, "digest_index"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingle Jaccard >= 0.8).

    Texts with no words are kept. Rows with a null id are dropped, and each id is kept at most once.
    """
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a mask that labels it as live, an example or a placeholder.

    All rows are kept, null text stays null, and ``n_chars`` is adjusted by the change in length.
    """
    n_chars = col("n_chars")
    text_length = zeroifnull(length("text"))
    masked_df = mask_secrets(
        docs.withColumn("n_chars", n_chars - text_length), build_corpus_ownership()
    )
    return masked_df.withColumn("n_chars", n_chars + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences in id order, returning one row per document chunk.

    Null text yields only the EOS token. Rows with a null id are dropped, and each id is packed once.
    """
    return pack_corpus(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet under the stage name and read back by the next stage.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_staging_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = write_snapshot(
            transform(spark, docs, sf_dir), f"{output_dir}/{stage_name}"
        )
    return docs
