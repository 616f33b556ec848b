"""Shared query and pipeline configuration for a directory of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, crc32, substring_index

from askloom.llm.packing import pack_documents
from askloom.llm.secret_scan import OwnershipConfig
from askloom.llm.tables import read_corpus_table
from askloom.llm.toxicity import ToxicityModel, train_toxicity
from askloom.llm.training import get_training_labels

END_OF_DOCUMENT_ID = 2


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, or else in ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("Pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def build_corpus_ownership() -> OwnershipConfig:
    """Derive ownership from ``source`` (``owner`` or ``owner/name``), one repository per language."""
    return OwnershipConfig(
        substring_index("source", "/", 1), concat_ws("/", "source", "lang")
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    labels = get_training_labels(read_corpus_table(spark, data_dir, "labels"), "toxic")
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack document chunks into sequences of 4,096 word-level tokens and add ``ids_crc32``."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_padding",
        "ids",
    )
