"""Queries that run each corpus operator on a table in a data directory and return a flat result."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    transform,
)

from askloom.functions.columns import item_count
from askloom.llm import toxicity
from askloom.llm.archive import Archive
from askloom.llm.bpe import encode_documents
from askloom.llm.corpus import (
    build_corpus_ownership,
    train_corpus_toxicity_model,
    pack_corpus,
    get_tokenizer_path,
)
from askloom.llm.exact_dedup import DigestIndex
from askloom.llm.jaccard.join import JaccardJoin
from askloom.llm.jaccard.shingles import Similarity
from askloom.llm.licenses import CORE_NOTICES, scan_licenses
from askloom.llm.merkle import fingerprint_documents
from askloom.llm.quality import score_quality
from askloom.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from askloom.llm.tables import read_corpus_table
from askloom.llm.top_k import top_k_search
from askloom.llm.training import predict_from_scores, get_training_labels
from askloom.llm.trie.nodes import build_conversation_trie
from askloom.llm.trie.turns import TurnStore
from askloom.llm.vector_codes.quantizer import MAX_ERROR, compress_vectors
from askloom.llm.warc import PAGE_URN, get_header_field, build_response_records
from askloom.operators.joins import lookup
from askloom.sources.workspace import new_staging_path


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record, then read the records back and return their metadata."""
    archive = Archive(spark, output_dir or new_staging_path(spark, "archive"))
    archive.write(build_response_records(read_corpus_table(spark, data_dir, "pages")))
    referenced_id = regexp_extract(
        get_header_field("warc_header", "WARC-Refers-To"), f"{PAGE_URN}(.+)>", 1
    )
    return archive.with_revisits().select(
        col("record_id").alias("page_id"),
        "payload_bytes",
        lower(F.hex("digest")).alias("payload_digest"),
        get_header_field("warc_header", "WARC-Type").alias("record_type"),
        referenced_id.try_cast("bigint").alias("refers_to"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in each document, counting likely live ones and widely copied examples.

    A span covers the full match, so the span of an assignment starts at its keyword.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    high_confidence_kinds = [
        pattern.name for pattern in SECRET_PATTERNS if pattern.certain
    ]
    span_fields = ("match_start", "kind_no", "kind", "end")

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        matches = transform(
            findings, lambda f: struct(*(f[n].alias(n) for n in span_fields))
        )
        spans = transform(
            sort_array(matches),
            lambda span: concat_ws(":", span.kind, span.match_start, span.end),
        )
        return array_join(spans, ",")

    return scan_secrets(docs, build_corpus_ownership()).select(
        "doc_id",
        *(
            item_count(filter_findings("kind", name)).alias(f"n_{name}")
            for name in high_confidence_kinds
        ),
        sha2(format_spans(filter_findings("kind", *high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *(
            item_count(filter_findings("verdict", name)).alias(f"n_{name}")
            for name in ("live", "example")
        ),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the copy kept by exact deduplication, optionally reusing an index."""
    index = DigestIndex(spark, index_dir or new_staging_path(spark, "digest_index"))
    decisions = index.add(read_corpus_table(spark, data_dir, "documents"))
    return decisions.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in training sequences of 4,096 tokens."""
    return pack_corpus(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = get_training_labels(
        read_corpus_table(spark, data_dir, "labels"), "quality"
    )
    return predict_from_scores(score_quality(docs, labels), 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, train_corpus_toxicity_model(spark, data_dir))
    return predict_from_scores(scores, toxicity.THRESHOLD)


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each ``vec_id`` divisible by ``every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_k_search(
        vectors.filter(col("vec_id") % every == 0), vectors, k, scale=64
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the positions of exact core notice matches."""
    phrases = [notice.phrase for notice in CORE_NOTICES]
    exact_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(phrases)
    )
    similarities = transform(
        "matches", lambda match: 1 - match.edits / length(match.phrase)
    )
    spans = transform(
        "matches", lambda m: concat_ws(":", m.label, m.start, m.end, m.edits)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        item_count(exact_matches).alias("n_base"),
        array_min(exact_matches.word).alias("first_word"),
        array_max(exact_matches.word).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        array_join(spans, ",").alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    ranks_path = get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return encode_documents(docs, ranks_path, round_trip=True).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(docs, Similarity(width=4, threshold=Fraction(85, 100))).groups()


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle tree, used to test equality and locate edits."""
    return fingerprint_documents(read_corpus_table(spark, data_dir, "documents"))


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trie of all conversations, with the number of words prefix caching would save."""
    return build_conversation_trie(
        TurnStore(read_corpus_table(spark, data_dir, "conversations"))
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to eight-byte codes, reporting the error per vector and per label."""
    compression = compress_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    total_error = least(F.sum(col("error").cast("decimal(28, 0)")), lit(MAX_ERROR))
    label_stats = compression.codes.groupBy("label").agg(
        total_error.cast("bigint").alias("label_error"), count("*").alias("members")
    )
    return lookup(
        compression.codes, label_stats, ["label"], null_safe=True, counts="members"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(compression.digest()).alias("codebooks_sha256"),
    )
