"""Detect credentials and distinguish copied examples from live secrets by owner count.

A value shared by many owners is treated as a documentation example. A random-looking value confined
to one owner is probably live. Tasks run no Python UDFs, each text is scanned in a single task, and
only hashes of the matched values are stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    expr,
    get,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from askloom.functions.columns import ColumnOrName, as_column
from askloom.llm.workers import select_text_bytes
from askloom.operators.joins import lookup
from askloom.sources.workspace import stage


class SecretPattern(NamedTuple):
    """A regex that captures a secret in group 1. Secrets shorter than ``min_length`` are dropped.

    Matches of a ``certain`` pattern are always reported. The other patterns are prone to false
    positives, so their matches are reported only when classified as live.
    """

    name: str
    pattern: str
    min_length: int
    certain: bool


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        True,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 16, True),
    SecretPattern("hex", r"([0-9a-f]{32,})", 32, True),
    SecretPattern(
        "vendor",
        r"((?:gh[opsu]_|glpat-|xox[abp]-|sk_live_|AIza)[A-Za-z0-9_-]+)",
        24,
        False,
    ),
    # A long token that mixes digits, uppercase and lowercase letters.
    SecretPattern(
        "opaque",
        r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[a-z0-9]*+[A-Z])(?=[A-Z0-9]*+[a-z])"
        r"([A-Za-z0-9]{24,})",
        24,
        False,
    ),
)
MASKS = {"live": "<SECRET>", "example": "<EXAMPLE>", "placeholder": "<PLACEHOLDER>"}

_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx"
)
# Require at least six distinct characters: after each new one, skip any already captured.
_MIN_DISTINCT_CHARS_PATTERN = r"\A(.)\1*+(.)(?:\1|\2)*+(.)(?:\1|\2|\3)*+(.)(?:\1|\2|\3|\4)*+(.)(?:\1|\2|\3|\4|\5)*+."


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository columns, and the thresholds for classifying a value as an example.

    An example must appear under at least ``min_owners`` owners, or in at least ``min_repositories``
    repositories across multiple owners. Nulls count as a single owner or repository.
    """

    owner: ColumnOrName
    repository: ColumnOrName
    min_owners: int = 3
    min_repositories: int = 6


def scan_secrets(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start, then ``SECRET_PATTERNS`` order.

    Matches are leftmost and non-overlapping per pattern. Each finding has the secret's ``start`` and
    exclusive ``end`` in code points, and the ``match_start`` of the full match (for an assignment,
    the start of its keyword). It also has a ``kind``, a ``value_hash``, counts of ``owners`` and
    ``repositories``, and a ``verdict``: example, placeholder (few distinct characters or a known
    placeholder word) or live. Null text has no findings. Duplicate rows and rows with a null id are
    preserved, and other columns are ignored. Empty input gives empty output. Time and memory are
    linear in text length, regardless of secret length.
    """
    scanned = _scan_documents(docs, ownership)
    finding = expr(
        "struct(start, kind_no, kind, end, match_start, value_hash, owners, repositories, verdict)"
    )
    sorted_findings = sort_array(collect_list(finding)).alias("findings")
    findings = stage(
        _build_findings(scanned, ownership).groupBy("row_key").agg(sorted_findings),
        "findings",
    )
    joined = scanned.select("row_key").join(findings, "row_key", "left")
    return joined.select(
        "row_key.doc_id", coalesce("findings", array()).alias("findings")
    )


def mask_secrets(
    docs: DataFrame, ownership: OwnershipConfig, masks: Mapping[str, str] = MASKS
) -> DataFrame:
    """Replace each finding in ``text`` with its verdict's mask, preserving all rows and columns.

    Findings whose verdict has no mask are left unchanged. Overlapping findings are merged and use
    the first finding's mask.
    """
    mask_spans = stage(
        _build_mask_spans(
            _build_findings(_scan_documents(docs, ownership), ownership), masks
        ),
        "cuts",
    )
    joined = docs.select(struct("*").alias("row"), _row_key()).join(
        mask_spans, "row_key", "left"
    )
    text = col("row.text").cast("string")
    masked = when(isnull("cuts"), text).otherwise(_apply_masks(text))
    return joined.select(inline(array(col("row").withField("text", masked))))


def _row_key() -> Column:
    """Build a join key from ``doc_id`` and a text hash, since ids may be null or duplicated."""
    text = coalesce(col("text").cast("string"), lit(""))
    return struct("doc_id", xxhash64(text).alias("text_hash")).alias("row_key")


def _scan_documents(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    docs_with_owner = docs.select(
        "doc_id",
        "text",
        as_column(ownership.owner).cast("string").alias("owner"),
        as_column(ownership.repository).cast("string").alias("repository"),
    )
    matches = concat(
        *(
            _extract_matches(index, pattern)
            for index, pattern in enumerate(SECRET_PATTERNS)
        )
    )
    texts = select_text_bytes(docs_with_owner, "doc_id", "owner", "repository")
    return stage(
        texts.select(_row_key(), "owner", "repository", matches.alias("matches")),
        "scan",
    )


def _extract_matches(pattern_index: int, secret_pattern: SecretPattern) -> Column:
    """Extract one pattern's matches, each with its end offset relative to the previous match's end."""
    text = col("text").cast("string")
    pattern = lit(secret_pattern.pattern)
    segments = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def build_match(segment: Column, match_index: Column) -> Column:
        looks_live = segment.value.rlike(
            _MIN_DISTINCT_CHARS_PATTERN
        ) & ~segment.value.rlike(_PLACEHOLDER_PATTERN)
        return struct(
            lit(pattern_index).alias("kind_no"),
            match_index.alias("place"),
            length(concat(segment.gap, segment.whole)).alias("step"),
            octet_length(concat(segment.gap, segment.whole)).alias("byte_step"),
            length(segment.value).alias("length"),
            length(segment.whole).alias("match_length"),
            (length(segment.value) >= secret_pattern.min_length).alias("long_enough"),
            sha2(segment.value, 256).alias("value_hash"),
            looks_live.alias("looks_live"),
        )

    matches = transform(
        F.filter(segments, lambda segment: segment.whole.isNotNull()), build_match
    )
    return when(text.rlike(secret_pattern.pattern), matches).otherwise(array())


def _build_findings(scanned: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Locate and classify matches, returning one row per finding per distinct input row."""
    running_window = Window.partitionBy("row_key", "kind_no").orderBy("place")
    matches = scanned.select("row_key", inline("matches")).distinct()
    with_offsets = matches.withColumns(
        {
            "end": F.sum("step").over(running_window),
            "byte_end": F.sum("byte_step").over(running_window),
        }
    ).filter("long_enough")
    owners = col("owners")
    repositories = col("repositories")
    is_example = (owners >= ownership.min_owners) | (
        (owners > 1) & (repositories >= ownership.min_repositories)
    )
    verdict = when(is_example, "example").when(col("looks_live"), "live")
    classified = lookup(
        with_offsets,
        _count_owners_and_repositories(scanned),
        ["value_hash"],
        counts="occurrences",
    ).withColumns(
        {
            "start": col("end") - col("length"),
            "match_start": col("end") - col("match_length"),
            "kind": get(lit([pattern.name for pattern in SECRET_PATTERNS]), "kind_no"),
            "certain": get(
                lit([pattern.certain for pattern in SECRET_PATTERNS]), "kind_no"
            ),
            "verdict": verdict.otherwise("placeholder"),
        }
    )
    return classified.filter("certain OR verdict = 'live'")


def _count_owners_and_repositories(scanned: DataFrame) -> DataFrame:
    """Count repositories and owners per value, with partial aggregation before each shuffle."""
    values = scanned.select("owner", "repository", inline("matches")).filter(
        "long_enough"
    )
    by_repository = values.groupBy("value_hash", "owner", "repository").count()
    by_owner = by_repository.groupBy("value_hash", "owner").agg(
        F.sum("count").alias("occurrences"), count("*").alias("repositories")
    )
    by_value = by_owner.groupBy("value_hash").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("repositories").alias("repositories"),
        count("*").alias("owners"),
    )
    return stage(by_value, "holders")


def _build_mask_spans(findings: DataFrame, masks: Mapping[str, str]) -> DataFrame:
    """Return each row's ``cuts`` (masks with their preceding unmasked byte ranges) and ``last_end``."""
    mask_by_verdict = create_map(
        *(lit(item) for entry in masks.items() for item in entry)
    )
    window = Window.partitionBy("row_key").orderBy("start", "kind_no")
    prev_max_end = F.max("byte_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    findings_to_mask = findings.filter(col("verdict").isin(list(masks))).withColumns(
        {"offset": zeroifnull(prev_max_end), "mask": mask_by_verdict[col("verdict")]}
    )
    with_gaps = findings_to_mask.withColumn(
        "gap", col("byte_end") - col("length") - col("offset")
    )
    return with_gaps.groupBy("row_key").agg(
        expr(
            "sort_array(collect_list(IF(gap < 0, NULL, struct(offset, gap, mask)))) AS cuts"
        ),
        F.max("byte_end").alias("last_end"),
    )


def _apply_masks(text: Column) -> Column:
    """Apply masks by byte offset, since code point offsets require a scan from the start."""

    def mask_text(raw_bytes: Column) -> Column:
        def render_span(span: Column) -> Column:
            return concat(
                substr(raw_bytes, span.offset + 1, span.gap).cast("string"), span.mask
            )

        suffix = substr(raw_bytes, col("last_end") + 1).cast("string")
        return concat_ws("", transform("cuts", render_span), suffix)

    # Bind the bytes to a lambda argument so they are copied once rather than once per span.
    return get(transform(array(text.cast("binary")), mask_text), 0)
