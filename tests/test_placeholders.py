"""Placeholder labels are inferred from statistics alone. The lamp data is synthetic."""

from __future__ import annotations

from askloom.operators.analytics import exclude_placeholders, top_k_by_count
from askloom.operators.placeholders import (
    infer_placeholders,
    collect_placeholder_labels,
)
from askloom.plans.review.queries import infer_placeholder_labels
from askloom.plans.trees.table import PLACEHOLDER_SPECIES
from askloom.sources.tables import local_table
from tests.comparing import connect, collect_sorted


def test_infers_tree_placeholders_with_few_false_positives(spark, data_dir):
    inferred = infer_placeholder_labels(spark, data_dir).collect()
    counts = connect(data_dir).sql(
        "SELECT name, value, count(*) FROM (UNPIVOT trees ON species, care_taker, legal_status)"
        " GROUP BY ALL"
    )
    assert sorted(row[:3] for row in inferred) == sorted(counts.fetchall())
    assert all(row.is_placeholder == (row.reason is not None) for row in inferred)
    flagged = {row.label: row.row_count for row in inferred if row.is_placeholder}
    assert flagged.keys() >= set(PLACEHOLDER_SPECIES)
    assert (
        sum(flagged[label] for label in flagged.keys() - {*PLACEHOLDER_SPECIES, ""})
        <= 60
    )


def test_infers_and_excludes_placeholders_in_synthetic_table(unaided_spark):
    # (model, fitter, row count, number of rows with a null height)
    group_specs = [
        ("Globe", "Ada", 5000, 500),
        ("Arc", "Careless", 300, 150),
        ("Arc", "Ada", 3000, 200),
        ("Standard", "Ada", 900, 800),
        ("STANDARD ", "Ada", 3, 0),
        ("Beacon", "Ada", 60, 60),
        ("Rare", "Ada", 49, 49),
        ("—", None, 2, 0),
        (None, "", 500, 50),
    ]
    rows = [
        {"model": model, "fitter": fitter, "height": None if n < null_count else 4}
        for model, fitter, row_count, null_count in group_specs
        for n in range(row_count)
    ]
    lamps_df = local_table(
        unaided_spark, rows, "model string, fitter string, height int"
    )
    inferred_df = infer_placeholders(lamps_df, ["model", "fitter"], "height")
    placeholders = collect_placeholder_labels(inferred_df, "model")
    assert placeholders == ["Beacon", "STANDARD ", "Standard", "—"]
    assert collect_placeholder_labels(inferred_df, "fitter") == [""]
    top_models_df = top_k_by_count(
        exclude_placeholders(lamps_df, "model", placeholders), "model"
    )
    assert collect_sorted(top_models_df, "model") == [("Arc",), ("Globe",), ("Rare",)]
