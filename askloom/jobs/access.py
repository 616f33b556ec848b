"""Jobs that audit access controls and plan grants."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askloom.operators.audit import label_controls, summarize_controls
from askloom.operators.grants import validate_hosted_requests, propose_grants
from askloom.sources.snapshots import write_outputs, write_snapshot


def run_identity_controls(
    requests: DataFrame,
    errors: DataFrame,
    grants: DataFrame,
    role_permissions: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write the requests and exit codes of the four ``controls``, and return a per-table summary."""
    controls = label_controls(requests, errors, grants, role_permissions)
    return summarize_controls(write_snapshot(controls, f"{output_dir}/controls"))


def plan_service_grants(
    requests: DataFrame, grants: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the ``proposed_grants``, and set ``incomplete_requests`` aside."""
    incomplete_requests = validate_hosted_requests(requests).filter(
        "reason IS NOT NULL"
    )
    return write_outputs(
        output_dir,
        proposed_grants=propose_grants(requests, grants),
        incomplete_requests=incomplete_requests.select(
            *requests.columns, "reason"
        ).distinct(),
    )["proposed_grants"]
