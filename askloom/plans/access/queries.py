"""Queries that audit who accessed which data and whether their grants allowed it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from askloom.functions.errors import DENIAL_MARKERS
from askloom.jobs import access
from askloom.operators import audit, deployments, grants, outcomes
from askloom.sources.tables import read_table, read_tables
from askloom.sources.workspace import new_staging_path

_ROLE_TABLES = ("role_grants", "role_permissions")


def denial_errors(
    spark: SparkSession, data_dir: str, markers: Sequence[str] = DENIAL_MARKERS
) -> DataFrame:
    """Return the errors that indicate access was denied."""
    return outcomes.filter_denials(
        read_table(spark, data_dir, "request_errors"), markers
    )


def classify_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as a success, a denial or an unexpected failure."""
    requests, errors = read_tables(spark, data_dir, "chat_requests", "request_errors")
    classified = outcomes.classify_outcomes(
        requests.select("request_id").distinct(), errors
    )
    return classified.select("request_id", "outcome", "exit_code", "other_errors")


def effective_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the principal that accessed the data for each request."""
    return audit.resolve_effective_principal(
        read_table(spark, data_dir, "chat_requests")
    )


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct permissions that each principal has on each resource."""
    return grants.resolve_effective_permissions(
        *read_tables(spark, data_dir, *_ROLE_TABLES)
    )


def audit_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's missing service, agent and data permissions."""
    tables = read_tables(
        spark, data_dir, "chat_requests", "conversation_bindings", *_ROLE_TABLES
    )
    return audit.audit_access(*tables)


def access_versus_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that were authorized but denied, or succeeded despite a missing permission."""
    errors = read_table(spark, data_dir, "request_errors")
    return audit.find_outcome_mismatches(audit_access(spark, data_dir), errors)


def unblocking_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the least-privilege grants that would give denied requests their missing permissions."""
    table_names = (
        "chat_requests",
        "request_errors",
        "conversation_bindings",
        *_ROLE_TABLES,
    )
    return audit.unblocking_grants(*read_tables(spark, data_dir, *table_names))


def shared_identity_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers who read a table through a service without having read access themselves."""
    return audit.find_shared_identity_exposure(
        *read_tables(spark, data_dir, "chat_requests", *_ROLE_TABLES)
    )


def audit_service_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who can deploy and invoke each hosted service, and its identity mode violations."""
    return deployments.audit_services(
        *read_tables(spark, data_dir, "chat_requests", *_ROLE_TABLES)
    )


def agent_data_access_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find principals who can chat with an agent but lack read access to one of its tables."""
    return deployments.find_agent_access_gaps(
        *read_tables(spark, data_dir, "agents", *_ROLE_TABLES)
    )


def data_grant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the usage of each data read grant, to identify unused or overly broad grants."""
    return grants.data_grant_usage(
        *read_tables(spark, data_dir, "chat_requests", *_ROLE_TABLES)
    )


def impersonation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every service account that a principal can impersonate, directly or transitively."""
    return grants.find_impersonable_accounts(
        *read_tables(spark, data_dir, *_ROLE_TABLES)
    )


def identity_controls_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check, per table, whether the log proves that access uses only the caller's credentials."""
    tables = read_tables(
        spark, data_dir, "chat_requests", "request_errors", *_ROLE_TABLES
    )
    return access.run_identity_controls(
        *tables, output_dir or new_staging_path(spark, "controls")
    )


def plan_service_grants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the grant table plus the grants that hosted services need for their identity mode."""
    tables = read_tables(spark, data_dir, "chat_requests", "role_grants")
    return access.plan_service_grants(
        *tables, output_dir or new_staging_path(spark, "grant_plan")
    )
