"""Resolve permissions from role grants.

A grant applies to its resource and all descendant paths. A grant to ``*`` applies to all
principals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    bool_and,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
)

from askloom.functions.identity import with_identity
from askloom.functions.names import enclosing_scopes, table_resource
from askloom.operators.graphs import shortest_path_lengths
from askloom.operators.joins import lookup, tiled_join

ALL_PRINCIPALS = "*"
READ_DATA = "tables.getData"
CREATE_TOKENS = "tokenCreator"
ACCOUNT_PREFIX = "serviceAccount:"
GRANT_COLUMNS = ("principal", "role", "resource")

# Roles that a hosted service's identity requires on its billing project.
PROJECT_ROLES = ("roles/dataAgentUser", "roles/jobUser", "roles/dataViewer")

_MISSING_SETTING_SQL = """CASE
    WHEN coalesce(billing_project, '') = '' THEN 'no_billing_project'
    WHEN principal IS NULL THEN coalesce(problem, 'no_principal') END"""


def resolve_effective_permissions(
    grants: DataFrame, role_permissions: DataFrame
) -> DataFrame:
    """Return the count and first name of granting roles per principal, permission and resource."""
    expanded_grants = lookup(grants.distinct(), role_permissions, ["role"], "inner")
    return expanded_grants.groupBy("principal", "permission", "resource").agg(
        count("*").alias("role_count"), F.min("role").alias("first_role")
    )


def filter_grants_by_permission(
    grants: DataFrame, role_permissions: DataFrame, permission: str
) -> DataFrame:
    """Return the distinct grants whose role includes ``permission``."""
    roles = role_permissions.filter(col("permission") == permission)
    return lookup(grants, roles.select("role"), ["role"], "left_semi").distinct()


def expand_grant_scopes(access_checks: DataFrame) -> DataFrame:
    """Explode into each ``principal`` and ``resource`` whose grant covers ``holder`` on ``target``.

    Enumerating the few enclosing paths turns the prefix match into an equi-join.
    """
    grantees = access_checks.selectExpr(
        "*", f"explode(array_distinct(array(holder, '{ALL_PRINCIPALS}'))) AS principal"
    )
    return grantees.withColumn("resource", explode(enclosing_scopes("target")))


def find_principals_with_grants(targets: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the distinct ``target`` and ``principal`` pairs with a direct or inherited grant."""
    scopes = targets.select("target").distinct()
    scopes = scopes.withColumn("resource", explode(enclosing_scopes("target")))
    matching_grants = tiled_join(
        scopes, grants.select("principal", "resource").distinct(), ["resource"]
    )
    return matching_grants.select("target", "principal").distinct()


def build_role_masks(
    role_permissions: DataFrame, permissions: Sequence[str]
) -> DataFrame:
    """Build the bitmask ``held`` for each role that has any of ``permissions``.

    ``breadth`` is the role's total permission count.
    """
    bit_no = (array_position(lit(list(permissions)), col("permission")) - 1).cast("int")
    role_masks = (
        role_permissions.withColumn("bit_no", bit_no)
        .groupBy("role")
        .agg(
            expr("bit_or(IF(bit_no < 0, 0L, shiftleft(1L, bit_no))) AS held"),
            count("*").alias("breadth"),
        )
    )
    return role_masks.filter("held != 0")


def compute_permission_masks(
    access_checks: DataFrame,
    grants: DataFrame,
    role_permissions: DataFrame,
    permissions: Sequence[str],
) -> DataFrame:
    """Compute the bitmask ``held`` for each ``holder`` and ``target`` with any of ``permissions``.

    Bit n represents ``permissions[n]``. Pairs are deduplicated, so each is evaluated only once.
    """
    grant_masks = lookup(
        grants, build_role_masks(role_permissions, permissions), ["role"], "inner"
    )
    grant_masks = grant_masks.groupBy("principal", "resource").agg(
        bit_or("held").alias("held")
    )
    scopes = expand_grant_scopes(
        access_checks.select("holder", "target").dropna().distinct()
    )
    matching_grants = lookup(scopes, grant_masks, ["principal", "resource"], "inner")
    return matching_grants.groupBy("holder", "target").agg(bit_or("held").alias("held"))


def with_read_access(
    requests: DataFrame,
    grants: DataFrame,
    role_permissions: DataFrame,
    flags: Mapping[str, str],
) -> DataFrame:
    """Add boolean columns indicating whether principals can read each row's ``table_name``.

    ``flags`` maps each output column name to the column containing the principal to check.
    """
    enriched = requests.withColumn("target", table_resource("table_name"))
    access_checks = enriched.select(
        "target", explode(array(*flags.values())).alias("holder")
    )
    readers = compute_permission_masks(
        access_checks, grants, role_permissions, [READ_DATA]
    )
    for flag_col, principal_col in flags.items():
        reader_flags = readers.selectExpr(
            f"holder AS {principal_col}", "target", f"true AS {flag_col}"
        )
        enriched = lookup(enriched, reader_flags, [principal_col, "target"])
    return enriched.fillna(False, list(flags)).drop("target")


def data_grant_usage(
    requests: DataFrame, grants: DataFrame, role_permissions: DataFrame
) -> DataFrame:
    """Return the request count, distinct table count and last-used time of each data read grant."""
    reads = with_identity(requests).selectExpr(
        "request_id", "principal AS holder", "table_name", "ts"
    )
    table_usage = (
        reads.dropna()
        .distinct()
        .groupBy("holder", "table_name")
        .agg(count("*").alias("requests"), F.max("ts").alias("last_used"))
    )
    scopes = expand_grant_scopes(
        table_usage.withColumn("target", table_resource("table_name"))
    )
    scope_usage = scopes.groupBy("principal", "resource").agg(
        F.sum("requests").alias("requests"),
        count_distinct("table_name").alias("tables_used"),
        F.max("last_used").alias("last_used"),
    )
    read_grants = filter_grants_by_permission(grants, role_permissions, READ_DATA)
    grant_usage = read_grants.join(
        scope_usage, ["principal", "resource"], "left"
    ).fillna(0)
    return grant_usage.select(*GRANT_COLUMNS, "requests", "tables_used", "last_used")


def find_impersonable_accounts(
    grants: DataFrame, role_permissions: DataFrame
) -> DataFrame:
    """Find the service accounts each principal can impersonate, directly or transitively.

    ``reads_data`` flags the accounts that have a data read grant.
    """
    token_grants = filter_grants_by_permission(grants, role_permissions, CREATE_TOKENS)
    edges = token_grants.filter(col("resource").startswith(ACCOUNT_PREFIX))
    reachable_accounts = shortest_path_lengths(
        edges.selectExpr("principal AS source", "resource AS target")
    )
    readers = filter_grants_by_permission(
        grants, role_permissions, READ_DATA
    ).selectExpr("principal AS target", "true AS reads_data")
    return lookup(reachable_accounts, readers.distinct(), ["target"]).selectExpr(
        "source AS principal",
        "target AS account",
        "hops",
        "reads_data IS TRUE AS reads_data",
    )


def validate_hosted_requests(requests: DataFrame) -> DataFrame:
    """Return hosted requests with their identity and a ``reason`` if a required setting is unset."""
    hosted_requests = with_identity(requests.filter("service IS NOT NULL"))
    return hosted_requests.selectExpr("*", f"{_MISSING_SETTING_SQL} AS reason")


def propose_grants(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Merge existing grants with those hosted services require; ``added`` flags the new ones."""
    binding_specs = [
        *(
            ("principal", role, "'projects/' || billing_project")
            for role in PROJECT_ROLES
        ),
        ("caller", "roles/invoker", "service"),
        (
            "IF(mode = 'impersonate', runtime_principal, NULL)",
            "roles/tokenCreator",
            "principal",
        ),
    ]
    bindings_sql = ", ".join(
        f"named_struct('principal', {principal}, 'role', '{role}', 'resource', {resource})"
        for principal, role, resource in binding_specs
    )
    valid_requests = validate_hosted_requests(requests).filter("reason IS NULL")
    required_grants = valid_requests.selectExpr(
        f"inline(array({bindings_sql}))", "true AS added"
    )
    merged = grants.selectExpr(*GRANT_COLUMNS, "false AS added").unionByName(
        required_grants.dropna()
    )
    return merged.groupBy(*GRANT_COLUMNS).agg(bool_and("added").alias("added"))
