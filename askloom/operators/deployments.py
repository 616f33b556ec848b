"""Audit hosted services and published agents against grants to catch access problems early."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    getbit,
    lit,
    transform,
    when,
)

from askloom.functions.identity import with_identity
from askloom.functions.names import dotted_name, table_resource, valid_table_name
from askloom.operators.analytics import count_by
from askloom.operators.grants import (
    CREATE_TOKENS,
    ALL_PRINCIPALS,
    READ_DATA,
    filter_grants_by_permission,
    compute_permission_masks,
    find_principals_with_grants,
    build_role_masks,
)
from askloom.operators.joins import lookup, tiled_join
from askloom.sources.workspace import stage

TABLE_PERMISSIONS = ("tables.get", READ_DATA)

_DEPLOYMENT_KEYS = ["service", "runtime_principal", "mode"]


def audit_services(
    requests: DataFrame, grants: DataFrame, role_permissions: DataFrame
) -> DataFrame:
    """Report ``deployers``, ``invokers`` and ``findings`` per service, runtime account and mode.

    - ``open_to_all``: all principals can invoke the service.
    - ``no_deployer``: no principal can act as the runtime account.
    - ``cannot_impersonate``: the runtime account cannot create tokens for one of its targets.
    - ``runtime_has_data_roles``: the account has direct data access, which only ``adc`` needs.
    - ``caller_holds_account``: a calling user who is not a deployer has a role on the runtime
      account or a target account.
    """
    hosted_requests = (
        with_identity(requests)
        .dropna(subset=_DEPLOYMENT_KEYS)
        .selectExpr(
            *_DEPLOYMENT_KEYS,
            "caller",
            "IF(mode = 'impersonate', nullif(target_principal, ''), NULL) target",
        )
    )
    usage = stage(hosted_requests.distinct(), "service_uses")
    deployments = usage.select(*_DEPLOYMENT_KEYS).distinct()
    targets = usage.select(*_DEPLOYMENT_KEYS, "target").dropna().distinct()

    def find_grantees(permission: str, column: str) -> DataFrame:
        matching_grants = filter_grants_by_permission(
            grants, role_permissions, permission
        )
        return find_principals_with_grants(
            usage.selectExpr(f"{column} AS target"), matching_grants
        ).toDF(column, "caller")

    deployers = stage(find_grantees("actAs", "runtime_principal"), "deployers")
    invokers = (
        find_grantees("invoker", "service")
        .groupBy("service")
        .agg(
            count("*").alias("invokers"),
            bool_or(col("caller") == ALL_PRINCIPALS).alias("is_open"),
        )
    )
    violations = {
        "cannot_impersonate": _find_inaccessible_targets(
            targets, grants, role_permissions
        ),
        "runtime_has_data_roles": _filter_deployments_with_data_roles(
            deployments, grants, role_permissions
        ),
        "caller_holds_account": _find_accounts_held_by_callers(
            usage, deployers, grants
        ),
    }
    tagged_violations = (
        df.select(*_DEPLOYMENT_KEYS, lit(rule).alias("rule"))
        for rule, df in violations.items()
    )
    grouped_violations = reduce(DataFrame.union, tagged_violations).groupBy(
        *_DEPLOYMENT_KEYS
    )
    report = deployments.join(
        grouped_violations.agg(collect_set("rule").alias("rules")),
        _DEPLOYMENT_KEYS,
        "left",
    )
    deployer_counts = count_by(deployers, ["runtime_principal"], "deployers")
    report = lookup(
        lookup(report, deployer_counts, ["runtime_principal"]), invokers, ["service"]
    )
    findings = concat_ws(
        ",",
        when(col("is_open"), "open_to_all"),
        when(col("deployers") == 0, "no_deployer"),
        *(when(array_contains("rules", rule), rule) for rule in violations),
    )
    return report.fillna(0).select(
        *_DEPLOYMENT_KEYS, "deployers", "invokers", findings.alias("findings")
    )


def find_agent_access_gaps(
    agents: DataFrame, grants: DataFrame, role_permissions: DataFrame
) -> DataFrame:
    """Return the ``missing`` permissions on an agent's tables for principals with chat access."""
    table_names = transform(
        "published_context.tables", lambda ref: valid_table_name(dotted_name(ref))
    )
    published_agents = agents.select(
        col("name").alias("target"),
        array_distinct(array_compact(table_names)).alias("tables"),
    ).filter("array_size(tables) > 0")
    users = find_principals_with_grants(
        published_agents,
        filter_grants_by_permission(grants, role_permissions, "dataAgents.chat"),
    )
    required_access = lookup(users, published_agents, ["target"], "inner").selectExpr(
        "target AS agent", "principal AS holder", "explode(tables) AS table_name"
    )
    required_access = stage(
        required_access.withColumn("target", table_resource("table_name")),
        "table_needs",
    )
    permission_masks = compute_permission_masks(
        required_access, grants, role_permissions, TABLE_PERMISSIONS
    )
    missing_permissions = F.filter(
        lit(list(TABLE_PERMISSIONS)), lambda _, bit_no: getbit("held", bit_no) == 0
    )
    gaps = (
        lookup(required_access, permission_masks, ["holder", "target"])
        .fillna(0)
        .select(
            "agent",
            col("holder").alias("principal"),
            "table_name",
            array_join(missing_permissions, ",").alias("missing"),
        )
    )
    return gaps.filter("missing != ''")


def _find_inaccessible_targets(
    targets: DataFrame, grants: DataFrame, role_permissions: DataFrame
) -> DataFrame:
    access_checks = targets.withColumn("holder", col("runtime_principal"))
    allowed = compute_permission_masks(
        access_checks, grants, role_permissions, [CREATE_TOKENS]
    )
    return lookup(access_checks, allowed, ["holder", "target"], "left_anti")


def _filter_deployments_with_data_roles(
    deployments: DataFrame, grants: DataFrame, role_permissions: DataFrame
) -> DataFrame:
    data_roles = build_role_masks(role_permissions, ["jobs.create", READ_DATA])
    data_grants = lookup(grants, data_roles, ["role"], "left_semi")
    accounts = data_grants.selectExpr("principal AS runtime_principal")
    non_adc_deployments = deployments.filter("mode != 'adc'")
    return lookup(
        non_adc_deployments, accounts.distinct(), ["runtime_principal"], "left_semi"
    )


def _find_accounts_held_by_callers(
    usage: DataFrame, deployers: DataFrame, grants: DataFrame
) -> DataFrame:
    """Find non-deployer users who call a deployment and have a role on one of its accounts.

    Accounts are joined to their grantees first to avoid a cross product of callers and targets.
    """
    accounts = usage.selectExpr(
        *_DEPLOYMENT_KEYS, "explode(array(runtime_principal, target)) AS target"
    )
    user_grants = grants.filter("startswith(principal, 'user:')")
    users = find_principals_with_grants(accounts, user_grants).toDF("target", "caller")
    grantees = (
        tiled_join(accounts.distinct(), users, ["target"]).drop("target").distinct()
    )
    callers_with_roles = grantees.join(
        usage.drop("target").distinct(), [*_DEPLOYMENT_KEYS, "caller"]
    )
    return lookup(
        callers_with_roles, deployers, ["runtime_principal", "caller"], "left_anti"
    )
