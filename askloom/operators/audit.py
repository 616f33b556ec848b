"""Audit requests against access grants. These reports do not enforce access control."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    collect_list,
    count,
    count_if,
    expr,
    struct,
)

from askloom.functions.identity import with_identity
from askloom.functions.names import table_resource
from askloom.operators.analytics import count_by
from askloom.operators.grants import (
    CREATE_TOKENS,
    READ_DATA,
    compute_permission_masks,
    build_role_masks,
    with_read_access,
)
from askloom.operators.joins import lookup
from askloom.operators.outcomes import classify_outcomes
from askloom.sources.tables import local_table


class PermissionRequirement(NamedTuple):
    """A permission that a principal (``holder``) must have on a resource (``target``).

    ``holder``, ``target`` and ``applies`` are SQL expressions evaluated against the request.
    """

    check: str
    permission: str
    holder: str
    target: str
    applies: str = "true"


PERMISSION_REQUIREMENTS = (
    PermissionRequirement(
        "invoke", "invoker", "caller", "service", "service IS NOT NULL"
    ),
    PermissionRequirement(
        "invoke",
        CREATE_TOKENS,
        "runtime_principal",
        "target_principal",
        "mode = 'impersonate'",
    ),
    PermissionRequirement(
        "agent", "locations.chat", "principal", "project", "is_inline"
    ),
    PermissionRequirement(
        "agent", "dataAgents.get", "principal", "agent_name", "NOT is_inline"
    ),
    PermissionRequirement(
        "agent", "dataAgents.chat", "principal", "agent_name", "NOT is_inline"
    ),
    PermissionRequirement(
        "agent", "companionUser", "principal", "project", "conv_id IS NOT NULL"
    ),
    PermissionRequirement("data", "jobs.create", "principal", "project"),
    PermissionRequirement("data", "tables.get", "principal", "table_resource"),
    PermissionRequirement("data", READ_DATA, "principal", "table_resource"),
)
_PERMISSIONS = sorted(req.permission for req in PERMISSION_REQUIREMENTS)

# Condition and expected outcome per control. In all four, the caller's access must determine
# the outcome.
CONTROLS = {
    "A": ("caller_reads AND extra_principal IS NULL", "succeeded"),
    "B": ("NOT caller_reads AND extra_principal IS NULL", "denied"),
    "C": ("NOT caller_reads AND extra_reads", "denied"),
    "D": (
        "caller_reads AND extra_principal IS NOT NULL AND NOT extra_reads",
        "succeeded",
    ),
}


def resolve_effective_principal(requests: DataFrame) -> DataFrame:
    """Return the effective principal of each distinct request, or the reason it has none."""
    acts_as_caller = "(principal = caller) IS TRUE AS acts_as_caller"
    columns = ("request_id", "mode", "principal", "problem", acts_as_caller)
    return with_identity(requests).selectExpr(*columns).distinct()


def audit_access(
    requests: DataFrame,
    bindings: DataFrame,
    grants: DataFrame,
    role_permissions: DataFrame,
) -> DataFrame:
    """Return the ``missing`` permissions and the result of each check per distinct request."""
    gaps = _find_missing_permissions(requests, bindings, grants, role_permissions)
    unmet_masks = gaps.groupBy("request_id", "principal").agg(
        bit_or("unmet").alias("unmet")
    )
    check_masks = {
        req.check: _permission_mask(
            r for r in PERMISSION_REQUIREMENTS if r.check == req.check
        )
        for req in PERMISSION_REQUIREMENTS
    }
    name_exprs = (
        f"IF(getbit(unmet, {bit}) = 1, '{name}', NULL)"
        for bit, name in enumerate(_PERMISSIONS)
    )
    return unmet_masks.selectExpr(
        "request_id",
        "principal",
        *(f"unmet & {mask} = 0 AS {check}_ok" for check, mask in check_masks.items()),
        f"concat_ws(',', {', '.join(name_exprs)}) AS missing",
    )


def unblocking_grants(
    requests: DataFrame,
    errors: DataFrame,
    bindings: DataFrame,
    grants: DataFrame,
    role_permissions: DataFrame,
) -> DataFrame:
    """Recommend grants to unblock denied requests, with the number of requests each would help.

    For each principal and resource, picks the least-privileged role that covers all missing
    permissions. Multiple roles are recommended only if no single role covers them.
    """
    outcomes = classify_outcomes(errors.select("request_id").distinct(), errors)
    denied = lookup(
        requests, outcomes.filter("outcome = 'denied'"), ["request_id"], "left_semi"
    )
    gaps = _find_missing_permissions(denied, bindings, grants, role_permissions)
    grantable = gaps.filter("unmet != 0 AND holder != '' AND target != ''")
    grant_keys = ["holder", "target"]
    by_request = grantable.groupBy(*grant_keys, "request_id").agg(
        bit_or("unmet").alias("unmet")
    )
    # collect_list is bounded: at most one entry per combination of a small set of permissions.
    by_grant_key = (
        count_by(by_request, [*grant_keys, "unmet"], "requests")
        .groupBy(*grant_keys)
        .agg(
            bit_or("unmet").alias("lacked"),
            collect_list(struct("unmet", "requests")).alias("tallies"),
        )
    )
    covering_roles = _find_covering_roles(role_permissions)
    recommended = lookup(
        by_grant_key,
        covering_roles,
        ["lacked"],
        "inner",
        most_rows=len(PERMISSION_REQUIREMENTS) << len(PERMISSION_REQUIREMENTS),
    )
    return recommended.selectExpr(
        "holder AS principal",
        "role",
        "target AS resource",
        """aggregate(tallies, 0L, (n, tally) -> n + IF(tally.unmet & held = 0, 0, tally.requests))
            AS denied_requests""",
    )


def find_outcome_mismatches(audited: DataFrame, errors: DataFrame) -> DataFrame:
    """Return audited requests whose outcome is inconsistent with the grants."""
    finding_sql = """CASE
        WHEN outcome = 'denied' AND missing = '' THEN 'denied_despite_grants'
        WHEN outcome = 'succeeded' AND missing != '' THEN 'succeeded_without_grants' END"""
    outcomes = classify_outcomes(audited, errors)
    findings = outcomes.selectExpr(
        "request_id", "principal", f"{finding_sql} AS finding", "missing"
    )
    return findings.filter("finding IS NOT NULL")


def find_shared_identity_exposure(
    requests: DataFrame, grants: DataFrame, role_permissions: DataFrame
) -> DataFrame:
    """Find callers who access a table via a service identity but lack read access themselves."""
    path_keys = ["service", "caller", "principal", "table_name"]
    hosted = (
        with_identity(requests)
        .select("request_id", "ts", *path_keys)
        .dropna()
        .distinct()
    )
    access_paths = hosted.groupBy(*path_keys).agg(
        count("*").alias("requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    flags = {"principal_reads": "principal", "caller_reads": "caller"}
    with_access = with_read_access(access_paths, grants, role_permissions, flags)
    return with_access.filter("principal_reads AND NOT caller_reads").select(
        *access_paths.columns
    )


def label_controls(
    requests: DataFrame,
    errors: DataFrame,
    grants: DataFrame,
    role_permissions: DataFrame,
) -> DataFrame:
    """Label direct inline requests that match a control and flag unexpected outcomes."""
    direct = requests.filter(
        "service IS NULL AND caller IS NOT NULL AND inline_context IS NOT NULL"
    )
    direct = direct.filter(table_resource("table_name").isNotNull())
    columns = ["request_id", "table_name", "caller", "extra_principal"]
    flags = {"caller_reads": "caller", "extra_reads": "extra_principal"}
    with_access = with_read_access(
        direct.select(*columns).distinct(), grants, role_permissions, flags
    )
    cases = " ".join(
        f"WHEN {condition} THEN named_struct('label', '{label}', 'expected', '{expected}')"
        for label, (condition, expected) in CONTROLS.items()
    )
    runs = with_access.selectExpr(*columns, f"CASE {cases} END AS run").filter(
        "run IS NOT NULL"
    )
    return classify_outcomes(runs, errors).selectExpr(
        *columns,
        "run.label AS control",
        "outcome",
        "exit_code",
        "outcome != run.expected AS deviates",
    )


def summarize_controls(controls: DataFrame) -> DataFrame:
    """Count the runs of each control per table. ``proven`` means all ran with no deviations."""
    run_counts = {
        f"{label.lower()}_runs": f"count_if(control = '{label}')" for label in CONTROLS
    }
    summary = controls.groupBy("table_name").agg(
        *(expr(f"{count_sql} AS {name}") for name, count_sql in run_counts.items()),
        count_if("deviates").alias("deviations"),
    )
    return summary.selectExpr(
        "*", f"least({', '.join(run_counts)}) > 0 AND deviations = 0 AS proven"
    )


def _permission_mask(requirements: Iterable[PermissionRequirement]) -> int:
    return sum(1 << _PERMISSIONS.index(req.permission) for req in requirements)


def _find_covering_roles(role_permissions: DataFrame) -> DataFrame:
    """Pick roles for each bitmask of missing permissions (``lacked``) by greedy set cover.

    ``held`` is the bitmask of permissions that the role provides.
    """
    roles_by_mask = build_role_masks(role_permissions, _PERMISSIONS).groupBy("held")
    min_roles = roles_by_mask.agg(F.min(struct("breadth", "role"))).collect()
    covering_roles = []
    for missing_mask in range(1 << len(_PERMISSIONS)):
        uncovered = missing_mask
        while candidates := [
            (-(m & uncovered).bit_count(), *r, m) for m, r in min_roles if m & uncovered
        ]:
            *_, role, role_mask = min(candidates)
            covering_roles.append(
                {"lacked": missing_mask, "role": role, "held": role_mask}
            )
            uncovered &= ~role_mask
    schema = "lacked bigint, role string, held bigint"
    return local_table(role_permissions.sparkSession, covering_roles, schema)


def _find_missing_permissions(
    requests: DataFrame,
    bindings: DataFrame,
    grants: DataFrame,
    role_permissions: DataFrame,
) -> DataFrame:
    """Return the ``unmet`` permission bitmask for each request, ``holder`` and ``target``."""
    required = _get_required_permissions(requests, bindings)
    granted = compute_permission_masks(required, grants, role_permissions, _PERMISSIONS)
    joined = lookup(required, granted, ["holder", "target"])
    return joined.selectExpr("*", "needed & ~coalesce(held, 0) AS unmet")


def _get_required_permissions(requests: DataFrame, bindings: DataFrame) -> DataFrame:
    """Return the ``needed`` permission bitmask for each request, ``holder`` and ``target``."""
    identities = with_identity(requests).selectExpr(
        *("request_id", "service", "caller", "mode", "principal", "runtime_principal"),
        *("target_principal", "agent", "conv_id", "billing_project", "table_name"),
        "inline_context IS NOT NULL AS is_inline",
    )
    bound_agents = bindings.selectExpr("conv_id", "get(agents, 0) AS bound_agent")
    enriched = lookup(identities.distinct(), bound_agents, ["conv_id"]).withColumns(
        {
            "agent_name": coalesce("agent", "bound_agent"),
            "project": expr("'projects/' || billing_project"),
            "table_resource": table_resource("table_name"),
        }
    )
    mask_exprs: dict[tuple[str, str], list[str]] = {}
    for req in PERMISSION_REQUIREMENTS:
        mask_expr = f"IF({req.applies}, {_permission_mask([req])}, 0)"
        mask_exprs.setdefault((req.holder, req.target), []).append(mask_expr)
    structs_sql = ", ".join(
        f"named_struct('holder', {holder}, 'target', {target}, 'needed', {' | '.join(masks)})"
        for (holder, target), masks in mask_exprs.items()
    )
    required = enriched.selectExpr(
        "request_id", "principal", f"inline(array({structs_sql}))"
    )
    return required.filter("needed != 0")
