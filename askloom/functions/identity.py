"""Expressions that resolve the principal a request uses to access data.

In ``end_user`` mode the principal is the caller, who must provide a token. In ``impersonate`` mode
it is the target account. Any other mode resolves to ``adc``, which uses the runtime account.
Additional credentials on the request are always ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, lower

from askloom.functions.columns import with_column_evaluated_once
from askloom.functions.text import strip_whitespace

_MODE_SQL = "IF(stated_mode IN ('end_user', 'impersonate'), stated_mode, 'adc')"

_PRINCIPAL_SQL = """CASE stated_mode
    WHEN 'end_user' THEN IF(has_user_token, caller, NULL)
    WHEN 'impersonate' THEN nullif(target_principal, '')
    ELSE runtime_principal END"""

_PROBLEM_SQL = """CASE
    WHEN stated_mode = 'end_user' AND has_user_token IS NOT TRUE THEN 'no_token'
    WHEN stated_mode = 'impersonate' AND coalesce(target_principal, '') = '' THEN 'no_target' END"""


def with_identity(requests_df: DataFrame) -> DataFrame:
    """Add ``stated_mode`` (normalized, not validated), ``mode``, ``principal`` and ``problem``."""
    normalized_mode = coalesce(lower(strip_whitespace("identity_mode")), lit("adc"))
    return with_column_evaluated_once(
        requests_df, "stated_mode", normalized_mode
    ).selectExpr(
        "*",
        f"{_MODE_SQL} AS mode",
        f"{_PRINCIPAL_SQL} AS principal",
        f"{_PROBLEM_SQL} AS problem",
    )
