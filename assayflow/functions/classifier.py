"""Filtered-positive rules: which positives are fit to pick, per rule version."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayflow.functions import rules


def is_positive(result: Column) -> Column:
    """Result text starts with 'positive' in any case; no trimming, null is not positive."""
    return F.coalesce(F.lower(result).startswith("positive"), F.lit(False))


def is_control(root_sample_id: Column, prefixes: list[str]) -> Column:
    """Root id starts with one of the control prefixes (case-sensitive); a null id matches none."""
    if not prefixes:
        return F.lit(False)
    cond = None
    for prefix in prefixes:
        c = root_sample_id.startswith(prefix)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def passes_cq(cq1: Column, cq2: Column, cq3: Column) -> Column:
    """Channels 1 to 3 all null, or at least one at most the limit (exact decimal comparison)."""
    limit = F.lit(rules.CQ_LIMIT).cast("decimal(38,34)")
    all_null = cq1.isNull() & cq2.isNull() & cq3.isNull()
    any_low = F.coalesce(cq1 <= limit, F.lit(False)) | F.coalesce(cq2 <= limit, F.lit(False)) | F.coalesce(cq3 <= limit, F.lit(False))
    return all_null | any_low


def filtered_positive(version: str, result: Column, root_sample_id: Column, cq1: Column, cq2: Column, cq3: Column) -> Column:
    """The filtered-positive flag under one rule version."""
    if version not in rules.RULE_VERSIONS:
        raise ValueError(f"unknown rule version {version!r}")
    spec = rules.RULE_VERSIONS[version]
    cond = is_positive(result) & ~is_control(root_sample_id, spec["prefixes"])
    if spec["cq_test"]:
        cond = cond & passes_cq(cq1, cq2, cq3)
    return cond


def filtered_positive_by_version(version: Column, result: Column, root_sample_id: Column, cq1: Column, cq2: Column, cq3: Column) -> Column:
    """The flag when the version is itself a column, choosing the rule per row."""
    expr = None
    for name in rules.RULE_VERSIONS:
        branch = filtered_positive(name, result, root_sample_id, cq1, cq2, cq3)
        expr = F.when(version == name, branch) if expr is None else expr.when(version == name, branch)
    return expr


def sample_filtered_positive(version: str, prefix: str = "") -> Column:
    """Flag from the standard sample columns (result, root_sample_id, ch1_cq..ch3_cq)."""
    return filtered_positive(
        version,
        F.col(prefix + "result"),
        F.col(prefix + "root_sample_id"),
        F.col(prefix + "ch1_cq"),
        F.col(prefix + "ch2_cq"),
        F.col(prefix + "ch3_cq"),
    )
