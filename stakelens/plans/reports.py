"""Rebuild the block, validator and staking reports and the data quality checks from warehouse tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from inspect import signature

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stakelens.analytics import jobs as analytics
from stakelens.quality import jobs as quality
from stakelens.session import run_concurrently
from stakelens.sources.folders import Written
from stakelens.sources.warehouse import Table, Warehouse

REPORTS = {
    job.__name__: job
    for job in (
        analytics.client_diversity_by_month,
        analytics.rolling_client_share,
        analytics.client_switches,
        analytics.validator_client_history,
        analytics.apr_by_client,
        analytics.underperforming_validators,
        analytics.active_validators_daily,
        analytics.activation_wait,
        analytics.validator_owners,
        analytics.apr_by_entity,
        analytics.entity_client_diversity,
        analytics.entity_proposals_by_month,
        analytics.validator_health_by_entity,
        analytics.staking_concentration,
        analytics.weekly_signups,
        analytics.top_depositors,
        analytics.depositor_clusters,
        analytics.spread_depositor_labels,
        quality.slot_gaps,
        quality.validator_index_gaps,
        quality.unique_key_violations,
        quality.join_coverage,
        quality.reconcile_depositor_totals,
    )
}

# A few concurrent reports saturate the cluster. Any more only add query plans to the session's memory.
MAX_CONCURRENT_REPORTS = 4

# Maps each upstream report to the ``analytics.Shared`` field that passes its table to downstream reports.
_REPORT_DEPENDENCIES = {
    "validator_owners": "owners",
    "validator_client_history": "client_history",
}


def parse_report_names(names: str | None) -> list[str]:
    """Parse comma-separated report names, defaulting to all reports. Unknown names raise ``ValueError``."""
    selected = [name.strip() for name in names.split(",")] if names else list(REPORTS)
    if unknown := [name for name in selected if name not in REPORTS]:
        raise ValueError(f"Unknown reports {unknown}; choose from {', '.join(REPORTS)}")
    return selected


def get_report_table(warehouse: Warehouse, name: str) -> Table:
    """Return a report's table. The prefix avoids collisions with feed tables of the same name."""
    return warehouse.table(f"report_{name}")


def _sum_integer_columns(df: DataFrame) -> Column:
    zero = F.lit(0).cast("decimal(20,0)")
    integer_cols = [
        F.col(column.name)
        for column in df.schema
        if isinstance(column.dataType, IntegralType)
    ]
    return F.coalesce(
        F.sum(sum((F.coalesce(value, zero) for value in integer_cols), zero)), zero
    )


def write_reports(
    warehouse: Warehouse, names: Sequence[str], as_of: datetime
) -> dict[str, Written]:
    """Overwrite the given reports' tables concurrently. A report fails if an input table is missing.

    Each result's metrics include its ``control_total``, the exact sum of all integer columns. Shared
    intermediate results are materialized first, and reports that can reuse them are written afterwards.
    """
    spark = warehouse.spark

    def accepts_param(name: str, param: str) -> bool:
        return param in signature(REPORTS[name]).parameters

    def write_report(name: str, **options: analytics.Shared) -> Written:
        as_of_kwargs = {"as_of": as_of} if accepts_param(name, "as_of") else {}
        df = REPORTS[name](spark, warehouse.root, **as_of_kwargs, **options)
        return get_report_table(warehouse, name).replace(
            df, control_total=_sum_integer_columns(df)
        )

    precompute_jobs = {
        name: partial(step, spark, warehouse.root)
        for name, (step, consumers) in analytics.PRECOMPUTE_STEPS.items()
        if consumers.issubset(names)
    }
    dependents = [name for name in names if accepts_param(name, "shared")]
    independent_jobs = {
        name: partial(write_report, name) for name in names if name not in dependents
    }
    results = run_concurrently(
        spark, precompute_jobs | independent_jobs, MAX_CONCURRENT_REPORTS
    )

    shared_fields = {
        field: results[name].rows
        for name, field in _REPORT_DEPENDENCIES.items()
        if name in results
    }
    for name in precompute_jobs:
        shared_fields |= results[name]
    shared = analytics.Shared(**shared_fields)
    results |= run_concurrently(
        spark,
        {name: partial(write_report, name, shared=shared) for name in dependents},
        MAX_CONCURRENT_REPORTS,
    )
    return {name: results[name] for name in names}
