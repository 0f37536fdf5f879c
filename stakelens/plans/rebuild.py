"""Rebuild the staging and dashboard tables from the stored tables."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.loads.enrichment import replace_peer_networks
from stakelens.loads.results import result_table
from stakelens.marts import nodes, proposals, staking
from stakelens.quality.keys import DuplicateKeyError, find_staging_violations
from stakelens.session import run_concurrently
from stakelens.sources.database import Database
from stakelens.sources.feeds import WEEKLY_SIGNUPS
from stakelens.sources.folders import Written
from stakelens.sources.warehouse import Warehouse
from stakelens.staging.blocks import to_proposer_columns, get_latest_client_rows
from stakelens.staging.deposits import normalize_deposit_identifiers
from stakelens.staging.figures import with_signups
from stakelens.staging.peers import current_peers
from stakelens.staging.validators import deduplicate_records

log = logging.getLogger(__name__)

DEPOSITS_TABLE = "normalize_deposits"
VALIDATORS_TABLE = "distinct_validator_info"
LATEST_CLIENTS_TABLE = "latest_client_per_validator"
PROPOSER_CLIENTS_TABLE = "latest_client_per_proposer"
VIOLATIONS_TABLE = "unique_key_violations"

# Dashboard inputs: externally supplied tables, and tables maintained by the load jobs.
EXTERNAL_INPUT_TABLES = ("peers", "asn_ranges", "staking_figures")
LOADED_TABLES = (
    "client_lookups",
    "block_proposals",
    "validator_info",
    "validator_performance",
    "deposits",
    "depositor_labels",
    "depositor_info",
)

# The column of each dashboard table that is summed as a control total during the write.
CONTROL_COLUMNS = {
    "ui_client_info": "total_nodes",
    "ui_consensus_hosting_info": "total_nodes",
    "ui_validator_first_proposals": "total_validators",
    "ui_proposals_by_client": "total_proposals",
    "ui_client_performance": "apr",
    "ui_depositor_staking": "total_eth_deposited",
    "ui_depositor_performance": "apr",
    "ui_staking_overview": "eth_deposited",
    "ui_staking_client_distribution": "tot_validators",
}


def _replace_tables(
    warehouse: Warehouse, tables: dict[str, DataFrame]
) -> dict[str, Written]:
    jobs = {
        name: partial(warehouse.table(name).replace, df) for name, df in tables.items()
    }
    return run_concurrently(warehouse.spark, jobs)


def write_staging(warehouse: Warehouse) -> dict[str, Written]:
    """Overwrite the two staging tables that the dashboard tables depend on."""
    deposits, blocks = warehouse.read("deposits", "block_proposals")
    tables = {
        DEPOSITS_TABLE: normalize_deposit_identifiers(deposits),
        LATEST_CLIENTS_TABLE: get_latest_client_rows(blocks),
    }
    return _replace_tables(warehouse, tables)


def write_checked_staging(
    warehouse: Warehouse, staging: dict[str, Written], strict: bool
) -> dict[str, Written]:
    """Overwrite the other two staging tables and record unique key violations.

    If ``strict``, any violation raises :class:`DuplicateKeyError`.
    """
    validator_info, blocks = warehouse.read("validator_info", "block_proposals")
    latest_clients = staging[LATEST_CLIENTS_TABLE].rows
    tables = {
        VALIDATORS_TABLE: deduplicate_records(validator_info),
        PROPOSER_CLIENTS_TABLE: to_proposer_columns(latest_clients),
    }
    results = _replace_tables(warehouse, tables)

    violations = find_staging_violations(
        results[VALIDATORS_TABLE].rows, blocks, latest_clients
    )
    if count := warehouse.table(VIOLATIONS_TABLE).replace(violations).count:
        message = f"{count} keys repeat; see the table {VIOLATIONS_TABLE}"
        if strict:
            raise DuplicateKeyError(message)
        log.warning(message)
    return results


def _build_dashboard_tables(
    warehouse: Warehouse,
    staging: dict[str, Written],
    peer_networks: DataFrame,
    as_of: datetime,
) -> dict[str, DataFrame]:
    deposits = staging[DEPOSITS_TABLE].rows
    latest_clients = staging[LATEST_CLIENTS_TABLE].rows
    blocks, info, performance = warehouse.read(
        "block_proposals", "validator_info", "validator_performance"
    )
    lookups, labels, amounts = warehouse.read(
        "client_lookups", "depositor_labels", "depositor_info"
    )
    figures = with_signups(
        warehouse.table("staking_figures").read(),
        result_table(warehouse, WEEKLY_SIGNUPS).read(),
    )
    return {
        "ui_client_info": nodes.client_info(peer_networks, lookups, as_of),
        "ui_consensus_hosting_info": nodes.consensus_hosting_info(peer_networks, as_of),
        "ui_validator_first_proposals": proposals.validator_first_proposals(
            blocks, as_of
        ),
        "ui_proposals_by_client": proposals.proposals_by_client(blocks, as_of),
        "ui_client_performance": proposals.client_performance(
            latest_clients, performance, as_of
        ),
        "ui_depositor_staking": staking.depositor_staking(amounts, labels),
        "ui_depositor_performance": staking.depositor_performance(
            deposits, labels, info, performance, as_of
        ),
        "ui_staking_overview": staking.staking_overview(figures, as_of),
        "ui_staking_client_distribution": staking.staking_client_distribution(
            deposits, labels, info, latest_clients, as_of
        ),
    }


def write_dashboard(
    warehouse: Warehouse,
    staging: dict[str, Written],
    peer_networks: DataFrame,
    as_of: datetime,
) -> dict[str, Written]:
    """Overwrite the nine dashboard tables. Each result's metrics include its ``control_total``."""

    def write_table(name: str, df: DataFrame) -> Written:
        exact_sum = F.sum(F.col(CONTROL_COLUMNS[name]).cast("decimal(38,9)"))
        return warehouse.table(name).replace(df, control_total=exact_sum.cast("double"))

    tables = _build_dashboard_tables(warehouse, staging, peer_networks, as_of)
    return run_concurrently(
        warehouse.spark,
        {name: partial(write_table, name, df) for name, df in tables.items()},
    )


def publish_dashboard(database: Database, results: dict[str, Written]) -> None:
    """Overwrite the nine dashboard tables in the serving database."""
    for name in CONTROL_COLUMNS:
        log.info(
            "%s: published %d rows", name, database.publish(results[name].rows, name)
        )


def rebuild(
    warehouse: Warehouse, as_of: datetime, strict: bool = False
) -> dict[str, Written]:
    """Overwrite the staging tables, check key uniqueness, and overwrite the dashboard tables.

    Duplicate keys are recorded and logged. With ``strict`` they fail the job before any dashboard
    table is written. A missing input table always fails it before that point.
    """
    warehouse.require(*EXTERNAL_INPUT_TABLES, *LOADED_TABLES)
    raw_peers, asn_ranges = warehouse.read("peers", "asn_ranges")
    first_stage = {
        "staging": partial(write_staging, warehouse),
        "networks": partial(
            replace_peer_networks, warehouse, current_peers(raw_peers), asn_ranges
        ),
    }
    staging, networks = run_concurrently(warehouse.spark, first_stage).values()
    checks_job = partial(write_checked_staging, warehouse, staging, strict)
    dashboard_job = partial(write_dashboard, warehouse, staging, networks.rows, as_of)
    if strict:
        return staging | checks_job() | dashboard_job()
    second_stage = run_concurrently(
        warehouse.spark, {"checks": checks_job, "dashboard": dashboard_job}
    )
    return staging | second_stage["checks"] | second_stage["dashboard"]
