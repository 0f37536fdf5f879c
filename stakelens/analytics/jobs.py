"""Entry points for the analytics reports."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stakelens.analytics import (
    clients,
    entities,
    growth,
    luck,
    nodes,
    ownership,
    returns,
    sketches,
)
from stakelens.functions.utc import DEFAULT_AS_OF
from stakelens.sources.folders import snapshot
from stakelens.sources.tables import read_table, read_tables
from stakelens.sources.warehouse import Warehouse
from stakelens.staging.blocks import current_clients
from stakelens.staging.deposits import read_deposits
from stakelens.staging.peers import current_peers, with_network_operator
from stakelens.staging.validators import get_validators_with_owners


@dataclass(frozen=True)
class Shared:
    """Materialised intermediate results shared by the reports in a run. Missing ones are computed on demand."""

    daily_blocks: DataFrame | None = None
    client_history: DataFrame | None = None
    current_clients: DataFrame | None = None
    client_rewards: DataFrame | None = None
    client_quartiles: DataFrame | None = None
    owners: DataFrame | None = None
    graph: ownership.CredentialGraph | None = None


EMPTY_SHARED_RESULTS = Shared()


def _read_deposits_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_deposits(spark, data_dir), read_table(
        spark, data_dir, "depositor_labels"
    )


def _load_client_rewards(
    spark: SparkSession, data_dir: str, latest_clients: DataFrame | None = None
) -> DataFrame:
    return returns.client_rewards(
        *read_tables(spark, data_dir, "block_proposals", "validator_performance"),
        latest_clients
    )


def _precompute_daily_blocks(spark: SparkSession, data_dir: str) -> dict:
    return {
        "daily_blocks": clients.daily_blocks(
            read_table(spark, data_dir, "block_proposals")
        )
    }


def _precompute_rewards(spark: SparkSession, data_dir: str) -> dict:
    latest_clients = snapshot(
        current_clients(read_table(spark, data_dir, "block_proposals"))
    ).rows
    rewards = snapshot(_load_client_rewards(spark, data_dir, latest_clients)).rows
    quartiles = snapshot(returns.compute_reward_quartiles(rewards, "client")).rows
    return {
        "current_clients": latest_clients,
        "client_rewards": rewards,
        "client_quartiles": quartiles,
    }


def _precompute_credential_graph(spark: SparkSession, data_dir: str) -> dict:
    return {"graph": ownership.build_credential_graph(read_deposits(spark, data_dir))}


# Steps that populate ``Shared`` fields, each with the reports that justify precomputing it when run together.
PRECOMPUTE_STEPS = {
    "days": (
        _precompute_daily_blocks,
        {"client_diversity_by_month", "rolling_client_share"},
    ),
    "rewards": (_precompute_rewards, {"apr_by_client", "underperforming_validators"}),
    "graph": (
        _precompute_credential_graph,
        {"depositor_clusters", "spread_depositor_labels"},
    ),
}


def client_diversity_by_month(
    spark: SparkSession, data_dir: str, shared: Shared = EMPTY_SHARED_RESULTS
) -> DataFrame:
    """Compute the monthly concentration of block production across clients and flag supermajorities."""
    return clients.compute_monthly_diversity(
        read_table(spark, data_dir, "block_proposals"), shared.daily_blocks
    )


def rolling_client_share(
    spark: SparkSession, data_dir: str, shared: Shared = EMPTY_SHARED_RESULTS
) -> DataFrame:
    """Compute each client's trailing 30-day block share for every day."""
    return clients.compute_rolling_share(
        read_table(spark, data_dir, "block_proposals"), shared.daily_blocks
    )


def forecast_client_share(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a linear trend to each client's daily block share and project it 30 days ahead."""
    return clients.share_trend(read_table(spark, data_dir, "block_proposals"), as_of)


def client_switches(
    spark: SparkSession, data_dir: str, shared: Shared = EMPTY_SHARED_RESULTS
) -> DataFrame:
    """Count validator switches between inferred clients per month."""
    return clients.count_monthly_switches(
        read_table(spark, data_dir, "block_proposals"), shared.client_history
    )


def validator_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each validator's history of inferred clients as slot ranges."""
    return clients.build_client_history(read_table(spark, data_dir, "block_proposals"))


def apr_by_client(
    spark: SparkSession, data_dir: str, shared: Shared = EMPTY_SHARED_RESULTS
) -> DataFrame:
    """Compute the distribution of validator returns per consensus client."""
    rewards = shared.client_rewards or _load_client_rewards(spark, data_dir)
    return returns.compute_return_distribution(
        rewards, "client", shared.client_quartiles
    )


def underperforming_validators(
    spark: SparkSession, data_dir: str, shared: Shared = EMPTY_SHARED_RESULTS
) -> DataFrame:
    """Find validators that earn far less than others on the same client."""
    rewards = shared.client_rewards or _load_client_rewards(spark, data_dir)
    return returns.find_underperformers(rewards, shared.client_quartiles)


def validator_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each validator to a single funding depositor and staking entity."""
    return get_validators_with_owners(
        read_table(spark, data_dir, "validator_info"),
        *_read_deposits_and_labels(spark, data_dir)
    )


def apr_by_entity(
    spark: SparkSession, data_dir: str, shared: Shared = EMPTY_SHARED_RESULTS
) -> DataFrame:
    """Compute the distribution of validator returns per staking entity."""
    performance = read_table(spark, data_dir, "validator_performance")
    return returns.compute_entity_returns(
        shared.owners or validator_owners(spark, data_dir), performance
    )


def entity_client_diversity(
    spark: SparkSession, data_dir: str, shared: Shared = EMPTY_SHARED_RESULTS
) -> DataFrame:
    """Compute consensus client concentration for each staking entity."""
    owners = shared.owners or validator_owners(spark, data_dir)
    return entities.compute_client_concentration(
        owners, read_table(spark, data_dir, "block_proposals"), shared.current_clients
    )


def entity_proposals_by_month(
    spark: SparkSession, data_dir: str, shared: Shared = EMPTY_SHARED_RESULTS
) -> DataFrame:
    """Compute each staking entity's monthly share of block production."""
    owners = shared.owners or validator_owners(spark, data_dir)
    return entities.aggregate_monthly_proposals(
        owners, read_table(spark, data_dir, "block_proposals")
    )


def entity_proposal_luck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staking entity's proposed blocks with the number expected from its active validators."""
    validator_info, proposals = read_tables(
        spark, data_dir, "validator_info", "block_proposals"
    )
    return luck.compute_proposal_luck(
        luck.get_active_epoch_ranges(
            validator_info, *_read_deposits_and_labels(spark, data_dir)
        ),
        proposals,
    )


def validator_health_by_entity(
    spark: SparkSession, data_dir: str, shared: Shared = EMPTY_SHARED_RESULTS
) -> DataFrame:
    """Aggregate validator counts, slashings and balances per staking entity and status."""
    return entities.summarise_validator_health(
        read_table(spark, data_dir, "validator_info"),
        *_read_deposits_and_labels(spark, data_dir),
        shared.owners
    )


def staking_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stakers by validator key count and flag the smallest set that holds over a third."""
    return entities.rank_stakers(*_read_deposits_and_labels(spark, data_dir))


def top_depositors(
    spark: SparkSession, data_dir: str, *, top: int = entities.TOP_DEPOSITORS
) -> DataFrame:
    """Return the depositors that funded the most validator keys in each month, with their labels."""
    return entities.get_monthly_top_depositors(
        *_read_deposits_and_labels(spark, data_dir), top
    )


def active_validators_daily(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the daily size of the validator set from activation and exit epochs."""
    return growth.compute_daily_validator_counts(
        read_table(spark, data_dir, "validator_info"), as_of
    )


def activation_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise validator wait times from first deposit to activation, per month."""
    return growth.compute_activation_wait_times(
        read_deposits(spark, data_dir), read_table(spark, data_dir, "validator_info")
    )


def weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new validators and depositors per week directly from deposits, with running totals."""
    return growth.count_weekly_signups(read_deposits(spark, data_dir))


def depositor_clusters(
    spark: SparkSession, data_dir: str, shared: Shared = EMPTY_SHARED_RESULTS
) -> DataFrame:
    """Cluster depositor addresses by shared credentials to identify likely common owners."""
    return ownership.find_owner_clusters(read_deposits(spark, data_dir), shared.graph)


def spread_depositor_labels(
    spark: SparkSession, data_dir: str, shared: Shared = EMPTY_SHARED_RESULTS
) -> DataFrame:
    """Propagate entity labels to unlabelled depositors through shared credentials."""
    return ownership.propagate_depositor_labels(
        *_read_deposits_and_labels(spark, data_dir), shared.graph
    )


def owner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stakers after merging linked addresses, to reveal owners that split their stake."""
    deposits, labels = _read_deposits_and_labels(spark, data_dir)
    return entities.rank_stakers(
        deposits, ownership.resolve_owner_labels(deposits, labels)
    )


def hosting_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concentration of each consensus client's nodes across hosting providers."""
    peer_records, asn_ranges = read_tables(spark, data_dir, "peers", "asn_ranges")
    return nodes.compute_provider_concentration(
        with_network_operator(current_peers(peer_records), asn_ranges)
    )


def node_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes, IP addresses and synced nodes globally, per country and per city."""
    return nodes.aggregate_by_location(read_table(spark, data_dir, "peers"))


def crowded_subnets(
    spark: SparkSession, data_dir: str, *, min_nodes: int = nodes.DENSE_SUBNET_MIN_NODES
) -> DataFrame:
    """Find subnets that host enough nodes to distort the client counts."""
    return nodes.find_dense_subnets(
        current_peers(read_table(spark, data_dir, "peers")), min_nodes
    )


def client_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes running each client's latest release, per export."""
    return nodes.compute_release_adoption(read_table(spark, data_dir, "peers"))


def peer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and departed nodes between consecutive exports."""
    return nodes.compute_churn(read_table(spark, data_dir, "peers"))


def peer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each node's IP address, client and version."""
    return nodes.build_state_history(read_table(spark, data_dir, "peers"))


def approx_active_proposers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write daily proposer sketches per client, then estimate monthly and all-time distinct counts from them."""
    daily_sketches = sketches.build_daily_proposer_sketches(
        read_table(spark, data_dir, "block_proposals")
    )
    return sketches.estimate_active_proposers(
        Warehouse.at(spark, output_dir)
        .table("proposer_sketches")
        .replace(daily_sketches)
        .rows
    )


def approx_reward_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of validator rewards over 1, 7 and 31 days."""
    return sketches.estimate_reward_percentiles(
        read_table(spark, data_dir, "validator_performance")
    )


def approx_heavy_depositors(
    spark: SparkSession, data_dir: str, *, share: float = sketches.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find depositors with a large share of all deposits (heavy hitters), with estimated counts."""
    return sketches.find_frequent_depositors(read_deposits(spark, data_dir), share)
