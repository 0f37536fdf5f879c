"""Job entry points for the models."""

from pyspark.sql import DataFrame, SparkSession

from stakelens.models.depositor_type import predict_types
from stakelens.models.execution_client import (
    count_imputed_client_pairs,
    predict_clients,
)
from stakelens.models.regions import (
    DEFAULT_NUM_REGIONS,
    get_geolocated_peers,
    with_regions,
)
from stakelens.models.true_clients import (
    get_confusion_rates,
    fit_client_model,
    infer_client_streaks,
)
from stakelens.sources.tables import read_table, read_tables
from stakelens.sources.warehouse import Warehouse
from stakelens.staging.deposits import read_deposits


def predict_execution_client(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict the execution client of every current IP address and log the holdout accuracy."""
    documents, lookups = read_tables(spark, data_dir, "peers", "client_lookups")
    predictions = predict_clients(Warehouse.at(spark, output_dir), documents, lookups)
    return predictions.rows.withColumnsRenamed(
        {"known": "known_client", "predicted": "predicted_client"}
    )


def estimated_client_info(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count nodes by consensus and execution client, using predictions for failed and pending lookups."""
    documents, lookups = read_tables(spark, data_dir, "peers", "client_lookups")
    return count_imputed_client_pairs(
        documents, predict_clients(Warehouse.at(spark, output_dir), documents, lookups)
    )


def predict_depositor_type(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict the type of every depositor and log the holdout accuracy."""
    deposits = read_deposits(spark, data_dir)
    labels = read_table(spark, data_dir, "depositor_labels")
    predictions = predict_types(Warehouse.at(spark, output_dir), deposits, labels)
    return predictions.rows.withColumnsRenamed(
        {"known": "known_type", "predicted": "predicted_type"}
    )


def cluster_peer_locations(
    spark: SparkSession, data_dir: str, *, regions: int = DEFAULT_NUM_REGIONS
) -> DataFrame:
    """Return each current geolocated peer with its geographic region and that region's centroid."""
    return with_regions(
        get_geolocated_peers(read_table(spark, data_dir, "peers")), regions
    )


def denoise_validator_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validator's most probable clients as slot ranges, including inferred client switches."""
    return infer_client_streaks(
        fit_client_model(read_table(spark, data_dir, "block_proposals"))
    )


def client_confusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often the block classifier predicts each client, given the true client."""
    return get_confusion_rates(
        fit_client_model(read_table(spark, data_dir, "block_proposals"))
    )
