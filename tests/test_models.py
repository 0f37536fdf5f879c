"""Test models for held-out accuracy, agreement with brute force, and independence of partitioning."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakelens.expected_sql import load_expected_sql
from stakelens.models import jobs
from stakelens.models.classifier import MAX_LABELS, classify
from stakelens.models.regions import EARTH_RADIUS_KM, get_geolocated_peers, with_regions
from stakelens.models.switching import Sequences, SwitchingModel
from stakelens.models.true_clients import (
    MAX_CLIENTS,
    get_confusion_rates,
    fit_client_model,
    infer_client_streaks,
)
from stakelens.sources.tables import read_table
from tests.dirty_tables import DirtyTableGenerator
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_data_dir,
    day,
    create_df,
    collect_rows,
    run_sql,
    get_sample_dir,
)


@pytest.mark.parametrize(
    "job, tests, error_ratio",
    [
        (jobs.predict_execution_client, 300, 0.8),
        (jobs.predict_depositor_type, 150, 0.75),
    ],
)
def test_model_beats_majority_class_baseline_on_held_out_rows(
    spark, job, tests, error_ratio
):
    rows = collect_rows(job(spark, get_sample_dir("sf0.1")))
    train_label_counts = Counter(
        label for _, split, label, _ in rows if split == "train"
    )
    held_out = [
        (label, predicted) for _, split, label, predicted in rows if split == "test"
    ]
    baseline_errors = sum(
        label != train_label_counts.most_common(1)[0][0] for label, _ in held_out
    )
    assert len(held_out) >= tests
    assert (
        sum(label != predicted for label, predicted in held_out)
        <= error_ratio * baseline_errors
    )
    assert {predicted for *_, predicted in rows} <= set(train_label_counts)


def test_every_ip_and_depositor_gets_a_split_and_prediction(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, **DirtyTableGenerator(seed=4).tables())
    queries = {
        jobs.predict_execution_client: """
            SELECT ip, ip[-1] IN ('0', '5'), min(nullif(client_name, ''))
            FROM (FROM peers QUALIFY exported_at = max(exported_at) OVER (PARTITION BY node_id))
            LEFT JOIN client_lookups USING (ip) WHERE is_connectable AND ip IS NOT NULL GROUP BY ip""",
        jobs.predict_depositor_type: """
            SELECT depositor, depositor[-1] IN ('0', '1', '2', '3'), min(depositor_type)
            FROM (SELECT '0x' || depositor[3:] AS depositor FROM deposits WHERE depositor IS NOT NULL)
            LEFT JOIN depositor_labels USING (depositor) GROUP BY depositor""",
    }
    for job, query in queries.items():
        expected = [
            (
                key,
                "unlabelled" if label is None else "test" if is_held_out else "train",
                label,
            )
            for key, is_held_out, label in collect_rows(run_sql(query, data_dir))
        ]
        actual = collect_rows(job(spark, data_dir))
        assert Counter(row[:3] for row in actual) == Counter(expected)
        assert {row[3] for row in actual} <= (
            {label for _, split, label in expected if split == "train"} or {None}
        )


def test_predictions_only_fill_missing_lookups(spark):
    data_dir = get_sample_dir("sf0.01")
    clients_by_ip = {
        ip: labels
        for ip, _, *labels in collect_rows(
            jobs.predict_execution_client(spark, data_dir)
        )
    }
    expected = defaultdict(lambda: np.zeros(3, dtype=int))
    peers = run_sql(
        f"SELECT ip, user_agent.name FROM ({load_expected_sql('current_peers')})",
        data_dir,
    )
    for ip, consensus_client in collect_rows(peers):
        label, predicted = clients_by_ip.get(ip, (None, None))
        expected[consensus_client, label or predicted] += [
            1,
            bool(label),
            bool(predicted and not label),
        ]
    assert_rows_equal(
        jobs.estimated_client_info(spark, data_dir),
        [(*pair, *counts) for pair, counts in expected.items()],
    )


@pytest.mark.parametrize(
    "training, predicted",
    [
        ([("a", "x"), ("b", "y")], ["a", "b"]),
        ([("", "x")], ["", ""]),
        ([], [None, None]),
    ],
)
def test_held_out_labels_are_scored_but_excluded_from_training(
    spark, warehouse, training, predicted
):
    rows = [(-1 - n, *example) for n, example in enumerate(training)] + [
        (0, "a", "x"),
        (1, "unseen", "y"),
    ]
    examples_df = create_df(spark, "id int, known string, feature string", rows)
    predictions = classify(
        examples_df, "id", F.col("id") >= 0, warehouse.table("predictions")
    )
    assert_rows_equal(
        predictions.rows.filter("id >= 0")["id", "predicted"],
        list(enumerate(predicted)),
    )
    assert predictions.accuracy == (0.5 if "a" in predicted else 0)


def to_unit_vectors(degrees: np.ndarray) -> np.ndarray:
    latitude, longitude = np.radians(degrees).T
    return np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ],
        1,
    )


def great_circle_distance_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.minimum(np.linalg.norm(a - b, axis=-1) / 2, 1))
    )


def assert_valid_regions(clustered_df, expected_regions: int) -> None:
    rows = np.array(
        collect_rows(
            clustered_df[
                "latitude", "longitude", "region", "centre_latitude", "centre_longitude"
            ]
        )
    )
    points = to_unit_vectors(rows[:, :2])
    regions = rows[:, 2].astype(int)
    centroid_rows = np.unique(rows[:, 2:], axis=0)
    assert list(centroid_rows[:, 0]) == list(range(expected_regions))
    centroids = to_unit_vectors(centroid_rows[:, 1:])
    distances = great_circle_distance_km(points[:, None], centroids[None])
    assert (
        distances[np.arange(len(points)), regions] <= distances.min(axis=1) + 1
    ).all()
    for region, centroid in enumerate(centroids):
        vector_sum = points[regions == region].sum(axis=0)
        assert (
            great_circle_distance_km(vector_sum / np.linalg.norm(vector_sum), centroid)
            <= 50
        )


def test_sample_clustering_converges_and_is_reproducible(spark):
    peers_df = get_geolocated_peers(read_table(spark, get_sample_dir("sf0.1"), "peers"))
    clustered_df = jobs.cluster_peer_locations(spark, get_sample_dir("sf0.1"))
    assert_valid_regions(clustered_df, 8)
    assert_tables_equal(clustered_df, with_regions(peers_df.repartition(5)))


@pytest.mark.parametrize(
    "places, regions",
    [
        ([(10.0, 20.0)] * 3, 1),
        ([(0.0, 90.0), (0.0, -90.0), (90.0, 0.0)], 3),
        (
            [(50.0001 + step / 10_000, 8.5) for step in range(9)]
            + [(50.0001, 8.5)] * 500,
            8,
        ),
        (
            [
                (float(latitude), longitude)
                for latitude in range(-80, 81, 10)
                for longitude in (179.9, -179.9)
            ],
            8,
        ),
    ],
)
def test_clustering_handles_coordinate_edge_cases(spark, places, regions):
    assert_valid_regions(
        with_regions(create_df(spark, "latitude double, longitude double", places)),
        regions,
    )


def test_peers_with_invalid_coordinates_are_excluded(spark):
    coordinates = [
        (0.0, 0.0),
        (91.0, 1.0),
        (1.0, -181.0),
        (None, 1.0),
        (math.nan, 1.0),
        (0.0, 180.0),
    ]
    common_fields = {"exported_at": day(1), "is_connectable": True}
    peer_records = [
        {
            **common_fields,
            "node_id": str(index),
            "geo_location": {"latitude": latitude, "longitude": longitude},
        }
        for index, (latitude, longitude) in enumerate(coordinates)
    ]
    assert_rows_equal(
        get_geolocated_peers(create_df(spark, "peers", peer_records)),
        [("5", 0.0, 180.0)],
    )
    assert with_regions(
        get_geolocated_peers(create_df(spark, "peers", peer_records[:-1]))
    ).isEmpty()


def test_smoothing_matches_sum_over_all_paths():
    confusion = np.array([[0.8, 0.15, 0.05], [0.1, 0.7, 0.2], [0.05, 0.05, 0.9]])
    model = SwitchingModel(
        np.array([0.6, 0.3, 0.1]), np.array([0.2, 0.3, 0.5]), 0.01, confusion
    )
    slots = [0, 5, 90, 91, 300]
    guesses = [0, 1, -1, 1, 2]
    expected = np.zeros((5, 3))
    for path in product(range(3), repeat=5):
        weight = model.shares[path[0]] * math.prod(
            confusion[s, g] for s, g in zip(path, guesses) if g >= 0
        )
        for previous_state, next_state, gap in zip(path, path[1:], np.diff(slots)):
            stay_probability = math.exp(-model.rate * gap)
            weight *= (
                stay_probability * (previous_state == next_state)
                + (1 - stay_probability) * model.picks[next_state]
            )
        expected[range(5), path] += weight
    sequences = Sequences(
        np.array([1, 5]), np.array([7, *slots]), np.array([2, *guesses])
    )
    posterior, _ = model.smooth(sequences, model.shares, np.ones(3))
    assert posterior[1:] == pytest.approx(
        expected / expected.sum(axis=1, keepdims=True)
    )


CLIENT_NAMES = ["Alder", "Birch", "Cedar"]
CONFUSION_MATRIX = [[0.9, 0.08, 0.02], [0.02, 0.8, 0.18], [0.03, 0.02, 0.95]]


@pytest.fixture(scope="module")
def simulated():
    """Return simulated ``(validator, slot, guess, true client)`` blocks, a fifth of them from validator 0."""
    rng, blocks = random.Random(17), []
    for validator in range(800):
        first_client, second_client = rng.sample(range(3), 2)
        switch_slot = rng.randrange(5_000_000) if validator % 4 == 0 else math.inf
        for slot in rng.sample(range(5_000_000), 3000 if validator == 0 else 15):
            client = first_client if slot < switch_slot else second_client
            blocks.append(
                (
                    validator,
                    slot,
                    rng.choices(CLIENT_NAMES, CONFUSION_MATRIX[client])[0],
                    CLIENT_NAMES[client],
                )
            )
    return blocks


def test_denoising_recovers_clients_switches_and_confusion_matrix(spark, simulated):
    fitted_model = fit_client_model(
        create_df(spark, "block_proposals", [block[:3] for block in simulated])
    )
    rates = [
        rate
        for _, _, rate, _ in sorted(collect_rows(get_confusion_rates(fitted_model)))
    ]
    assert rates == pytest.approx(np.ravel(CONFUSION_MATRIX), abs=0.025)

    streaks_by_validator = {}
    for streak in infer_client_streaks(fitted_model).collect():
        streaks_by_validator.setdefault(streak.validator_index, []).append(streak)
    error_count = sum(
        next(
            streak.client
            for streak in streaks_by_validator[validator]
            if streak.first_slot <= slot <= streak.last_slot
        )
        != client
        for validator, slot, _, client in simulated
    )
    assert error_count < 0.12 * sum(guess != client for *_, guess, client in simulated)

    true_switches = len(
        {(validator, client) for validator, *_, client in simulated}
    ) - len(streaks_by_validator)
    inferred_switches = sum(
        streak.switched_from is not None
        for streaks in streaks_by_validator.values()
        for streak in streaks
    )
    assert inferred_switches == pytest.approx(true_switches, rel=0.15)
    assert len(streaks_by_validator[0]) == 2
    assert all(
        sum(streak.is_current for streak in streaks) == 1
        for streaks in streaks_by_validator.values()
    )


def test_chunking_high_volume_validators_preserves_results(spark, simulated):
    blocks_df = create_df(
        spark, "block_proposals", [block[:3] for block in simulated[:4500]]
    )
    default_fit = fit_client_model(blocks_df)
    chunked_fit = fit_client_model(blocks_df, busy_blocks=10, piece_slots=300_000)
    assert chunked_fit.pieces.count() > 5 * default_fit.pieces.count()
    assert chunked_fit.model.distance(default_fit.model) < 1e-6
    assert_tables_equal(
        infer_client_streaks(chunked_fit), infer_client_streaks(default_fit)
    )


def test_denoising_retains_validators_regardless_of_guesses(spark):
    guesses = ["Alder", "alder ", "Uncertain", None, "", "Alder"]
    blocks = [(1, slot, guess) for slot, guess in enumerate(guesses)] * 2
    blocks += [(2, 9, None), (2, 10**9, "Uncertain"), (None, 1, "x"), (3, None, "x")]
    streaks_df = infer_client_streaks(
        fit_client_model(create_df(spark, "block_proposals", blocks))
    )
    expected = [(1, "Alder", 6, 0), (2, None, 2, 0)]
    assert_rows_equal(
        streaks_df["validator_index", "client", "blocks", "overruled_guesses"], expected
    )
    empty_fit = fit_client_model(create_df(spark, "block_proposals", []))
    assert (
        infer_client_streaks(empty_fit).isEmpty()
        and get_confusion_rates(empty_fit).isEmpty()
    )


def test_denoising_preserves_rare_client_names_and_switches(spark):
    blocks = [
        (client, slot, f"client{client}")
        for client in range(20)
        for slot in range(200 - 8 * client)
    ]
    blocks += [(99, slot * 1000, f"client{18 + slot // 30}") for slot in range(60)]
    streaks_df = infer_client_streaks(
        fit_client_model(create_df(spark, "block_proposals", blocks))
    )
    expected = [(client, f"client{client}", None) for client in range(20)]
    expected += [(99, "client18", None), (99, "client19", "client18")]
    assert_rows_equal(
        streaks_df["validator_index", "client", "switched_from"], expected
    )


def test_high_volume_validator_counts_once_in_client_shares(spark):
    blocks = [(0, slot * 100, "A") for slot in range(9000)]
    blocks += [
        (validator, slot, "B") for validator in range(1, 1000) for slot in range(3)
    ]
    rates_df = get_confusion_rates(
        fit_client_model(create_df(spark, "block_proposals", blocks))
    )
    assert dict(
        collect_rows(rates_df["true_client", "true_client_share"])
    ) == pytest.approx({"A": 0.001, "B": 0.999}, abs=6e-4)


def test_high_cardinality_labels_raise_instead_of_being_truncated(spark, warehouse):
    with pytest.raises(ValueError, match="clients"):
        fit_client_model(
            create_df(
                spark,
                "block_proposals",
                [(1, slot, str(slot)) for slot in range(MAX_CLIENTS + 1)],
            )
        )
    examples_df = spark.range(MAX_LABELS + 1).selectExpr(
        "id", "string(id) as known", "'x' as feature"
    )
    with pytest.raises(ValueError, match="labels"):
        classify(examples_df, "id", F.lit(False), warehouse.table("predictions"))
