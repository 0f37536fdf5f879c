"""Infer each validator's true clients and client switches from noisy classifier predictions.

The HMM in ``switching`` is fitted by expectation maximisation. In each iteration, tasks process the
full sequences of all validators and emit only aggregates per client pair. The fitted model then
decodes the client of every block. A hot validator's blocks are split into chunks, linked by one
small transfer matrix each, so all results match those for the unsplit sequence.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakelens.models.switching import (
    Sequences,
    SwitchingModel,
    fit_model,
    normalize_weights,
)
from stakelens.operators.joins import lookup_join
from stakelens.operators.sequences import bucket_start, merge_adjacent_streaks
from stakelens.sources.folders import snapshot
from stakelens.sources.schemas import DOUBLE, STRING, build_schema
from stakelens.sources.tables import create_report_df

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Predictions treated as missing, after trimming and lowercasing.
NO_GUESS = ("", "uncertain")
# The model has one rate per client pair. More distinct names than this raise an error, because
# they indicate that the column holds something other than client names.
MAX_CLIENTS = 1_000

# A validator with more blocks than this has its sequence split into chunks of SLOTS_PER_CHUNK slots.
HOT_VALIDATOR_BLOCKS = 1 << 12
SLOTS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class FittedClientModel:
    """A fitted ``model`` with its client ``names`` and the block sequences it was trained on (``pieces``)."""

    names: list[str]
    model: SwitchingModel
    pieces: DataFrame


def _normalize_guess() -> Column:
    normalized = F.lower(F.trim("predicted_client"))
    return F.when(~normalized.isin(*NO_GUESS), normalized)


def _collect_client_names(blocks: DataFrame) -> dict[str, str]:
    """Map each normalised client name to its most common spelling, ordered by descending frequency."""
    spellings = blocks.groupBy("predicted_client").count()
    top_name = F.max(F.struct("count", F.trim("predicted_client").alias("name")))[
        "name"
    ]
    clients = spellings.groupBy(_normalize_guess().alias("guess")).agg(
        top_name.alias("name"), F.sum("count").alias("count")
    )
    client_rows = (
        clients.dropna().orderBy(F.desc("count"), "guess").take(MAX_CLIENTS + 1)
    )
    if len(client_rows) > MAX_CLIENTS:
        raise ValueError(
            f"The column predicted_client names more than {MAX_CLIENTS} clients"
        )
    return {row.guess: row.name for row in client_rows}


def _pieces(
    blocks: DataFrame, client_names: list[str], busy_blocks: int, piece_slots: int
) -> DataFrame:
    """Collect sorted ``slots`` and encoded ``guesses`` per validator and chunk; ``piece`` is null if unsplit.

    ``opens`` marks a validator's first chunk, and ``informed`` is true if the validator has any non-missing prediction.
    """
    position = F.array_position(
        F.lit(client_names).cast("array<string>"), _normalize_guess()
    )
    client_index = F.coalesce(position - 1, F.lit(-1)).cast("int")
    encoded = blocks.select(
        F.col("proposer_index").alias("validator_index"),
        "slot",
        client_index.alias("guess"),
    )
    # Deduplicate predictions for the same block, breaking ties by hash to avoid favouring any client.
    tiebreaker = F.when(
        F.col("guess") >= 0, F.hash("slot", "guess").cast("long")
    ).otherwise(-(2**32))
    deduplicated = encoded.groupBy("validator_index", "slot").agg(
        F.max_by("guess", tiebreaker).alias("guess")
    )

    validator_stats = encoded.groupBy("validator_index").agg(
        F.count("*").alias("count"),
        F.min("slot").alias("first_slot"),
        (F.max("guess") >= 0).alias("informed"),
    )
    chunk_start = F.when(
        F.col("count") > busy_blocks, bucket_start(F.col("slot"), piece_slots)
    )
    return (
        lookup_join(deduplicated, validator_stats, "validator_index")
        .groupBy("validator_index", chunk_start.alias("piece"), "informed")
        .agg(
            F.bool_or(F.col("slot") == F.col("first_slot")).alias("opens"),
            F.sort_array(F.collect_list(F.struct("slot", "guess"))).alias("blocks"),
        )
        .withColumns({"slots": F.col("blocks.slot"), "guesses": F.col("blocks.guess")})
        .drop("blocks")
    )


def _sum_expected_counts(pieces: DataFrame, model: SwitchingModel) -> np.ndarray:
    """Sum :meth:`SwitchingModel.expected_counts` over all validators."""

    def sum_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1)
        for batch in batches:
            blocks = _to_sequences(batch)
            is_first = batch["opens"].to_numpy(zero_copy_only=False)
            blocks.gaps[blocks.firsts] = batch["gap"].fill_null(0).to_numpy()
            total = total + model.expected_counts(
                blocks, *_iter_chunk_context(batch, model), is_first
            )
        yield pa.record_batch({"place": np.arange(len(total)), "count": total})

    counts = _with_chunk_context(pieces, model).mapInArrow(
        sum_partition_counts, "place long, count double"
    )
    return np.array(
        [count for _, count in sorted(counts.groupBy("place").sum("count").collect())]
    )


def fit_client_model(
    proposals: DataFrame,
    busy_blocks: int = HOT_VALIDATOR_BLOCKS,
    piece_slots: int = SLOTS_PER_CHUNK,
) -> FittedClientModel:
    """Fit the confusion matrix and client switching rate. Case and surrounding spaces in names are ignored."""
    blocks = proposals.dropna(subset=["proposer_index", "slot"])
    clients = _collect_client_names(blocks)
    chunks = snapshot(_pieces(blocks, list(clients), busy_blocks, piece_slots)).rows
    prior = SwitchingModel.prior(max(len(clients), 1))
    model = (
        fit_model(prior, partial(_sum_expected_counts, chunks)) if clients else prior
    )
    return FittedClientModel(list(clients.values()), model, chunks)


def get_confusion_rates(fitted: FittedClientModel) -> DataFrame:
    """Return the ``rate`` of each prediction per ``true_client``, with that client's initial share of validators."""
    indexed_names = list(enumerate(fitted.names))
    model = fitted.model
    rows = [
        (
            true_name,
            predicted_name,
            model.confusion[true_idx, predicted_idx],
            model.shares[true_idx],
        )
        for true_idx, true_name in indexed_names
        for predicted_idx, predicted_name in indexed_names
    ]
    schema = build_schema(
        true_client=STRING, guessed_client=STRING, rate=DOUBLE, true_client_share=DOUBLE
    )
    return create_report_df(fitted.pieces.sparkSession, rows, schema)


def _to_sequences(pieces: pa.RecordBatch) -> Sequences:
    slots = pieces["slots"]
    guesses = pieces["guesses"]
    return Sequences(
        slots.value_lengths().to_numpy(),
        slots.flatten().to_numpy(),
        guesses.flatten().to_numpy(),
    )


def _iter_chunk_context(
    pieces: pa.RecordBatch, model: SwitchingModel
) -> Iterator[np.ndarray]:
    """Yield the chunks' ``past`` and ``future`` messages; unsplit sequences default to ``model.shares`` and ones."""
    for column, default in (
        ("past", model.shares),
        ("future", np.ones_like(model.shares)),
    ):
        context = np.tile(default, (len(pieces), 1))
        has_context = pieces[column].is_valid().to_numpy(zero_copy_only=False)
        context[has_context] = (
            pieces[column].flatten().to_numpy().reshape(-1, len(default))
        )
        yield context


def _with_chunk_context(pieces: DataFrame, model: SwitchingModel) -> DataFrame:
    """Add the preceding ``gap`` and the forward (``past``) and backward (``future``) messages to each split chunk."""

    def summarize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = _to_sequences(batch)
            yield pa.record_batch(
                {
                    "validator_index": batch["validator_index"],
                    "piece": batch["piece"],
                    "first": blocks.slots[blocks.firsts],
                    "last": blocks.slots[blocks.lasts],
                    "transfer": list(model.transfers(blocks).reshape(len(batch), -1)),
                }
            )

    def propagate_messages(summaries: pd.DataFrame) -> pd.DataFrame:
        summaries = summaries.sort_values("piece")
        transfers = np.stack(summaries["transfer"]).reshape(-1, *model.confusion.shape)
        gaps = (
            summaries["first"].to_numpy(float)[1:] - summaries["last"].to_numpy()[:-1]
        )
        past = [model.shares]
        future = [np.ones_like(model.shares)]
        for transfer, gap in zip(transfers, gaps):
            past.append(model.later(normalize_weights(past[-1] @ transfer), gap))
        for transfer, gap in zip(transfers[::-1], gaps[::-1]):
            future.append(model.earlier(normalize_weights(transfer @ future[-1]), gap))
        return summaries[["validator_index", "piece"]].assign(
            past=past, future=future[::-1], gap=[0.0, *gaps]
        )

    key_schema = "validator_index long, piece long"
    chunks = pieces.where(F.col("piece").isNotNull())
    contexts = (
        chunks.mapInArrow(
            summarize_chunks,
            f"{key_schema}, first long, last long, transfer array<double>",
        )
        .groupBy("validator_index")
        .applyInPandas(
            propagate_messages,
            f"{key_schema}, past array<double>, future array<double>, gap double",
        )
    )
    unsplit = pieces.where(F.col("piece").isNull())
    return unsplit.unionByName(
        chunks.join(contexts, ["validator_index", "piece"]), allowMissingColumns=True
    )


def _decode_chunk_streaks(pieces: DataFrame, model: SwitchingModel) -> DataFrame:
    """Return streaks of the most probable client index within each chunk, or -1 for validators without predictions."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = _to_sequences(batch)
            posterior, _ = model.smooth(blocks, *_iter_chunk_context(batch, model))
            has_predictions = np.repeat(
                batch["informed"].to_numpy(zero_copy_only=False), blocks.lengths
            )
            states = np.where(has_predictions, posterior.argmax(axis=1), -1)
            starts = np.union1d(blocks.firsts, np.flatnonzero(np.diff(states)) + 1)
            lengths = np.diff(starts, append=len(states))
            yield pa.record_batch(
                {
                    "validator_index": np.repeat(
                        batch["validator_index"].to_numpy(), blocks.lengths
                    )[starts],
                    "number": states[starts],
                    "first": blocks.slots[starts],
                    "last": blocks.slots[starts + lengths - 1],
                    "length": lengths,
                    "overruled": np.add.reduceat(
                        (blocks.guesses >= 0) & (blocks.guesses != states), starts
                    ),
                    "belief": np.add.reduceat(posterior.max(axis=1), starts),
                }
            )

    schema = "validator_index long, number long, first long, last long, length long, overruled long, belief double"
    return (
        _with_chunk_context(pieces, model)
        .mapInArrow(decode, schema)
        .withColumn("next", F.lit(None).cast("long"))
    )


def infer_client_streaks(fitted: FittedClientModel) -> DataFrame:
    """Return each validator's streaks of consecutive blocks with the same most probable client.

    ``switched_from`` is set if a streak began with a client switch, and ``is_current`` marks the
    validator's latest streak. ``overruled_guesses`` counts the predictions of a different client, and
    ``confidence`` is the client's mean posterior probability over the streak. A validator without
    predictions has a single streak, with a null client and confidence.
    """
    client = F.get(
        F.lit(fitted.names).cast("array<string>"), F.col("number").cast("int")
    )
    streaks = _decode_chunk_streaks(fitted.pieces, fitted.model)
    return merge_adjacent_streaks(
        streaks, ["validator_index"], ["number"], totals=["overruled", "belief"]
    ).select(
        "validator_index",
        F.col("first").alias("first_slot"),
        F.col("last").alias("last_slot"),
        client.alias("client"),
        F.lag(client)
        .over(Window.partitionBy("validator_index").orderBy("first"))
        .alias("switched_from"),
        F.col("next").isNull().alias("is_current"),
        F.col("length").alias("blocks"),
        F.col("overruled").alias("overruled_guesses"),
        F.when(client.isNotNull(), F.round(F.col("belief") / F.col("length"), 6)).alias(
            "confidence"
        ),
    )
