"""Train a classifier on categorical features and evaluate it on a held-out test set.

Naive Bayes is fitted from counts in one pass. Counts don't depend on partitioning, so training
is deterministic, and feature hashing keeps the model size fixed per label.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.sources.folders import snapshot
from stakelens.sources.warehouse import Table

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

HASH_BUCKETS = 4096
# Caps the model at 32 MB. Higher cardinality means the column isn't a class label, and raises an error.
MAX_LABELS = 1_000
# Additive smoothing per bucket. Most buckets are empty, so adding 1 to each would over-smooth small classes.
SMOOTHING = 0.05


@dataclass(frozen=True)
class Predictions:
    """All examples with their ``role`` and their ``known`` and ``predicted`` labels, plus test set metrics."""

    rows: DataFrame
    tested: int
    correct: int

    @property
    def accuracy(self) -> float | None:
        """The fraction of test rows predicted correctly, or ``None`` if the test set is empty."""
        return self.correct / self.tested if self.tested else None


def build_categorical_feature(*columns: Column | str) -> Column:
    """Combine several columns into one categorical feature, treating null as an empty string."""
    return F.array_join(F.array(*[F.concat_ws("", column) for column in columns]), "|")


def _fit_predict(examples: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    train_df = examples.filter(F.col("role") == TRAIN)
    labels = sorted(
        label for (label,) in train_df.select("known").distinct().take(MAX_LABELS + 1)
    )
    if len(labels) > MAX_LABELS:
        raise ValueError(f"The training rows have more than {MAX_LABELS} labels")
    indexer = StringIndexerModel.from_labels(
        labels, inputCol="known", outputCol="label"
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_columns),
            outputCol="features",
            numFeatures=HASH_BUCKETS,
        ),
        NaiveBayes(smoothing=SMOOTHING, probabilityCol="", rawPredictionCol=""),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df)).transform(examples)


def classify(
    examples: DataFrame, key: str, is_held_out: Column, output_table: Table
) -> Predictions:
    """Predict a label for every example and write the predictions to ``output_table``.

    ``examples`` has the key, a nullable ``known`` label, and one string column per feature.
    Labelled rows where ``is_held_out`` is true are excluded from training and used for evaluation.
    """
    feature_columns = [name for name in examples.columns if name not in (key, "known")]
    role = (
        F.when(F.col("known").isNull(), UNLABELLED)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
    )
    examples_snapshot = snapshot(
        examples.withColumn("role", role), training=F.count_if(F.col("role") == TRAIN)
    )
    if examples_snapshot.metrics["training"]:
        scored_df = _fit_predict(examples_snapshot.rows, feature_columns)
    else:
        scored_df = examples_snapshot.rows.withColumn(
            "predicted", F.lit(None).cast("string")
        )

    is_test = F.col("role") == TEST
    write_result = output_table.replace(
        scored_df.select(key, "role", "known", "predicted"),
        tested=F.count_if(is_test),
        correct=F.count_if(is_test & (F.col("known") == F.col("predicted"))),
    )
    predictions = Predictions(
        write_result.rows,
        write_result.metrics["tested"],
        write_result.metrics["correct"],
    )
    log.info(
        "%s: accuracy %s on %d test rows",
        output_table.name,
        predictions.accuracy,
        predictions.tested,
    )
    return predictions
