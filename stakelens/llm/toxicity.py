"""A toxicity classifier with mean-pooled subword embeddings and a linear softmax layer (Joulin et al., 2017).

A term's embedding is the mean of its character n-gram and whole-word embeddings, and a text's embedding
is the mean over its terms. An out-of-vocabulary misspelling therefore shares most of its subwords with
the intended word. The model is trained on a bounded sample and scores all texts without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.llm.arrays import (
    unique_per_row,
    lengths_to_offsets,
    owners,
    concat_ranges,
    top_bits,
)
from stakelens.llm.tasks import apply_text_udf, share, iter_text_slices, to_valid_text
from stakelens.llm.words import Bags

# Subwords are hashed into this many bits, which bounds the model size.
SUBWORD_BITS = 22
SHORTEST_NGRAM, LONGEST_NGRAM = 3, 6

# Informative words make up 1% of a text or less. Scaling up the mean keeps the embeddings near unit norm.
MEAN_SCALE = 100.0

# Smooth every mean with this many neutral terms, so one spurious match cannot dominate a short text.
NEUTRAL_TERMS = 100

# A subword is stronger evidence when several distinct terms in a text contain it. This caps that count.
TERMS_AS_EVIDENCE = 3

# Texts above this fraction of their label's byte budget are sampled last, so they do not displace others.
LONG_TEXT_SHARE = 0.01

_TRAINING_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    Each label is sampled by hash, up to ``max_rows_per_label`` rows and ``max_bytes_per_label`` bytes
    of text. A subword gets an embedding if it is at least ``min_lift`` times as frequent in toxic
    texts and the likelihood-ratio statistic of that difference reaches ``min_evidence``.
    ``shrinkage`` regularises unneeded embeddings towards zero, and its effect decreases with sample
    size. Each step masks a ``dropout`` fraction of the subwords to simulate misspellings, so that
    no word depends on only a few of them.
    """

    max_rows_per_label: int = 5_000
    max_bytes_per_label: int = 16 << 20
    min_lift: float = 2.0
    min_evidence: float = 14.0
    dimensions: int = 8
    steps: int = 120
    learning_rate: float = 0.15
    shrinkage: float = 0.5
    dropout: float = 0.15
    seed: int = 0


def _extract_subwords(bags: Bags) -> tuple[np.ndarray, np.ndarray]:
    """Return the term index and hash bucket of every subword."""
    whole_terms = np.arange(len(bags.hashes)), bags.hashes
    terms, hashes = map(
        np.concatenate,
        zip(whole_terms, *bags.character_ngrams(SHORTEST_NGRAM, LONGEST_NGRAM)),
    )
    return terms, top_bits(hashes, SUBWORD_BITS)


def _rows_by_bucket(buckets: np.ndarray) -> np.ndarray:
    rows = np.full(1 << SUBWORD_BITS, -1, np.int32)
    rows[buckets] = np.arange(len(buckets))
    return rows


def _weighted_sums(
    vectors: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    num_targets: int,
):
    return np.stack(
        [
            np.bincount(targets, column[sources] * weights, num_targets)
            for column in vectors.T
        ],
        axis=1,
    )


class _MeanPooling:
    """A linear map that mean-pools subword embeddings per term, then per text."""

    def __init__(self, texts: pa.Array, rows_by_bucket: np.ndarray) -> None:
        bags = Bags.of(texts)
        terms, buckets = _extract_subwords(bags)
        rows = rows_by_bucket[buckets]
        in_vocab = np.flatnonzero(rows >= 0)
        active_terms, self.subword_terms = np.unique(
            terms[in_vocab], return_inverse=True
        )
        self.subword_rows = rows[in_vocab].astype(np.intp)
        self.subword_shares = 1 / np.bincount(terms)[terms[in_vocab]]

        entries = np.flatnonzero(np.isin(bags.terms, active_terms))
        self.entry_terms = np.searchsorted(active_terms, bags.terms[entries])
        self.entry_texts = owners(bags.offsets)[entries]
        self.entry_shares = (
            MEAN_SCALE
            * bags.counts[entries]
            / (bags.lengths[self.entry_texts] + NEUTRAL_TERMS)
        )
        self.term_count = len(active_terms)
        self.text_count = len(texts)

    def means(self, vectors: np.ndarray) -> np.ndarray:
        term_means = _weighted_sums(
            vectors,
            self.subword_rows,
            self.subword_terms,
            self.subword_shares,
            self.term_count,
        )
        return _weighted_sums(
            term_means,
            self.entry_terms,
            self.entry_texts,
            self.entry_shares,
            self.text_count,
        )

    def gradient(self, grad_means: np.ndarray, num_rows: int) -> np.ndarray:
        grad_terms = _weighted_sums(
            grad_means,
            self.entry_texts,
            self.entry_terms,
            self.entry_shares,
            self.term_count,
        )
        return _weighted_sums(
            grad_terms,
            self.subword_terms,
            self.subword_rows,
            self.subword_shares,
            num_rows,
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    """Subword ``embeddings`` (one row per entry in ``buckets``, zero for other buckets) and a softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        # Mean pooling commutes with the linear layer, so project first and pool only two columns.
        logits = _MeanPooling(texts, _rows_by_bucket(self.buckets)).means(
            self.embeddings @ self.weights
        )
        return _softmax(logits + self.bias)[:, 1]


def _count_bucket_occurrences(sample: pa.Table) -> np.ndarray:
    """Count the distinct terms with a subword in each bucket, capped per text and summed over all texts."""
    bucket_counts = np.zeros(1 << SUBWORD_BITS, np.int32)
    for batch in iter_text_slices(sample.to_batches(), _TRAINING_SLICE_BYTES):
        bags = Bags.of(batch["text"])
        terms, buckets = _extract_subwords(bags)
        num_subwords = np.bincount(terms)
        buckets_by_term = buckets[np.argsort(terms, kind="stable")].astype(np.int32)
        buckets_by_text = buckets_by_term[
            concat_ranges(
                lengths_to_offsets(num_subwords)[bags.terms], num_subwords[bags.terms]
            )
        ]
        unique_buckets, counts, _ = unique_per_row(
            buckets_by_text, lengths_to_offsets(num_subwords[bags.terms])[bags.offsets]
        )
        np.add.at(
            bucket_counts,
            unique_buckets,
            np.minimum(counts, TERMS_AS_EVIDENCE).astype(np.int32),
        )
    return bucket_counts


def _select_toxic_buckets(
    clean: pa.Table, toxic: pa.Table, config: TrainingConfig
) -> np.ndarray:
    """Select the subword buckets that a G-test finds significantly more frequent in toxic texts."""
    if not len(clean) or not len(toxic):
        return np.empty(0, np.int64)

    def log_likelihood(successes: np.ndarray, num_texts: int) -> np.ndarray:
        trials = TERMS_AS_EVIDENCE * num_texts
        return sum(
            count * np.log(np.maximum(count, 1) / trials)
            for count in (successes, trials - successes)
        )

    toxic_counts = _count_bucket_occurrences(toxic)
    buckets = np.flatnonzero(toxic_counts)
    toxic_counts = toxic_counts[buckets]
    clean_counts = _count_bucket_occurrences(clean)[buckets]
    alt_log_likelihood = log_likelihood(toxic_counts, len(toxic)) + log_likelihood(
        clean_counts, len(clean)
    )
    g_statistic = 2 * (
        alt_log_likelihood
        - log_likelihood(toxic_counts + clean_counts, len(toxic) + len(clean))
    )
    meets_min_lift = toxic_counts / len(toxic) >= config.min_lift * clean_counts / len(
        clean
    )
    return buckets[meets_min_lift & (g_statistic >= config.min_evidence)]


def fit_sample(
    samples: list[pa.Table], label_counts: list[int], config: TrainingConfig
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with Adam on the clean and toxic samples.

    ``label_counts`` holds the number of rows per label before sampling.
    """
    buckets = _select_toxic_buckets(*samples, config)
    rows_by_bucket = _rows_by_bucket(buckets)
    batches = [
        (
            _MeanPooling(batch["text"], rows_by_bucket),
            np.eye(2)[label],
            label_counts[label] / sum(label_counts) / len(sample),
        )
        for label, sample in enumerate(samples)
        for batch in iter_text_slices(sample.to_batches())
    ]

    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.01, (len(buckets), config.dimensions))
    weights = rng.normal(0, 0.3, (config.dimensions, 2))
    bias = np.log(np.add(label_counts, 0.5))
    parameters = (embeddings, weights, bias)
    reg_strength = config.shrinkage / max(sum(map(len, samples)), 1)
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        keep_mask = rng.random((len(buckets), 1)) >= config.dropout
        projected = embeddings @ weights * keep_mask
        grad_projected = np.zeros_like(projected)
        grad_bias = np.zeros_like(bias)
        for pooling, target, sample_weight in batches:
            grad_logits = (
                _softmax(pooling.means(projected) + bias) - target
            ) * sample_weight
            grad_projected += pooling.gradient(grad_logits, len(buckets)) * keep_mask
            grad_bias += grad_logits.sum(axis=0)
        grad_penalty = embeddings / (
            np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-2
        )
        gradients = (
            grad_projected @ weights.T + reg_strength * grad_penalty,
            embeddings.T @ grad_projected,
            grad_bias,
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.95**step)) + 1e-12
            parameter -= (
                config.learning_rate
                * (1 - step / config.steps)
                * first_moment
                / (1 - 0.9**step)
                / scale
            )
    return ToxicityModel(buckets, embeddings, weights, bias)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on the ``text`` of a bounded sample of labelled documents.

    ``labels`` needs a non-null ``doc_id`` and a ``toxic`` value of 0 or 1; other rows are ignored, and
    conflicting labels resolve to 1. Documents are deduplicated. If either label has no texts, the model
    predicts a constant score.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    label_counts = dict(doc_labels.groupBy("toxic").count().collect())

    clean, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_rows_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", to_valid_text().alias("text")).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    text_bytes = F.octet_length("text") + 1
    size_sort_key = F.greatest(
        text_bytes, F.lit(LONG_TEXT_SHARE * config.max_bytes_per_label)
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy(size_sort_key, F.xxhash64("doc_id"), "text")
    )
    sample_df = (
        texts.distinct()
        .withColumn("taken", cumulative_bytes)
        .filter(F.col("taken") <= config.max_bytes_per_label)
    )
    sample = sample_df.toArrow().sort_by("taken")
    samples = [
        sample.filter(sample["toxic"].to_numpy() == label).combine_chunks()
        for label in (0, 1)
    ]
    return fit_sample(samples, [label_counts.get(label, 0) for label in (0, 1)], config)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that each row's full ``text`` is toxic.

    A null text, or one without terms, gets the same score as a text with no in-vocabulary subwords.
    """
    broadcast_model = share(docs.sparkSession, model)
    score = apply_text_udf(
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
        "double",
        to_valid_text(),
    )
    return docs.withColumn(output_col, score)
