"""PLSA topic model (Hofmann, 1999) over hashed terms, trained with full-batch expectation maximisation (EM).

Each file is a sparse vector of feature ``indices`` and ``counts``. The topics are a weight matrix of shape
``(n_features, n_topics)``, so the model size is independent of the corpus size.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEPS_PER_FILE = 8
# Smoothing pseudocounts per (file, topic) and per (feature, topic), which keep all weights positive.
_FILE_PRIOR = 0.5
_TOPIC_PRIOR = 1e-4
_ENTRIES_PER_BATCH = 20_000


def fit_topics(
    files: DataFrame, n_features: int, n_topics: int, n_passes: int, seed: int
) -> np.ndarray:
    """Fit the topic matrix with EM: each pass computes expected counts and normalizes them per topic."""
    # With near-uniform initialization, topics diverge along the corpus's dominant structure rather than at random.
    topics = np.random.default_rng(seed).uniform(0.99, 1.01, (n_features, n_topics))
    for _ in range(n_passes):
        topics = _expected_counts(files, topics) + _TOPIC_PRIOR
        topics /= topics.sum(axis=0)
    return topics


def topic_distribution(files: DataFrame, topics: np.ndarray) -> Column:
    """Return a column expression for each file's topic weights, which sum to 1."""
    broadcast_topics = files.sparkSession.sparkContext.broadcast(topics)

    @F.arrow_udf("array<double>")
    def infer_distributions(indices: pa.Array, counts: pa.Array) -> pa.Array:
        distributions = np.empty((len(indices), broadcast_topics.value.shape[1]))
        for row_indices, features, term_counts in _batch_by_length(indices, counts):
            distributions[row_indices], _ = _infer_topic_distributions(
                features, term_counts, broadcast_topics.value
            )
        return pa.array(list(distributions))

    return infer_distributions("indices", "counts")


def _expected_counts(files: DataFrame, topics: np.ndarray) -> np.ndarray:
    broadcast_topics = files.sparkSession.sparkContext.broadcast(
        topics.astype(np.float32)
    )
    topic_cols = [f"topic_{topic}" for topic in range(topics.shape[1])]

    def sum_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(broadcast_topics.value.shape[::-1])
        for batch in batches:
            for _, features, term_counts in _batch_by_length(
                batch["indices"], batch["counts"]
            ):
                _, counts_by_topic = _infer_topic_distributions(
                    features, term_counts, broadcast_topics.value
                )
                # np.add.at is much faster on 1-D arrays than on 2-D arrays.
                for topic_sums, topic_counts in zip(sums, counts_by_topic, strict=True):
                    np.add.at(topic_sums, features.ravel(), topic_counts.ravel())
        active_features = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [active_features, *sums[:, active_features]], ["index", *topic_cols]
        )

    schema = ", ".join(["index bigint", *(f"{name} double" for name in topic_cols)])
    partial_sums = files.select("indices", "counts").mapInArrow(
        sum_expected_counts, schema
    )
    active_features, *totals = (
        partial_sums.groupBy("index").sum(*topic_cols).toArrow().columns
    )
    broadcast_topics.unpersist()
    expected_counts = np.zeros_like(topics)
    expected_counts[active_features.to_numpy()] = np.transpose(totals)
    return expected_counts


def _batch_by_length(
    indices: pa.ListArray, counts: pa.ListArray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, a feature matrix and a zero-padded count matrix for each batch of similar-length files."""
    lengths = indices.value_lengths().to_numpy().astype(np.int64)
    features, term_counts = (
        list_array.flatten().to_numpy() for list_array in (indices, counts)
    )
    starts = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        max_length = lengths[remaining[0]]
        row_indices = remaining[: max(1, _ENTRIES_PER_BATCH // max(1, max_length))]
        row_indices = row_indices[2 * lengths[row_indices] >= max_length]
        remaining = remaining[len(row_indices) :]
        offsets = np.arange(max_length)
        valid_mask = offsets < lengths[row_indices, None]
        flat_indices = starts[row_indices, None] + offsets * valid_mask
        yield row_indices, features[flat_indices].astype(np.intp), np.where(
            valid_mask, term_counts[flat_indices], 0.0
        )


def _infer_topic_distributions(
    features: np.ndarray, term_counts: np.ndarray, topics: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the topic distributions and per-topic expected term counts for a batch of files.

    Each iteration takes two matrix-vector products per file; expected counts are materialized only for the last one.
    """
    term_probs = np.ascontiguousarray(
        topics.take(features, axis=0).transpose(0, 2, 1), np.float64
    )
    topic_weights = np.ones((len(features), topics.shape[1]))
    for _ in range(_STEPS_PER_FILE):
        previous_weights = topic_weights
        scale_factors = (
            term_counts / (previous_weights[:, None, :] @ term_probs)[:, 0, :]
        )
        topic_weights = (
            previous_weights * (term_probs @ scale_factors[:, :, None])[:, :, 0]
            + _FILE_PRIOR
        )
    term_probs *= previous_weights[:, :, None]
    term_probs *= scale_factors[:, None, :]
    return topic_weights / topic_weights.sum(
        axis=1, keepdims=True
    ), term_probs.transpose(1, 0, 2)
