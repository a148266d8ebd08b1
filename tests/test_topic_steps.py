"""Topic inference is vectorized over batches of documents of similar length."""

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.corpus import topic_model


def test_padded_batch_inference_matches_per_document_inference():
    rng = np.random.default_rng(2)
    topics = rng.uniform(0.1, 1, (500, 4))
    term_indices = [
        rng.permutation(500)[:length] for length in (1, 300, 7, 200, 5, 9, 151)
    ]
    term_counts = [rng.integers(1, 9, len(doc_terms)) for doc_terms in term_indices]
    processed_doc_ids = []
    for doc_ids, features, weights in topic_model._batch_by_length(
        pa.array(term_indices), pa.array(term_counts)
    ):
        assert weights.size <= 2 * np.count_nonzero(weights)
        distributions, topic_term_counts = topic_model._infer_topic_distributions(
            features, weights, topics
        )
        for position, doc_id in enumerate(doc_ids):
            topic_weights = np.ones(4)
            for _ in range(topic_model._STEPS_PER_FILE):
                expected_counts = topics[term_indices[doc_id]] * topic_weights
                expected_counts *= (term_counts[doc_id] / expected_counts.sum(axis=1))[
                    :, None
                ]
                topic_weights = expected_counts.sum(axis=0) + topic_model._FILE_PRIOR
            assert distributions[position] == pytest.approx(
                topic_weights / topic_weights.sum(), rel=1e-12
            )
            assert topic_term_counts[
                :, position, : len(expected_counts)
            ] == pytest.approx(expected_counts.T, rel=1e-12)
            assert not topic_term_counts[:, position, len(expected_counts) :].any()
        processed_doc_ids.extend(doc_ids)
    assert sorted(processed_doc_ids) == list(range(len(term_indices)))
