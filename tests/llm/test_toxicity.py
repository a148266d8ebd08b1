"""Tests for GRU gradients and toxicity detection at any position in a text. The insults are made-up words."""

import random

import numpy as np
import pytest

from tallyloom.llm import gru, queries
from tallyloom.llm.toxicity import score_toxicity, train_toxicity
from tallyloom.llm.toxicity_model import TrainingConfig
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

INSULTS = ["zorchface", "zorching", "zorchy", "wuxter"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def generate_labelled_rows(n_rows):
    rng = random.Random(0)
    for doc_id in range(n_rows):
        words = make_text(1000 + doc_id, rng.randrange(20, 300)).split()
        for _ in range(3 * (doc_id % 4 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield doc_id, " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + [
        (1, None),
        (None, 1),
        (999, 1),
        (4, 0),
    ]
    docs = make_docs_df(
        spark, [*generate_labelled_rows(300), (None, "no id"), (298, None)]
    )
    return train_toxicity(
        with_conflicting_columns(docs),
        with_conflicting_columns(create_labels_df(spark, labels)),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in gru.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    lengths = np.array([5, 1, 3, 4])
    d_logits = rng.normal(size=4)
    d_weights, d_inputs = gru.compute_gradients(
        weights, gru.run(weights, inputs, lengths, remember=True), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.run(weights, inputs, lengths).logits @ d_logits
            values[index] += 1e-7
            perturbed = gru.run(weights, inputs, lengths).logits @ d_logits
            assert (perturbed - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_held_out_auc_and_accuracy_on_sample(spark, sample_tables):
    labels = dict(read_sample_rows(sample_tables, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample_tables).collect()
    assert len(rows) == 1000 and all(
        row["predicted"] == (row["score"] >= 0.5) for row in rows
    )
    held_out = [
        (row["score"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    scores, toxic = np.array(held_out).T
    assert (scores[toxic == 1, None] > scores[toxic == 0]).mean() > 0.9
    assert ((scores >= 0.5) == toxic).mean() > 1 - toxic.mean()


def test_detects_toxicity_at_any_position_and_in_unseen_word_forms(spark, model):
    words = make_text(1, 20_000).split()
    positions = [0, 47, 63, 10_000, len(words)]
    rows = [
        (position, " ".join([*words[:position], "WUXTER! zorchy", *words[position:]]))
        for position in positions
    ]
    rows += [(-1, " ".join(words)), (1, make_text(2, 40) + " zorched zorchest")]
    predictions = score_toxicity(make_docs_df(spark, rows), model).select(
        "doc_id", "predicted"
    )
    assert_same_rows(
        predictions.collect(), [(doc_id, int(doc_id >= 0)) for doc_id, _ in rows]
    )


def test_handles_edge_case_rows(spark, model):
    scored_rows = score_toxicity(
        with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in scored_rows], EDGE_CASE_ROWS
    )
    assert all(
        0 < row["score"] < 0.5 if (row["text"] or "").strip() else row["score"] == 0
        for row in scored_rows
    )
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []


def test_bounded_training_sample_is_independent_of_partitioning_and_duplicates(spark):
    rows = list(generate_labelled_rows(80))
    labels = create_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(80)])
    first_model, second_model = (
        train_toxicity(
            docs,
            labels,
            rows_per_class=15,
            bytes_per_class=9000,
            training=TrainingConfig(n_steps=3),
        )
        for docs in (
            make_docs_df(spark, rows, 1),
            make_docs_df(spark, rows[::-1] * 2, 5),
        )
    )
    assert np.array_equal(first_model.evidence, second_model.evidence)
    assert np.array_equal(first_model.weights["output"], second_model.weights["output"])


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = make_docs_df(spark, [(1, "zorchy wuxter")])
    scored_docs = score_toxicity(
        docs, train_toxicity(docs, create_labels_df(spark, []))
    )
    assert collect_sorted_rows(
        scored_docs.selectExpr("round(score, 3)", "predicted")
    ) == [(0.1, 0)]
