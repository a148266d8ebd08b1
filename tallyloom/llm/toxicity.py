"""Train the toxicity classifier on a bounded sample of labelled documents and score a full corpus."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import release_memory, release_memory_after
from tallyloom.llm.columns import sanitize_text
from tallyloom.llm.toxicity_model import ToxicityModel, TrainingConfig, fit
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.workspace import scratch_table_and_measure


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the held-out test fold. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4000,
    bytes_per_class: int = 16 << 20,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a classifier on the documents that ``labels`` marks as ``toxic`` (1) or clean (0).

    The sample is capped at ``rows_per_class`` distinct, untruncated texts and ``bytes_per_class`` bytes per
    class. Sampling is by text hash, so it is unaffected by partitioning and duplicates. Null labels and labels
    with no matching document are ignored. A text with conflicting labels is treated as toxic.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    text_sizes = texts.select(
        "doc_id", "digest", F.octet_length("text").alias("n_bytes")
    )
    examples, n_toxic, n_examples = scratch_table_and_measure(
        text_sizes.join(never_broadcast(doc_labels), "doc_id")
        .groupBy("digest", "n_bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")),
        F.count_if("toxic"),
        F.count("*"),
    )
    sample = [
        row
        for label in (True, False)
        for row in _sample_examples(
            examples.filter(F.col("toxic") == label), rows_per_class, bytes_per_class
        )
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "digest": pa.int64(), "toxic": pa.bool_()}
    )
    sample_keys = F.broadcast(
        docs.sparkSession.createDataFrame(pa.Table.from_pylist(sample, schema))
    )
    training_data = (
        texts.join(sample_keys, ["doc_id", "digest"])
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    toxic, clean = (
        training_data["text"].filter(pc.equal(training_data["toxic"], label))
        for label in (True, False)
    )
    # Smooth the class prior towards a mostly clean corpus when there are few labels.
    model = fit(
        toxic.combine_chunks(),
        clean.combine_chunks(),
        (n_toxic + 1) / (n_examples + 10),
        training,
    )
    release_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score is the maximum over all overlapping windows, with no truncation. Texts that are null or have no
    words score 0. Only ``text`` is read, so duplicate rows get the same score. Existing columns with the output
    names are overwritten.
    """
    scored = docs.withColumn("score", toxicity_score(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    """Return the ``score`` expression used by ``score_toxicity``, for filtering without adding a column."""
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.embeddings, model.evidence)
    )
    config = model.training

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_model = ToxicityModel(config, *broadcast_params.value)
        return release_memory_after(
            pa.array(worker_model.scores(texts)) for texts in batches
        )

    return toxicity(sanitize_text())


def _sample_examples(
    examples: DataFrame, max_rows: int, byte_budget: int
) -> Iterator[dict]:
    """Yield the first ``max_rows`` examples in digest order, skipping any that exceed the remaining byte budget."""
    for row in examples.orderBy("digest").take(max_rows):
        if row["n_bytes"] <= byte_budget:
            byte_budget -= row["n_bytes"]
            yield row.asDict()
