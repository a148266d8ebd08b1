"""Topic modeling for a corpus, with per-file topic distributions."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.corpus.index import FILE_KEY_COLUMNS
from tallyloom.corpus.topic_model import fit_topics, topic_distribution
from tallyloom.functions.text import normalize_term
from tallyloom.operators.aggregates import count_by_key, sum_by_key
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.joins import join_lookup, with_group_size
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.operators.records import tokenize
from tallyloom.workspace import checkpoint, checkpoint_and_measure, scratch_table

_LABEL_TERMS = 8


def file_topics(
    lines: DataFrame,
    n_topics: int = 10,
    n_features: int = 1 << 17,
    n_passes: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Return one row per file and ``topic``, with the topic's ``weight`` in the file and its ``top_terms``.

    Each file's weights sum to 1. Only terms that occur in at least two files and at most half of all files are
    used, since the rest cannot distinguish topics. ``n_telling_words`` counts occurrences of these informative
    terms; files with none get uniform weights. Terms are hashed into ``n_features`` buckets to avoid collecting
    a vocabulary, and each of the ``n_passes`` trains on every file.
    """
    terms = tokenize(lines).withColumn("term", normalize_term("word"))
    term_counts = scratch_table(count_by_key(terms, [*FILE_KEY_COLUMNS, "term"]))
    files, n_files = checkpoint_and_measure(
        term_counts.select(*FILE_KEY_COLUMNS).distinct(), F.count("*")
    )
    with_doc_freq = with_group_size(
        term_counts.filter("term != ''"), {"term": "n_files"}
    )
    is_informative = F.col("n_files").between(2, max(2, n_files // 2))
    features = scratch_table(
        with_doc_freq.filter(is_informative).withColumn(
            "index", F.pmod(F.hash("term"), n_features)
        )
    )

    vectors = _count_vectors(features)
    topics = fit_topics(vectors, n_features, n_topics, n_passes, seed)
    distributions = scratch_table(
        vectors.select(
            *FILE_KEY_COLUMNS,
            "n_telling_words",
            topic_distribution(vectors, topics).alias("mix")
        )
    )
    uniform_weights = F.array_repeat(F.lit(1 / n_topics), n_topics)
    weights = files.join(
        never_broadcast(distributions), list(FILE_KEY_COLUMNS), "left"
    ).select(
        *FILE_KEY_COLUMNS,
        "n_telling_words",
        F.posexplode(F.coalesce("mix", uniform_weights)).alias("topic", "weight")
    )
    labeled = join_lookup(
        weights, _label_topics(topics, features, distributions), ["topic"], "keep"
    )
    return (
        labeled.select(
            *FILE_KEY_COLUMNS, "topic", "weight", "top_terms", "n_telling_words"
        )
        .fillna("")
        .fillna(0)
    )


def _count_vectors(features: DataFrame) -> DataFrame:
    """Build a sparse count vector per file, with at most one entry per feature regardless of file length."""
    by_file = sum_by_key(
        features, [*FILE_KEY_COLUMNS, "index"], "count", "count"
    ).groupBy(*FILE_KEY_COLUMNS)
    vectors = by_file.agg(
        F.expr("collect_list(struct(index, count)) AS entries"),
        F.sum("count").alias("n"),
    )
    return checkpoint(
        vectors.selectExpr(
            *FILE_KEY_COLUMNS,
            "n AS n_telling_words",
            "entries.index AS indices",
            "entries.count AS counts"
        )
    )


def _label_topics(
    topics: np.ndarray, features: DataFrame, distributions: DataFrame
) -> DataFrame:
    """Label topics by mapping each top hashed feature to its term with the highest topic-weighted count."""
    top_indices = np.ndenumerate(np.argsort(-topics, axis=0)[:_LABEL_TERMS])
    rows = [(rank, topic, int(index)) for (rank, topic), index in top_indices]
    ranked = features.sparkSession.createDataFrame(
        rows, "rank int, topic int, index int"
    )
    occurrences = join_lookup(features, ranked, ["index"], "drop").join(
        never_broadcast(distributions), list(FILE_KEY_COLUMNS)
    )
    weighted_counts = sum_by_key(
        occurrences, ["topic", "rank", "term"], F.expr("count * mix[topic]")
    )
    top_terms = top_n_per_group(weighted_counts, ["topic", "rank"], "total", "term", 1)
    terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    return top_terms.groupBy("topic").agg(F.array_join(terms, " ").alias("top_terms"))
