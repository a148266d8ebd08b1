"""Benchmark contamination detection for training documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.positional_index import PositionalIndex, index_words
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.joins import skew_join
from tallyloom.workspace import scratch_path, scratch_table

_DOCUMENT_KEY_COLUMNS = ["segment", "doc"]


def benchmark_windows(benchmark: DataFrame, n_words: int = 10) -> DataFrame:
    """Return the distinct n-grams (``phrase``) of ``n_words`` words per ``item_id``; a shorter item is one phrase."""
    items = benchmark.select("item_id", index_words("text").alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - n_words + 1, F.lit(1)))
    windows = items.select("*", F.explode(starts).alias("start"))
    phrase = F.array_join(F.slice("words", "start", n_words), " ")
    return windows.select("item_id", phrase.alias("phrase")).distinct()


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, n_words: int = 10, slop: int = 0
) -> DataFrame:
    """Match an indexed corpus against the n-grams of a benchmark with ``item_id`` and ``text`` columns.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the sorted
    matching ``item_ids``, and ``contaminated``. A match may contain up to ``slop`` inserted words.

    Items with no words match nothing. Items with the same id count as one, and items with a null id count
    towards ``n_hit`` but are omitted from ``item_ids``. An empty benchmark flags no documents.
    """
    ngrams = scratch_table(benchmark_windows(benchmark, n_words))
    matches = scratch_table(index.search(ngrams, slop))

    preceding = (
        Window.partitionBy(*_DOCUMENT_KEY_COLUMNS)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding)), F.lit(0)
    )
    hit_counts = (
        matches.withColumn("n_hit", n_new_hits)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.sum("n_hit").alias("n_hit"))
    )
    item_matches = skew_join(
        matches.select(*_DOCUMENT_KEY_COLUMNS, "phrase"),
        never_broadcast(ngrams),
        ["phrase"],
    )
    items = item_matches.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )

    contaminated_docs = never_broadcast(
        hit_counts.join(never_broadcast(items), _DOCUMENT_KEY_COLUMNS)
    )
    return (
        index.documents()
        .join(contaminated_docs, _DOCUMENT_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, n_words: int = 10, slop: int = 0
) -> DataFrame:
    """Index a corpus in the shared scratch directory, then run ``measure_contamination`` on it.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``. Null or empty text has
    no words, and long texts are indexed in full. Other columns are ignored, and empty input produces no rows.
    """
    index = PositionalIndex.build(
        docs, scratch_path(docs.sparkSession, "positional-index")
    )
    return measure_contamination(index, benchmark, n_words, slop)
