"""Word counts and frequency rankings.

Words are delimited by spaces, tabs, line breaks or form feeds, and are not normalized.
All counts use map-side aggregation, so a frequent word shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_start
from tallyloom.functions.text import normalize_term, words
from tallyloom.operators.aggregates import count_by_key, sum_by_key
from tallyloom.operators.ordering import running_totals
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.operators.records import evaluate_once, tokenize
from tallyloom.workspace import checkpoint, checkpoint_and_measure


def word_count(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each ``word`` in the ``line`` column, optionally grouped by ``group_cols``."""
    return count_by_key(tokenize(lines), [*group_cols, "word"])


def merge_counts(existing_counts: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Merge new lines into existing counts, returning each word's existing, added and total count."""
    existing = existing_counts.selectExpr(
        "word", "count AS earlier_count", "0L AS added_count"
    )
    increments = tokenize(new_lines).selectExpr(
        "word", "0L AS earlier_count", "1L AS added_count"
    )
    grouped = existing.unionByName(increments).groupBy("word")
    return grouped.agg(
        F.sum("earlier_count").alias("earlier_count"),
        F.sum("added_count").alias("added_count"),
    ).withColumn("count", F.col("earlier_count") + F.col("added_count"))


def word_count_by_language(documents: DataFrame) -> DataFrame:
    """Return the occurrence count and document frequency for each ``lang`` and word.

    After sorting a document's words, a first occurrence is any word that differs from the previous
    one. Counting these takes one shuffle, whereas a distinct count of documents would take two.
    """
    sorted_words = evaluate_once(
        documents.select("lang", F.sort_array(words("text")).alias("words")), ["words"]
    )
    occurrences = sorted_words.select("*", F.posexplode("words").alias("index", "word"))
    is_first = ~F.get("words", F.col("index") - 1).eqNullSafe(F.col("word"))
    return (
        occurrences.select("lang", "word", is_first.alias("is_first"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("count"), F.count_if("is_first").alias("n_documents"))
    )


def normalized_word_count(lines: DataFrame) -> DataFrame:
    """Count each ``term``, ignoring case and surrounding punctuation, and report its most frequent spelling."""
    # Normalize after counting so that it runs once per spelling instead of once per occurrence.
    spelling_counts = evaluate_once(
        word_count(lines).withColumn("term", normalize_term("word")), ["term"]
    )
    return (
        spelling_counts.filter(F.col("term") != "")
        .groupBy("term")
        .agg(
            F.sum("count").alias("count"),
            F.count("*").alias("n_spellings"),
            F.min(F.struct(-F.col("count"), "word"))["word"].alias("top_spelling"),
        )
    )


def top_words_per_folder(lines: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent words per folder, with their ``share`` of the folder's total word count."""
    counts = word_count(lines, ["folder"])
    top_words = top_n_per_group(counts, ["folder"], "count", "word", n)
    share = F.col("count") / F.col("total")
    return top_words.join(sum_by_key(counts, ["folder"], "count"), "folder").select(
        "folder", "place", "word", "count", share.alias("share")
    )


def word_frequency_ranks(lines: DataFrame) -> DataFrame:
    """Return each word's frequency rank (``place``) and the cumulative corpus coverage at that rank."""
    counts, n_words = checkpoint_and_measure(word_count(lines), F.sum("count"))
    ranked = running_totals(
        counts, [F.desc("count"), "word"], place=F.lit(1), running_count=F.col("count")
    )
    return ranked.withColumn("coverage", F.col("running_count") / F.lit(n_words))


def trending_words(lines: DataFrame, n: int = 10, min_count: int = 5) -> DataFrame:
    """Return the top ``n`` words per arrival month, ranked by ``count / (previous_count + 1)``.

    A month is excluded if the previous month has no text, since every word would appear to be trending.
    """
    dated_lines = lines.filter(F.col("arrived_at").isNotNull()).withColumn(
        "month_start", month_start("arrived_at")
    )
    counts = checkpoint(word_count(dated_lines, ["month_start"]))
    months_with_baseline = counts.select(
        F.add_months("month_start", 1).alias("month_start")
    ).distinct()
    month_index = F.year("month_start") * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy("word").orderBy(month_index).rangeBetween(-1, -1)
    )
    word_growth = (
        counts.withColumn(
            "previous_count",
            F.coalesce(F.sum("count").over(previous_month_window), F.lit(0)),
        )
        .filter(F.col("count") >= min_count)
        .withColumn("growth", F.col("count") / (F.col("previous_count") + 1))
    )
    top_words = top_n_per_group(word_growth, ["month_start"], "growth", "word", n)
    return top_words.join(months_with_baseline, "month_start").select(
        "month_start", "place", "word", "count", "previous_count", "growth"
    )
