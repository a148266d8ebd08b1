"""Inverted indexing and keyword extraction. Files are keyed by ``folder`` and ``file_name``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.corpus.counts import word_count
from tallyloom.functions.text import words
from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.joins import with_group_size
from tallyloom.operators.ordering import running_total_in_parts
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.settings import task_count
from tallyloom.workspace import checkpoint, scratch_table

FILE_KEY_COLUMNS = ("folder", "file_name")

# Weight a line as one extra row per this many bytes, so that files with a few very long lines are also split.
_LINE_BYTES = 200
# Size of a short word plus a space, used to estimate the word count from the text size.
_WORD_BYTES = 6


def inverted_index(lines: DataFrame) -> DataFrame:
    """Build an inverted index of sorted, 1-based ``positions`` per word and file, numbered across lines.

    The output is sorted by word. Large files are numbered in parallel; only one word's positions in a file are
    collected together. The task count scales with the word count, since words use far more memory than raw lines.
    """
    non_null_lines = lines.select(*FILE_KEY_COLUMNS, "line_id", "line").filter(
        F.col("line").isNotNull()
    )
    row_weight = F.expr(f"1 + octet_length(line) DIV {_LINE_BYTES}")
    n_bytes = non_null_lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    n_tasks = task_count(lines.sparkSession, n_bytes / _WORD_BYTES)
    n_words = F.size(words("line"))
    positioned_lines, partition_cols = running_total_in_parts(
        non_null_lines,
        FILE_KEY_COLUMNS,
        ["line_id"],
        n_words,
        "last_position",
        row_weight,
        n_tasks,
    )
    occurrences = (
        positioned_lines.withColumn("words", words("line"))
        .withColumn("first_position", F.col("last_position") - F.size("words") + 1)
        .select(
            *partition_cols,
            "first_position",
            F.posexplode("words").alias("offset", "word"),
        )
    )
    # Lines with the same partition key are already co-located, so aggregate their positions before the shuffle.
    positions = F.sort_array(
        F.collect_list(F.col("first_position") + F.col("offset"))
    ).alias("positions")
    partial_postings = scratch_table(
        occurrences.groupBy("word", *partition_cols).agg(positions)
    )
    postings = partial_postings.repartitionByRange(n_tasks, "word", *FILE_KEY_COLUMNS)
    if len(partition_cols) > len(FILE_KEY_COLUMNS):
        merged_positions = F.flatten(F.sort_array(F.collect_list("positions")))
        postings = postings.groupBy("word", *FILE_KEY_COLUMNS).agg(
            merged_positions.alias("positions")
        )
    index = postings.selectExpr(
        "word", *FILE_KEY_COLUMNS, "bigint(size(positions)) AS count", "positions"
    )
    return index.sortWithinPartitions("word", *FILE_KEY_COLUMNS)


def find_phrase(index: DataFrame, phrase: Sequence[str]) -> DataFrame:
    """Return the file and start ``position`` of every exact match of ``phrase`` in an inverted index."""
    if not phrase:
        raise ValueError("A phrase needs at least one word")
    # Subtracting a word's offset in the phrase turns each occurrence into a candidate start position.
    candidate_starts = (
        index.filter(F.col("word") == word)
        .select(*FILE_KEY_COLUMNS, F.explode("positions").alias("position"))
        .withColumn("position", F.col("position") - offset)
        for offset, word in enumerate(phrase)
    )
    start_counts = count_by_key(
        reduce(DataFrame.unionByName, candidate_starts), [*FILE_KEY_COLUMNS, "position"]
    )
    return start_counts.filter(F.col("count") == len(phrase)).drop("count")


def file_keywords(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` words per file by TF-IDF ``score``, excluding words that appear in every file."""
    counts = checkpoint(word_count(lines, FILE_KEY_COLUMNS))
    n_files = counts.select(*FILE_KEY_COLUMNS).distinct().count()
    scored_words = (
        with_group_size(counts, {"word": "n_files"})
        .filter(F.col("n_files") < n_files)
        .withColumn("score", F.col("count") * F.log(n_files / F.col("n_files")))
    )
    # Compare scores at nine decimal places so that floating-point error does not break ties.
    top_words = top_n_per_group(
        scored_words, FILE_KEY_COLUMNS, F.rint(F.col("score") * 1e9), "word", n
    )
    return top_words.select(*FILE_KEY_COLUMNS, "place", "word", "count", "score")
