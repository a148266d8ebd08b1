"""Corpus jobs that read and write files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.corpus.counts import merge_counts, word_count
from tallyloom.corpus.index import inverted_index
from tallyloom.operators.ordering import sort_by_key
from tallyloom.operators.records import format_keys
from tallyloom.sources.filesystem import exists
from tallyloom.sources.results import write_result
from tallyloom.sources.text_files import (
    profile_splits,
    read_key_values,
    read_lines,
    write_key_values,
)
from tallyloom.workspace import checkpoint

# The directory name that Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def publish_word_count(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count the words in text files and write sorted ``word TAB count`` lines to a new path.

    Returns the published counts.
    """
    _require_new_path(spark, output_path)
    write_word_count(word_count(read_lines(spark, input_path)), output_path)
    return read_word_count(spark, output_path)


def write_word_count(counts: DataFrame, path: str) -> None:
    """Write ``word TAB count`` lines to a new path, globally sorted by word in UTF-8 byte order."""
    write_key_values(sort_by_key(format_keys(counts, F.col("word"), "count")), path)


def read_word_count(spark: SparkSession, path: str) -> DataFrame:
    """Read a published word count into ``word`` and ``count`` columns."""
    return read_key_values(spark, path).toDF("word", "count")


def publish_merged_count(
    new_lines: DataFrame, existing_path: str, output_path: str
) -> DataFrame:
    """Merge new lines into a published word count and write the result to a new path.

    The original text is not reprocessed. Returns each word's existing, added and total count.
    """
    spark = new_lines.sparkSession
    _require_new_path(spark, output_path)
    merged = checkpoint(merge_counts(read_word_count(spark, existing_path), new_lines))
    write_word_count(merged, output_path)
    return merged


def publish_index(lines: DataFrame, path: str) -> DataFrame:
    """Write the inverted index sorted by word, so that lookups can skip most of the data."""
    return write_result(inverted_index(lines), path)


def write_by_folder(lines: DataFrame, path: str) -> None:
    """Write the non-null lines as plain text, partitioned by ``folder``."""
    non_null_lines = lines.filter(F.col("line").isNotNull()).select("folder", "line")
    non_null_lines.write.partitionBy("folder").text(path, compression="none")


def publish_profile(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write and return a profile of each input split of the text files."""
    return write_result(profile_splits(spark, input_path), output_path, "errorifexists")


def folder_profile(splits: DataFrame) -> DataFrame:
    """Return file, split, byte and line counts per folder from a split profile of ``write_by_folder`` output."""
    file_stats = splits.groupBy("file_path", "file_size").agg(
        F.count("*").alias("n_splits"), F.sum("n_lines").alias("n_lines")
    )
    partition_value = F.regexp_extract("file_path", r"/folder=([^/]*)/[^/]*$", 1)
    decoded_value = F.url_decode(F.replace(partition_value, F.lit("+"), F.lit("%2B")))
    folder = F.when(partition_value == _HIVE_DEFAULT_PARTITION, "").otherwise(
        decoded_value
    )
    return file_stats.groupBy(folder.alias("folder")).agg(
        F.count("*").alias("n_files"),
        F.sum("n_splits").alias("n_splits"),
        F.sum("file_size").alias("total_bytes"),
        F.sum("n_lines").alias("n_lines"),
    )


def _require_new_path(spark: SparkSession, path: str) -> None:
    # Fail fast: Spark would only detect the existing path after computing the counts.
    if exists(spark, path):
        raise FileExistsError(f"The output path {path} already exists")
