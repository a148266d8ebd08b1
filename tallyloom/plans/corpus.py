"""Queries over the text corpus."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.corpus import associations, counts, index, jobs, search, sketches, topics
from tallyloom.operators.partitioning import repartition_to_cores
from tallyloom.plans.inputs import text_lines
from tallyloom.sources import replay
from tallyloom.sources.tables import read_table
from tallyloom.workspace import scratch_path


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Run the word count job on the corpus as text files, and return the published counts."""
    corpus = replay.as_text_files(text_lines(spark, tables))
    return jobs.publish_word_count(spark, corpus, scratch_path(spark, "word-count"))


def word_count_merge(
    spark: SparkSession, tables: str, cutoff: str = "2024-10-01"
) -> DataFrame:
    """Publish word counts for text that arrived before the cutoff, then incrementally merge in the rest."""
    baseline_df, incremental_df = replay.split_by_arrival(
        text_lines(spark, tables), cutoff
    )
    baseline_path = scratch_path(spark, "earlier-count")
    jobs.write_word_count(counts.word_count(baseline_df), baseline_path)
    return jobs.publish_merged_count(
        incremental_df, baseline_path, scratch_path(spark, "merged-count")
    )


def word_count_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Return the occurrence count and document frequency of each word per language."""
    return counts.word_count_by_language(
        repartition_to_cores(read_table(spark, tables, "documents"))
    )


def word_count_folded(spark: SparkSession, tables: str) -> DataFrame:
    """Count words ignoring case and surrounding punctuation, and report each term's most common spelling."""
    return counts.normalized_word_count(text_lines(spark, tables))


def top_words_per_folder(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most frequent words per folder."""
    return counts.top_words_per_folder(text_lines(spark, tables))


def word_frequency_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative corpus coverage at each rank."""
    return counts.word_frequency_ranks(text_lines(spark, tables))


def trending_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return each month's top 10 words by month-over-month growth."""
    return counts.trending_words(text_lines(spark, tables))


def inverted_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return an inverted index of word positions per file."""
    return jobs.publish_index(text_lines(spark, tables), scratch_path(spark, "index"))


def phrase_search(spark: SparkSession, tables: str) -> DataFrame:
    """Write the inverted index and use it to find all occurrences of each search phrase."""
    return search.phrase_search(
        inverted_index(spark, tables), read_table(spark, tables, "search_phrases")
    )


def ranked_file_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 10 files per search query by BM25 score."""
    return search.ranked_file_search(
        text_lines(spark, tables), read_table(spark, tables, "search_phrases")
    )


def file_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 5 keywords per file by TF-IDF score."""
    return index.file_keywords(text_lines(spark, tables))


def word_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Return frequent bigrams and their lift (observed over expected frequency)."""
    return associations.word_collocations(text_lines(spark, tables))


def frequent_word_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return word pairs that co-occur in at least 0.1% of lines."""
    return associations.frequent_word_pairs(text_lines(spark, tables))


def approx_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct word count per folder and month, per folder and overall."""
    return sketches.approx_vocabulary_size(text_lines(spark, tables))


def approx_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return words that make up at least 0.1% of the corpus, with approximate counts."""
    return sketches.approx_frequent_words(text_lines(spark, tables))


def file_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a topic model on the corpus and return each file's topic distribution."""
    return topics.file_topics(text_lines(spark, tables))


def profile_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as text and report file, split, byte and line counts per folder."""
    corpus_path = scratch_path(spark, "corpus")
    jobs.write_by_folder(text_lines(spark, tables), corpus_path)
    return jobs.folder_profile(
        jobs.publish_profile(spark, corpus_path, scratch_path(spark, "splits"))
    )
