"""Batch search for a table of queries, each with a ``phrase_id`` and a ``phrase``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.corpus.index import FILE_KEY_COLUMNS
from tallyloom.functions.text import words
from tallyloom.operators.aggregates import count_by_key, sum_by_key
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import first_n_per_group
from tallyloom.operators.records import tokenize
from tallyloom.settings import task_count
from tallyloom.workspace import scratch_table, scratch_table_and_measure


def phrase_search(
    index: DataFrame, phrases: DataFrame, block_words: int = 1 << 20
) -> DataFrame:
    """Return the ``phrase_id``, file and start ``position`` of every exact phrase match.

    The inverted index is joined to the query terms once. Subtracting a term's offset from its positions gives
    candidate starts, and intersecting these across all terms gives the matches. Position lists remain arrays,
    split into blocks to spread large files across tasks. Duplicate phrases are evaluated once.
    """
    queries = phrases.select("phrase_id", words("phrase").alias("words")).filter(
        F.size("words") > 0
    )
    distinct_queries = queries.groupBy("words").agg(F.min("phrase_id").alias("search"))
    query_terms = distinct_queries.selectExpr(
        "search", "size(words) AS n_words", "posexplode(words) AS (offset, word)"
    )

    def build_block_expr(position_expr: str) -> str:
        return f"({position_expr} - offset) DIV {block_words}"

    blocks_expr = f"sequence({build_block_expr('positions[0]')}, {build_block_expr('element_at(positions, -1)')})"
    starts_expr = f"transform(filter(positions, at -> {build_block_expr('at')} = block), at -> at - offset)"
    matched_postings = join_lookup(index, query_terms, ["word"], "drop")
    # A phrase's terms are far apart in the index, so map-side aggregation would only add a sort.
    candidate_starts = (
        matched_postings.selectExpr("*", f"explode({blocks_expr}) AS block")
        .selectExpr(
            "search", "n_words", *FILE_KEY_COLUMNS, "block", f"{starts_expr} AS starts"
        )
        .repartition(
            task_count(index.sparkSession, matched_postings.count()),
            "search",
            *FILE_KEY_COLUMNS,
            "block",
        )
        .groupBy("search", "n_words", *FILE_KEY_COLUMNS, "block")
        .agg(F.collect_list("starts").alias("lists"))
        .filter("size(lists) = n_words")
    )
    common_starts = F.aggregate("lists", F.col("lists")[0], F.array_intersect)
    matches = candidate_starts.select(
        "search", *FILE_KEY_COLUMNS, F.explode(common_starts).alias("position")
    )
    phrase_id_lookup = join_lookup(queries, distinct_queries, ["words"], "drop").drop(
        "words"
    )
    return join_lookup(matches, phrase_id_lookup, ["search"], "drop").select(
        "phrase_id", *FILE_KEY_COLUMNS, "position"
    )


def ranked_file_search(
    lines: DataFrame, phrases: DataFrame, n: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the top ``n`` files per phrase by BM25 ``score``, ignoring word positions.

    Only query terms are counted, and the top candidates are selected before the ranking shuffle.
    """
    query_terms = (
        tokenize(phrases.selectExpr("phrase_id", "phrase AS line"))
        .select("phrase_id", "word")
        .distinct()
    )
    matched_tokens = join_lookup(
        tokenize(lines), query_terms.select("word").distinct(), ["word"], "drop"
    )
    term_counts = scratch_table(
        count_by_key(matched_tokens, [*FILE_KEY_COLUMNS, "word"])
    )
    file_lengths, n_files, mean_length = scratch_table_and_measure(
        sum_by_key(lines, FILE_KEY_COLUMNS, F.size(words("line")), "length").filter(
            "length > 0"
        ),
        F.count("*"),
        F.avg("length"),
    )

    doc_freq = F.col("n_holders")
    term_freq = F.col("count")
    idf = F.log(1 + (n_files - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    query_term_stats = join_lookup(
        query_terms, count_by_key(term_counts, ["word"], "n_holders"), ["word"], "drop"
    )
    length_norm = k1 * (1 - b + b * F.col("length") / F.lit(mean_length))
    score = F.sum(
        F.col("rarity") * (k1 + 1) * term_freq / (term_freq + length_norm)
    ).alias("score")
    scored_files = (
        join_lookup(
            join_lookup(term_counts, file_lengths, FILE_KEY_COLUMNS, "drop"),
            query_term_stats.select("*", idf),
            ["word"],
            "drop",
        )
        .groupBy("phrase_id", *FILE_KEY_COLUMNS)
        .agg(score)
    )
    # Compare scores at nine decimal places so that floating-point error does not break ties.
    top_files = first_n_per_group(
        scored_files,
        ["phrase_id"],
        [F.desc(F.rint(F.col("score") * 1e9)), *FILE_KEY_COLUMNS],
        n,
    )
    return top_files.select("phrase_id", "place", *FILE_KEY_COLUMNS, "score")
