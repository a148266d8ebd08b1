"""Word associations: bigram collocations and line-level co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import WORD_PATTERN, words
from tallyloom.operators.aggregates import count_by_key, sum_by_key
from tallyloom.operators.joins import checkpoint_counts, join_lookup
from tallyloom.operators.pairs import canonical_pairs, list_pairs
from tallyloom.operators.records import evaluate_once
from tallyloom.workspace import checkpoint, checkpoint_and_measure


def word_collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Return the bigrams that occur at least ``min_count`` times, with their ``lift``."""
    tokenized = evaluate_once(lines.select(words("line").alias("words")), ["words"])
    next_words = F.posexplode(F.slice("words", 2, F.size("words"))).alias(
        "index", "second_word"
    )
    bigrams = tokenized.select("words", next_words).withColumn(
        "first_word", F.get("words", F.col("index"))
    )
    raw_counts = count_by_key(bigrams, ["first_word", "second_word"])
    bigram_counts, n_bigrams = checkpoint_and_measure(raw_counts, F.sum("count"))

    is_frequent = F.col("count") >= min_count
    frequent_bigrams = bigram_counts.filter(is_frequent)
    for word_col, total_col in (
        ("first_word", "n_starting"),
        ("second_word", "n_ending"),
    ):
        word_stats = bigram_counts.groupBy(word_col).agg(
            F.sum("count").alias(total_col), F.count_if(is_frequent).alias("uses")
        )
        totals, hot_keys = checkpoint_counts(
            word_stats.filter("uses > 0"), [word_col], "uses"
        )
        frequent_bigrams = hot_keys.join(
            frequent_bigrams, totals.drop("uses"), [word_col]
        )
    lift = (F.col("count") / F.col("n_starting")) * (
        F.lit(n_bigrams) / F.col("n_ending")
    )
    return frequent_bigrams.select(
        "first_word", "second_word", "count", lift.alias("lift")
    )


def frequent_word_pairs(lines: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Return word pairs that co-occur in at least two lines and at least ``1 / support_denominator`` of lines.

    A pair cannot be more frequent than either of its words, so infrequent words are removed first
    (Apriori pruning). This loses no frequent pairs and greatly shrinks even very long lines.
    """
    n_lines = lines.filter(F.col("line").rlike(WORD_PATTERN)).count()
    is_frequent = F.col("n_lines") >= max(2, -(-n_lines // support_denominator))
    line_words = lines.select(
        "line_id", F.explode(F.array_distinct(words("line"))).alias("word")
    )
    vocabulary = checkpoint(
        count_by_key(line_words, ["word"], "n_lines")
        .filter(is_frequent)
        .select(F.monotonically_increasing_id().alias("id"), "word", "n_lines")
    )

    baskets = (
        join_lookup(line_words, vocabulary.select("word", "id"), ["word"], "drop")
        .groupBy("line_id")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    basket_counts = count_by_key(baskets, ["ids"], "n_lines")
    pair_counts = sum_by_key(
        list_pairs(basket_counts, "ids"), ["left", "right"], "n_lines", "n_lines"
    )
    frequent_pairs = checkpoint(pair_counts.filter(is_frequent))
    for side in ("left", "right"):
        frequent_pairs = join_lookup(
            frequent_pairs,
            vocabulary.toDF(side, f"{side}_word", f"{side}_lines"),
            [side],
            "drop",
        )
    jaccard = F.col("n_lines") / (
        F.col("left_lines") + F.col("right_lines") - F.col("n_lines")
    )
    scored_pairs = frequent_pairs.select(
        "left_word", "right_word", "n_lines", jaccard.alias("jaccard")
    )
    return canonical_pairs(
        scored_pairs, "left_word", "right_word", ["word_a", "word_b"]
    )
