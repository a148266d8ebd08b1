"""Single-pass approximate aggregations that shuffle compact sketches instead of the full vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_start
from tallyloom.operators.records import tokenize

# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 128


def approx_vocabulary_size(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Return exact word totals and approximate distinct counts per folder and month, per folder and overall.

    The HyperLogLog sketches have ``2 ** precision`` registers; 14 gives a standard error of 0.8%.
    """
    occurrences = tokenize(
        lines.select("folder", month_start("arrived_at").alias("month_start"), "line")
    )
    monthly_sketches = occurrences.groupBy("folder", "month_start").agg(
        F.count("*").alias("n_words"),
        F.hll_sketch_agg(F.xxhash64("word"), precision).alias("sketch"),
    )
    grain = F.array(F.lit("month"), F.lit("folder"), F.lit("all"))[
        F.bit_count(F.grouping_id())
    ]
    rolled_up = monthly_sketches.rollup("folder", "month_start").agg(
        grain.alias("grain"),
        F.sum("n_words").alias("n_words"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_words"),
    )
    return rolled_up.select(
        "grain", "folder", "month_start", "n_words", "distinct_words"
    )


def approx_frequent_words(
    lines: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return all words with a relative frequency of at least ``1 / support_denominator``, with estimated counts.

    Words below half that threshold are never reported, and the count error is at most half the threshold times
    ``n_words``. The frequent-items sketch guarantees these bounds regardless of row order.
    """
    max_items_tracked = 10 * support_denominator
    occurrences = tokenize(
        lines.select("line", (F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
    )
    partial_sketches = occurrences.groupBy("group").agg(
        F.count("*").alias("n_words"),
        F.expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
    )
    # Group by a constant: without a key, an empty partition produces an empty merge, which fails in Spark.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("n_words").alias("n_words"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    top_items = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * support_denominator}))", "n_words"
    )
    # The sketch never underestimates, so the threshold needs no error margin.
    return top_items.toDF("word", "estimated_count", "n_words").filter(
        F.col("estimated_count") * support_denominator >= F.col("n_words")
    )
