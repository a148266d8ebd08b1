"""Grouped sums, latest rows and exact order statistics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: Column | str,
    output_col: str = "total",
) -> DataFrame:
    """Compute a 64-bit sum per key, with partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(F.sum(value_col).alias(output_col))


def count_by_key(
    df: DataFrame, keys: Sequence[str], output_col: str = "count"
) -> DataFrame:
    """Count rows per key, with partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_cols``. Nulls sort lowest."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    **ranks: Callable[[Column], Column]
) -> DataFrame:
    """Return each group's row count ``n`` and its values at the given ranks in ascending order.

    Each keyword names an output column and maps ``n`` to a 1-based rank; fractional ranks are
    rounded up. Only each group's histogram is sorted, so the cost per group depends on its number
    of distinct values rather than its row count.
    """
    histogram = count_by_key(df, [*group_cols, value_col], "_rows")
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = histogram.withColumns(
        {
            "_rank": F.sum("_rows").over(cumulative_window),
            "n": F.sum("_rows").over(group_window),
        }
    )
    agg_exprs = [
        F.min(F.when(F.col("_rank") >= rank_fn(F.col("n")), F.col(value_col))).alias(
            name
        )
        for name, rank_fn in ranks.items()
    ]
    return ranked.groupBy(*group_cols, "n").agg(*agg_exprs)
