"""Sorting, row numbering and running totals that avoid moving a whole table or large group to one task.

Each operator splits the sort order into roughly equal ranges, processes the ranges in parallel,
and propagates one aggregate per range across range boundaries. When no group is large, the per-group
operators use a plain window instead.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.partitions import index_in_partition
from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.joins import HotKeys
from tallyloom.settings import task_count
from tallyloom.workspace import checkpoint, checkpoint_and_measure

Order = Sequence[Column | str]

_RANGE = "_range"
_MAX_QUANTILE_RANGES = 10_000
_ROWS_PER_PART = 20_000_000


def sort_by_key(df: DataFrame, key: str = "key") -> DataFrame:
    """Sort rows globally by a key; strings compare by their UTF-8 bytes."""
    return df.orderBy(key)


def number_rows(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Sort rows globally and assign consecutive row numbers starting at 1."""
    # Break ties by source partition ID so that equal rows can span multiple ranges.
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    sorted_df = (
        tagged_df.repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .drop("_source")
    )
    ranged_df = checkpoint(
        sorted_df.withColumns(
            {_RANGE: F.spark_partition_id(), output_col: index_in_partition()}
        )
    )
    offset = _range_offsets(ranged_df, {output_col: F.lit(1)})[output_col]
    return ranged_df.withColumn(output_col, offset + F.col(output_col) + 1).drop(_RANGE)


def number_repetitive_rows(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Like ``number_rows``, optimized for input that consists mostly of duplicates. The input is scanned once.

    Only the distinct rows are sorted. Their counts determine each one's range of row numbers, and they are
    then expanded into equally sized partitions, however skewed the counts are.
    """
    counts_df, n_rows = checkpoint_and_measure(
        count_by_key(df, df.columns, "_count"), F.sum("_count")
    )
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, (n_rows or 0) // _ROWS_PER_PART
    )
    part_size = (n_rows or 0) // n_partitions + 1
    runs_df = (
        running_totals(counts_df, order_by, _last=F.col("_count"))
        .selectExpr(
            "*",
            f"explode(sequence((_last - _count) DIV {part_size}, (_last - 1) DIV {part_size})) AS _part",
        )
        .withColumn(
            "_first", F.expr(f"greatest(_last - _count, _part * {part_size}) + 1")
        )
        .withColumn("_last", F.expr(f"least(_last, (_part + 1) * {part_size})"))
    )
    # Explode long runs in two steps to bound the array size.
    return (
        runs_df.repartitionById(n_partitions, F.col("_part").cast("int"))
        .sortWithinPartitions("_first")
        .withColumn("_first", F.expr("explode(sequence(_first, _last, 10000))"))
        .select(
            *df.columns,
            F.expr("explode(sequence(_first, least(_last, _first + 9999)))").alias(
                output_col
            ),
        )
    )


def running_totals(df: DataFrame, order_by: Order, **weights: Column) -> DataFrame:
    """Add a column per keyword argument with the running total of its integer weight, including the current row."""
    ranged_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn(_RANGE, F.spark_partition_id())
    )
    offsets = _range_offsets(ranged_df, weights)
    totals = {
        name: offsets[name] + _cumulative_sum(weight, [_RANGE], order_by)
        for name, weight in weights.items()
    }
    return ranged_df.withColumns(totals).drop(_RANGE)


def running_total_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``weight`` within each group, including the current row.

    The sort order must be ascending and its first column numeric. The input is scanned multiple times.
    """
    return running_total_in_parts(df, group_cols, order_by, weight, output_col)[0].drop(
        _RANGE
    )


def running_total_in_parts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weight: Column,
    output_col: str,
    cost: Column | None = None,
    n_tasks: int | None = None,
) -> tuple[DataFrame, list[str]]:
    """Like ``running_total_per_group``, but also return the keys that group the result without a shuffle.

    ``cost`` is a row's cost as a multiple of an ordinary row, for groups that are expensive despite few rows.
    ``n_tasks`` fixes the number of output partitions, for rows that grow much larger downstream.
    """

    def shuffle(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return input_df.repartition(n_tasks, *keys) if n_tasks else input_df

    costs_df = df.groupBy(*group_cols).agg(
        F.sum(F.lit(1) if cost is None else cost).alias("_cost")
    )
    if not HotKeys.from_counts(costs_df, group_cols, "_cost"):
        return shuffle(df, group_cols).withColumn(
            output_col, _cumulative_sum(weight, group_cols, order_by)
        ), list(group_cols)
    ranged_df = _with_quantile_ranges(df, order_by[0], cost, n_tasks)
    part_cols = [*group_cols, _RANGE]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranged_df.groupBy(*part_cols)
        .agg(F.sum(weight).alias("_total"))
        .select(*part_cols, F.sum("_total").over(preceding_window).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    local_sum = _cumulative_sum(weight, part_cols, order_by)
    joined_df = shuffle(ranged_df, part_cols).join(offsets_df, part_cols, "left")
    return (
        joined_df.withColumn(
            output_col, local_sum + F.coalesce("_carried", F.lit(0))
        ).drop("_carried"),
        part_cols,
    )


def next_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    numeric_value: Column,
    output_col: str,
) -> DataFrame:
    """Add the next greater value within the row's group, or null for the greatest.

    Values must be unique within a group, and ``numeric_value`` must increase with them. The input is
    scanned multiple times.
    """
    if not HotKeys.of(df, group_cols):
        return df.withColumn(output_col, _next_value(value_col, group_cols))
    ranged_df = _with_quantile_ranges(df, numeric_value)
    part_cols = [*group_cols, _RANGE]
    next_range_df = (
        ranged_df.groupBy(*part_cols)
        .agg(F.min(value_col).alias("_first"))
        .select(*part_cols, _next_value("_first", group_cols).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    local_next = _next_value(value_col, part_cols)
    joined_df = ranged_df.join(next_range_df, part_cols, "left")
    return joined_df.withColumn(output_col, F.coalesce(local_next, "_carried")).drop(
        _RANGE, "_carried"
    )


def _cumulative_sum(
    weight: Column, group_cols: Sequence[str], order_by: Order
) -> Column:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _next_value(value_col: str, group_cols: Sequence[str]) -> Column:
    return F.lead(value_col).over(Window.partitionBy(*group_cols).orderBy(value_col))


def _range_offsets(
    ranged_df: DataFrame, weights: dict[str, Column]
) -> dict[str, Column]:
    """Return an expression per weight for its sum over preceding ranges. Collects one row per range."""
    sums_df = ranged_df.groupBy(_RANGE).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    sums_by_range = {row[_RANGE]: row for row in sums_df.collect()}
    preceding_sums = [
        sums_by_range.get(index) for index in range(max(sums_by_range, default=0))
    ]
    expressions = {}
    for name in weights:
        offsets = accumulate(
            ((row[name] or 0) if row else 0 for row in preceding_sums), initial=0
        )
        literals = ", ".join(f"{offset}L" for offset in offsets)
        expressions[name] = F.expr(f"array({literals})[{_RANGE}]")
    return expressions


def _with_quantile_ranges(
    df: DataFrame,
    numeric_value: Column | str,
    cost: Column | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Bucket rows by the global quantiles of a numeric column, which bounds the size of a group within a range."""
    n_ranges = max(2, min(n_tasks or task_count(df.sparkSession), _MAX_QUANTILE_RANGES))
    numeric_df = df.withColumn(
        "_number", F.coalesce(numeric_value, F.lit(-math.inf)).cast("double")
    )
    probabilities = [index / n_ranges for index in range(1, n_ranges)]
    weighted_df = (
        numeric_df
        if cost is None
        else numeric_df.select("_number", F.explode(F.sequence(F.lit(1), cost)))
    )
    quantiles = {
        q
        for q in weighted_df.approxQuantile("_number", probabilities, 0.1 / n_ranges)
        if math.isfinite(q)
    }
    splits = [-math.inf, *sorted(quantiles or {0.0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_number", outputCol=_RANGE
    ).transform(numeric_df)
    return bucketed_df.withColumn(_RANGE, F.col(_RANGE).cast("int")).drop("_number")
