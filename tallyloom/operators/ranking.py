"""Top-N rows per group.

Spark applies a limit on ``row_number`` in every map task before the shuffle, so even a very large group
shuffles only ``n`` rows per task. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 2,
) -> DataFrame:
    """Return the first ``n`` rows of each group in the given order, with a 1-based row number in ``place``."""
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: Column | str,
    tiebreaker_col: str,
    n: int = 2,
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``measure``, breaking ties by ascending ``tiebreaker_col``."""
    return first_n_per_group(df, group_cols, [F.desc(measure), tiebreaker_col], n)
