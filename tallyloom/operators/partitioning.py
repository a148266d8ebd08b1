"""Helpers to repartition scans with low parallelism and preserve partitioning across iterations."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ADAPTIVE = "spark.sql.adaptive.enabled"


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has at most half that many partitions.

    Use this when rows cost far more to process than to shuffle. Large tables are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


@contextmanager
def keeping_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable adaptive query execution (AQE) so that checkpoints retain their partitioning.

    AQE hides the partitioning keys. It is disabled for the whole session, so hot keys must be salted.
    """
    previous_value = spark.conf.get(_ADAPTIVE)
    spark.conf.set(_ADAPTIVE, False)
    try:
        yield
    finally:
        spark.conf.set(_ADAPTIVE, previous_value)


def merge_totals(
    totals_df: DataFrame, deltas_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add deltas to per-key totals. Both DataFrames must have the same columns.

    If the totals are a previous result checkpointed inside ``keeping_partitions``, only the deltas are shuffled.
    The totals may be filtered between merges, but a filter on a nullable key makes Spark reshuffle them.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in totals_df.columns if name not in keys
    ]
    return (
        totals_df.unionByName(deltas_df.groupBy(*keys).agg(*sum_exprs))
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
