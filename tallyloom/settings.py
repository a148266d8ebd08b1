"""Tuning thresholds, read from the Spark session so that ``--conf`` can override them.

They only affect how work is distributed, never the results.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup table to broadcast.
BROADCAST_BYTES = Setting("spark.tallyloom.broadcastBytes", 64 * 1024 * 1024)
# A join key with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_ROWS = Setting("spark.tallyloom.hotKeyRows", 50_000)
# A list with more items than this is split into tiles before pair generation.
TILE_ITEMS = Setting("spark.tallyloom.tileItems", 128)
# A friend list with more names than this is exploded into pairs only if those pairs are the output.
LONG_LIST_ITEMS = Setting("spark.tallyloom.longListItems", 4096)
# Target row count per sort or aggregation task, so that the rows fit in memory.
TASK_ROWS = Setting("spark.tallyloom.taskRows", 1_000_000)


def task_count(spark: SparkSession, n_rows: float = 0) -> int:
    """Return a task count, scaled to ``n_rows``, for work whose cost Spark cannot estimate from input size."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        n_partitions,
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / TASK_ROWS.of(spark)),
    )


@contextmanager
def overridden(spark: SparkSession, overrides: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override configs for the whole session, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
