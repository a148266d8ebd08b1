"""Broadcast join decisions based on measured rather than estimated sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.settings import BROADCAST_BYTES

# Per-row memory overhead in a broadcast hash table.
_ROW_OVERHEAD_BYTES = 64


def size_in_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the in-memory broadcast size of ``columns``."""
    row_bytes = F.octet_length(F.struct(*columns).cast("string")) + _ROW_OVERHEAD_BYTES
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a table of ``n_bytes`` is within the broadcast threshold."""
    return n_bytes <= BROADCAST_BYTES.of(spark)


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join.

    By default Spark estimates from compressed file sizes, but id columns can be 30 times larger in memory.
    """
    return rows.hint("merge")


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], key_bytes: int
) -> DataFrame:
    """Prefilter a large table for a join with a batch whose join keys total ``key_bytes``.

    If the keys are small enough to broadcast, a semi join filters the scan so only matching rows are shuffled.
    """
    if fits_broadcast(table.sparkSession, key_bytes):
        table = table.join(F.broadcast(batch.select(*keys)), list(keys), "left_semi")
    return never_broadcast(table)
