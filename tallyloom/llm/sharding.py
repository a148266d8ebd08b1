"""Partition documents into equal-sized shards of similar documents, using a k-d tree over their metadata."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ordering import running_totals
from tallyloom.workspace import scratch_table, scratch_table_and_measure

# Per-document overhead in a shard: the length prefix.
_HEADER_BYTES = 8


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot``, returned with ``doc_id``, ``size`` and ``text_crc32``.

    Each k-d tree cell is split along its widest dimension at the size-weighted median, until the leaves hold
    ``target_bytes`` or there are ``n_shards`` of them. A cell with an odd number of leaves is split
    proportionally. Every shard is within one document of the mean size, and only narrow rows are shuffled.

    Ties are broken by text checksum and id, so frequent values cause no skew. Nulls sort first in a dimension,
    null text is treated as empty, and duplicate rows each get a slot. Some shards stay empty if there are fewer
    documents than shards or a document exceeds the shard size. Other columns are ignored, and empty input
    returns no rows.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError(
            "Sharding needs a dimension, and a positive number of shards or bytes"
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    points, n_bytes = scratch_table_and_measure(
        docs.select(
            "doc_id",
            (F.length(text_bytes).cast("bigint") + _HEADER_BYTES).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.monotonically_increasing_id().alias("row"),
            *(F.col(name).alias(axis) for name, axis in zip(dimensions, axes)),
        ),
        F.coalesce(F.sum("size"), F.lit(0)),
    )
    n_shards = n_shards or max(1, math.ceil(n_bytes / target_bytes))
    cardinalities = points.agg(*map(_axis_cardinality, axes)).first()

    # A cell is identified by the lowest shard id among its leaves.
    cells = points.withColumns({"shard": F.lit(0), "n_leaves": F.lit(n_shards)})
    for _ in range(max(1, (n_shards - 1).bit_length())):
        cells = _split_cells(cells, axes, cardinalities, n_bytes / n_shards)

    offsets = cells.groupBy("shard").agg(F.min("place").alias("first_place"))
    slot = F.col("place") - F.col("first_place")
    return join_lookup(cells, offsets, ["shard"]).select(
        "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> None:
    """Write all rows to a new Parquet dataset at ``path``, partitioned by ``shard`` and sorted by ``slot``.

    Existing ``shard`` and ``slot`` columns are replaced. See ``assign_shards`` for how rows are assigned.
    """
    # Use materialised row ids as a surrogate key, since doc_id may be null or duplicated.
    keyed = scratch_table(
        docs.select(
            F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")
        )
    )
    axes = {
        f"axis_{index}": F.col("row")[name] for index, name in enumerate(dimensions)
    }
    assignments = assign_shards(
        keyed.withColumns({"text": F.col("row.text"), **axes}),
        list(axes),
        n_shards,
        target_bytes,
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    sharded = (
        keyed.join(never_broadcast(assignments), "doc_id")
        .select(row.alias("row"))
        .select("row.*")
    )
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _axis_cardinality(axis: str) -> Column:
    """Estimate an axis's distinct count. Unlike a range, this works for strings and ignores units and outliers."""
    return F.approx_count_distinct(F.xxhash64(axis))


def _split_cells(
    cells: DataFrame, axes: list[str], cardinalities: Sequence[int], shard_bytes: float
) -> DataFrame:
    """Split all cells of one tree level at their exact weighted medians, using prefix sums over a range sort."""
    widths = (
        F.struct(
            (_axis_cardinality(axis) / max(cardinality, 1)).alias("width"),
            F.lit(-index).alias("preference"),
        )
        for index, (axis, cardinality) in enumerate(zip(axes, cardinalities))
    )
    split_axes = cells.groupBy("shard").agg(
        (-F.array_max(F.array(*widths))["preference"]).alias("widest")
    )
    sort_keys = [
        F.when(F.col("widest") == index, F.col(axis)) for index, axis in enumerate(axes)
    ]
    with_totals = running_totals(
        join_lookup(cells.drop("place"), split_axes, ["shard"]),
        ["shard", *sort_keys, "text_crc32", "doc_id", "row"],
        end=F.col("size"),
        place=F.lit(1),
    )
    # Split points are offsets from the start of the corpus, so rounding errors do not accumulate across levels.
    n_left = F.ceil(F.col("n_leaves") / 2).cast("int")
    is_right = (F.col("n_leaves") > 1) & (
        F.expr("end - size / 2") >= (F.col("shard") + n_left) * shard_bytes
    )
    return with_totals.withColumns(
        {
            "shard": F.col("shard") + F.when(is_right, n_left).otherwise(0),
            "n_leaves": F.when(is_right, F.col("n_leaves") - n_left).otherwise(n_left),
        }
    ).drop("end", "widest")
