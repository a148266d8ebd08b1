"""Sum aggregation for long, high-cardinality composite keys, such as pairs of names.

Map-side aggregation barely reduces such data, and a row-based shuffle serializes every key in full. Instead,
each task shuffles compressed columnar blocks, in which a repeated name takes only a few bits.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.settings import TASK_ROWS, task_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One salt bucket per this many partitions clusters rows by their first key while bounding a hot key's task size.
_PARTS_PER_SPREAD = 64
# Minimum partition size as a fraction of a full task, to avoid over-partitioning small tables.
_MIN_TASK_FRACTION = 1 / 16


def packed_sums(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Group by ``keys`` and sum all other columns, which must be integers. ``n_rows`` is the estimated row count."""
    spark, keys, columns = df.sparkSession, list(keys), df.columns
    rows_per_task = TASK_ROWS.of(spark)
    n_partitions = max(
        1,
        min(
            task_count(spark, n_rows),
            math.ceil(n_rows / (rows_per_task * _MIN_TASK_FRACTION)),
        ),
    )
    salt = F.pmod(F.hash(*keys), math.ceil(n_partitions / _PARTS_PER_SPREAD))

    def serialize_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_tables(
            rows_per_task, (pa.Table.from_batches([batch]) for batch in batches)
        ):
            yield from _serialize_partitions(_summed(table, ["_part", *keys]))

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = (
            pq.ParquetFile(payload.as_buffer())
            for batch in batches
            for payload in batch["parcel"]
        )
        totals = []
        for table in _rebatch_tables(
            2 * rows_per_task, (reader.read(use_threads=False) for reader in readers)
        ):
            totals = [_summed(pa.concat_tables([*totals, table]), keys)]
        for table in totals:
            yield from table.select(columns).to_batches(10_000)

    tagged_df = df.withColumn("_part", F.pmod(F.hash(keys[0], salt), n_partitions))
    serialized_df = tagged_df.mapInArrow(
        serialize_partial_sums, "_part int, parcel binary"
    )
    return serialized_df.repartitionById(n_partitions, F.col("_part")).mapInArrow(
        merge_sums, df.schema.toNullable()
    )


def _rebatch_tables(min_rows: int, tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate tables into batches of at least ``min_rows`` rows; only the last batch may be smaller."""
    buffered, n_buffered = [], 0
    for table in tables:
        buffered.append(table)
        n_buffered += len(table)
        if n_buffered >= min_rows:
            yield pa.concat_tables(buffered)
            buffered, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_tables(buffered)


def _summed(table: pa.Table, keys: list[str]) -> pa.Table:
    """Sum by key, clustering rows with equal leading keys for better compression."""
    value_cols = [name for name in table.column_names if name not in keys]
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_cols]
    )
    sums = pa.table(
        [sums[name if name in keys else f"{name}_sum"] for name in table.column_names],
        schema=table.schema,
    )
    codes = [
        sums[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for key in reversed(keys)
    ]
    return sums.take(np.lexsort(codes))


def _serialize_partitions(table: pa.Table) -> Iterator[pa.RecordBatch]:
    partition_ids = table["_part"].to_numpy()
    data = table.drop_columns("_part")
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(partition_ids, prepend=-1)), len(partition_ids)]
    ):
        sink = pa.BufferOutputStream()
        pq.write_table(
            data[start:stop],
            sink,
            compression="zstd",
            write_statistics=False,
            store_schema=False,
        )
        yield pa.record_batch(
            [partition_ids[start : start + 1], [sink.getvalue().to_pybytes()]],
            ["_part", "parcel"],
        )
