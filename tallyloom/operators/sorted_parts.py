"""Distributed sort for partitions too large to sort in one task, such as the rows of a large compressed file."""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.settings import task_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def partition_and_sort(
    df: DataFrame, part_id: Column, n_parts: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Repartition by ``part_id`` and sort within each partition. The input is scanned multiple times.

    Rows are sorted in ranges of bounded size and shuffled as compressed sorted runs. Each output
    partition only has to order its runs and decompress them one at a time.
    """
    n_ranges = task_count(df.sparkSession, df.count())
    # Break ties by row hash so that rows with equal sort keys can span multiple ranges.
    ranged_df = df.withColumn("_part", part_id.cast("int")).repartitionByRange(
        n_ranges, "_part", *order_by, F.hash(*df.columns)
    )
    sorted_df = ranged_df.sortWithinPartitions("_part", *order_by).withColumn(
        "_position", F.monotonically_increasing_id()
    )
    runs_df = sorted_df.mapInArrow(
        _pack_runs, "_part int, _position bigint, run binary"
    )
    ordered_runs_df = runs_df.repartitionById(
        n_parts, F.col("_part")
    ).sortWithinPartitions("_position")
    return ordered_runs_df.mapInArrow(_unpack_runs, df.schema)


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        metadata = batch.select(["_part", "_position"])
        data = batch.drop_columns(["_part", "_position"])
        starts = np.flatnonzero(np.diff(batch["_part"].to_numpy(), prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, data.schema, options=options) as writer:
                writer.write_batch(data[start:stop])
            yield metadata.slice(start, 1).append_column(
                "run", pa.array([sink.getvalue().to_pybytes()])
            )


def _unpack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch["run"]:
            yield from pa.ipc.open_stream(run.as_py())
