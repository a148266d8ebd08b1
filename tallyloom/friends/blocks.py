"""Block-partitioned friend graph for iterative algorithms that send many values along every edge.

A block's edges and state stay in their partition. In each step, a block sends every other block one message of
compressed arrays, which is several times smaller than a row per value or edge. The number of blocks scales
with the graph. RDDs are used because a DataFrame loses its partitioning information in a Python function.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from tallyloom.workspace import shared_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PackedArrays = list[tuple[str, tuple[int, ...], bytes]]
Block = dict[str, Any]

_ROWS_PER_BLOCK = 200_000
_STEPS_PER_CHECKPOINT = 8


class GraphBlocks:
    """Context manager for message passing between blocks. Materialize any results before it exits.

    ``vertices`` has an ``id`` and a fixed-length integer array, ``facts``. ``routes`` are edges from ``src`` to
    ``dst``. ``start`` initializes a block's state from its ascending ids and their ``facts``. Each block also
    stores its block id as ``address``, its packed vertex ids as ``members`` and their outgoing ``routes``.

    To co-locate vertices, give them the same partition key, ``home``; edges then need ``src_home`` and ``dst_home``.
    """

    def __init__(
        self,
        vertices: DataFrame,
        routes: DataFrame,
        start: Callable[[np.ndarray, np.ndarray], Block],
    ):
        self.spark = vertices.sparkSession
        shared_folder(self.spark)
        min_blocks = math.ceil((vertices.count() + routes.count()) / _ROWS_PER_BLOCK)
        self.n_blocks = max(min_blocks, self.spark.sparkContext.defaultParallelism)
        self.n_steps = 0
        if "home" not in vertices.columns:
            vertices = vertices.selectExpr("*", "id AS home")
            routes = routes.selectExpr("*", "src AS src_home", "dst AS dst_home")

        def block_id_expr(column: str) -> str:
            return f"int(pmod(xxhash64({column}), {self.n_blocks}))"

        vertex_rows = vertices.selectExpr(
            f"{block_id_expr('home')} AS block", "id AS src", "facts"
        )
        edge_rows = routes.selectExpr(
            f"{block_id_expr('src_home')} AS block",
            "src",
            "dst",
            f"{block_id_expr('dst_home')} AS address",
        )
        grouped = vertex_rows.unionByName(
            edge_rows, allowMissingColumns=True
        ).repartitionById(self.n_blocks, "block")
        serialized = grouped.groupBy("block").applyInArrow(
            lambda table: _build_block(table, start), "block int, content binary"
        )
        partitioned = serialized.rdd.map(
            lambda row: (row.block, cloudpickle.loads(row.content))
        ).partitionBy(self.n_blocks)
        self.blocks: RDD = partitioned.persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> "GraphBlocks":
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.unpersist()

    def step(
        self,
        send: Callable[[Block], Iterable[tuple[int, PackedArrays]]],
        receive: Callable[[Block, list[PackedArrays]], Block],
        metric_fn: Callable[[Block], Any] = lambda block: None,
    ) -> list:
        """Run one superstep: exchange messages, update block states and return one metric per block."""

        def apply_messages(
            items: Iterable[tuple[int, Block | PackedArrays]],
        ) -> Iterator[tuple[int, Block]]:
            blocks, messages = {}, {}
            for block_id, item in items:
                if isinstance(item, dict):
                    blocks[block_id] = item
                else:
                    messages.setdefault(block_id, []).append(item)
            for block_id, block in blocks.items():
                # Sort messages so that sums are deterministic when a lost block is recomputed.
                yield block_id, block | receive(
                    block, sorted(messages.get(block_id, []))
                )

        previous_blocks = self.blocks
        outgoing = previous_blocks.values().flatMap(send).partitionBy(self.n_blocks)
        # Both RDDs are co-partitioned, so their union needs no extra shuffle.
        combined = previous_blocks.union(outgoing).partitionBy(self.n_blocks)
        self.blocks = combined.mapPartitions(
            apply_messages, preservesPartitioning=True
        ).persist(StorageLevel.MEMORY_AND_DISK)
        self.n_steps += 1
        if self.n_steps % _STEPS_PER_CHECKPOINT == 0:
            self.blocks.checkpoint()
        try:
            return self.measure(metric_fn)
        finally:
            previous_blocks.unpersist()

    def measure(self, metric_fn: Callable[[Block], Any]) -> list:
        """Compute one small value per block and collect the results to the driver."""
        return self.blocks.values().map(metric_fn).collect()

    def rows(
        self, get_columns: Callable[[Block], list[np.ndarray]], schema: str
    ) -> DataFrame:
        """Build a DataFrame from the columns extracted from each block; a matrix becomes an array column."""
        packed = self.blocks.values().map(
            lambda block: (cloudpickle.dumps(pack_arrays(*get_columns(block))),)
        )
        names = [field.split()[0] for field in schema.split(", ")]

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for payload in batch["parcel"]:
                    yield pa.record_batch(
                        list(
                            map(_to_arrow, unpack(cloudpickle.loads(payload.as_py())))
                        ),
                        names,
                    )

        return self.spark.createDataFrame(packed, "parcel binary").mapInArrow(
            unpack_batches, schema
        )


def pack_arrays(*arrays: np.ndarray) -> PackedArrays:
    """Compress arrays losslessly, first grouping bytes of equal significance to improve compression."""
    byte_planes = (
        np.ascontiguousarray(array).reshape(-1, 1).view(np.uint8).T.tobytes()
        for array in arrays
    )
    return [
        (array.dtype.str, array.shape, pa.compress(content, "zstd", asbytes=True))
        for array, content in zip(arrays, byte_planes, strict=True)
    ]


def unpack(parcel: PackedArrays) -> list[np.ndarray]:
    """Decompress arrays packed by ``pack_arrays``."""
    arrays = []
    for dtype, shape, content in parcel:
        itemsize = np.dtype(dtype).itemsize
        size = math.prod(shape)
        byte_planes = np.frombuffer(
            pa.decompress(content, itemsize * size, "zstd"), np.uint8
        ).reshape(itemsize, size)
        arrays.append(np.stack(byte_planes, axis=1).view(dtype).reshape(shape))
    return arrays


def routes_by_block(block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each destination block's id, source indices into ``members``, and ascending destination ids."""
    dst_blocks, src_indices, dst_ids = unpack(block["routes"])
    for start, stop in pairwise([*run_starts(dst_blocks), len(dst_blocks)]):
        yield int(dst_blocks[start]), src_indices[start:stop], dst_ids[start:stop]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def _build_block(
    table: pa.Table, start: Callable[[np.ndarray, np.ndarray], Block]
) -> pa.Table:
    vertices = table.filter(table["dst"].is_null()).sort_by("src")
    edges = table.filter(table["dst"].is_valid()).sort_by(
        [(name, "ascending") for name in ("address", "dst", "src")]
    )
    vertex_ids = vertices["src"].to_numpy()
    attributes = (
        vertices["facts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vertex_ids), -1)
    )
    src_indices = np.searchsorted(vertex_ids, edges["src"].to_numpy()).astype(np.int32)
    block = {
        "address": table["block"][0].as_py(),
        "members": pack_arrays(vertex_ids),
        "routes": pack_arrays(
            edges["address"].to_numpy(), src_indices, edges["dst"].to_numpy()
        ),
    }
    return pa.table(
        {
            "block": table["block"][:1],
            "content": [cloudpickle.dumps(block | start(vertex_ids, attributes))],
        }
    )


def _to_arrow(column: np.ndarray) -> pa.Array:
    if column.ndim == 1:
        return pa.array(column)
    return pa.ListArray.from_arrays(
        np.arange(len(column) + 1, dtype=np.int32) * column.shape[1], column.ravel()
    )
