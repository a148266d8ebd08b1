"""Graph partitioning that co-locates friends to reduce cross-block edges. Affects performance, never results."""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.blocks import (
    Block,
    GraphBlocks,
    PackedArrays,
    pack_arrays,
    routes_by_block,
    run_starts,
    unpack,
)
from tallyloom.friends.graph import FriendGraph
from tallyloom.operators.aggregates import sum_by_key
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.joins import join_lookup
from tallyloom.workspace import scratch_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LABEL_PROPAGATION_STEPS = 4
_MAX_ROWS_PER_PARTITION = 20_000


def assign_partitions(graph: FriendGraph) -> tuple[DataFrame, DataFrame]:
    """Return the vertices with a ``home`` partition key, and the edges with ``src_home`` and ``dst_home``.

    Runs a few steps of label propagation. Vertices with the same final label share a partition key,
    unless their group would take up too much of a block.
    """
    with GraphBlocks(
        graph.people.selectExpr("id", "array(id) AS facts"), graph.links, _init_labels
    ) as blocks:
        for _ in range(_LABEL_PROPAGATION_STEPS):
            blocks.step(_send_labels, _update_labels)
        labels = scratch_table(
            blocks.rows(_extract_labels, "id bigint, label bigint, n_rows bigint")
        )
    oversized = sum_by_key(labels, ["label"], "n_rows", "crowd").filter(
        F.col("crowd") > _MAX_ROWS_PER_PARTITION
    )
    assignments = join_lookup(labels, oversized, ["label"], "keep").selectExpr(
        "id", "if(crowd IS NULL, label, id) AS home"
    )
    edges = graph.links
    for endpoint in ("src", "dst"):
        edges = graph.hubs.join(
            edges,
            never_broadcast(assignments.toDF(endpoint, f"{endpoint}_home")),
            [endpoint],
        )
    return graph.people.join(never_broadcast(assignments), "id"), scratch_table(edges)


def _init_labels(_members: np.ndarray, labels: np.ndarray) -> Block:
    return {"labels": pack_arrays(labels.ravel())}


def _send_labels(block: Block) -> Iterator[tuple[int, PackedArrays]]:
    (labels,) = unpack(block["labels"])
    for dst_block, senders, receivers in routes_by_block(block):
        yield dst_block, pack_arrays(np.diff(receivers, prepend=0), labels[senders])


def _update_labels(block: Block, messages: list[PackedArrays]) -> Block:
    members, own_labels = unpack(block["members"] + block["labels"])
    incoming = list(map(unpack, messages))
    indices = np.searchsorted(
        members,
        np.concatenate([members, *(np.cumsum(id_deltas) for id_deltas, _ in incoming)]),
    )
    labels, ranks = np.unique(
        np.concatenate([own_labels, *(votes for _, votes in incoming)]),
        return_inverse=True,
    )
    keys, n_votes = np.unique(indices * len(labels) + ranks, return_counts=True)
    keys = keys[np.lexsort((-n_votes, keys // len(labels)))]
    return {
        "labels": pack_arrays(
            labels[keys[run_starts(keys // len(labels))] % len(labels)]
        )
    }


def _extract_labels(block: Block) -> list[np.ndarray]:
    (members, labels), (_, senders, _) = unpack(
        block["members"] + block["labels"]
    ), unpack(block["routes"])
    return [members, labels, np.bincount(senders, minlength=len(members)) + 1]
