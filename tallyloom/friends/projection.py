"""Per-block message passing that sums the vectors of each vertex's neighbours."""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

from tallyloom.friends.blocks import (
    Block,
    PackedArrays,
    pack_arrays,
    routes_by_block,
    run_starts,
    unpack,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def start(_members: np.ndarray, sign_bits: np.ndarray, dimensions: int) -> Block:
    """Initialize vectors to -1 where a sign bit is set and 1 elsewhere, with 64 dimensions per integer."""
    bits = np.unpackbits(
        sign_bits.astype("<i8").view(np.uint8),
        axis=1,
        count=dimensions,
        bitorder="little",
    )
    return {"sums": pack_arrays(1.0 - 2.0 * bits)}


def send(block: Block) -> Iterator[tuple[int, PackedArrays]]:
    """Send one partial sum to each neighbour outside the block, so a hub receives at most one per block."""
    contributions = _degree_scaled_vectors(block)
    for dst_block, senders, receivers in routes_by_block(block):
        if dst_block != block["address"]:
            yield dst_block, pack_arrays(
                *_sums_by_receiver(contributions, senders, receivers)
            )


def receive(block: Block, messages: list[PackedArrays]) -> Block:
    """Sum each vertex's own contribution, those of its local neighbours, and the incoming partial sums."""
    (members,), contributions = unpack(block["members"]), _degree_scaled_vectors(block)
    sums = contributions.astype(np.float64)

    def accumulate(id_deltas: np.ndarray, partial_sums: np.ndarray) -> None:
        sums[np.searchsorted(members, np.cumsum(id_deltas))] += partial_sums

    for dst_block, senders, receivers in routes_by_block(block):
        if dst_block == block["address"]:
            accumulate(*_sums_by_receiver(contributions, senders, receivers))
    for message in messages:
        accumulate(*unpack(message))
    return {"sums": pack_arrays(sums)}


def vectors(block: Block) -> list[np.ndarray]:
    """Return the block's vertex ids and their L2-normalized vectors."""
    members, sums = unpack(block["members"] + block["sums"])
    return [members, _rescale_vectors(sums, 1)]


def _degree_scaled_vectors(block: Block) -> np.ndarray:
    (sums,), (_, senders, _) = unpack(block["sums"]), unpack(block["routes"])
    return _rescale_vectors(sums, 1 / (np.bincount(senders, minlength=len(sums)) + 1))


def _sums_by_receiver(
    contributions: np.ndarray, senders: np.ndarray, receivers: np.ndarray
) -> list[np.ndarray]:
    starts = run_starts(receivers)
    return [
        np.diff(receivers[starts], prepend=0),
        np.add.reduceat(contributions[senders], starts, dtype=np.float64),
    ]


def _rescale_vectors(sums: np.ndarray, target_norms: np.ndarray | float) -> np.ndarray:
    factors = target_norms / np.maximum(np.linalg.norm(sums, axis=1), 1e-30)
    return (sums * factors[:, None]).astype(np.float32)
