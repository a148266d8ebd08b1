"""Per-block reverse push, which propagates random-walk visits backwards from their targets.

A state entry holds a vertex of the block, a target, the ``visits`` estimated so far and the residual, which is
the part not yet pushed. A block stores entries ready to push under ``due`` and the rest under ``held``.
When given, ``busy`` holds the active targets in ascending order; all other targets have converged.
"""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast, cloudpickle

from tallyloom.friends.blocks import (
    Block,
    PackedArrays,
    pack_arrays,
    routes_by_block,
    unpack,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Push slightly below the threshold, so residuals do not keep crossing it one iteration at a time.
_EARLY_PUSH_FACTOR = 0.75
_MESSAGES_PER_BATCH = 2_000_000


def start(members: np.ndarray, degrees: np.ndarray) -> Block:
    """Initialize each vertex as a target with one visit, from the walk that starts there."""
    ones = np.ones(len(members))
    state = np.arange(len(members), dtype=np.int32), members, ones, ones
    return {
        "degrees": pack_arrays(degrees.ravel()),
        "due": pack_arrays(*state),
        "held": pack_arrays(*(column[:0] for column in state)),
    }


def send(block: Block, busy: Broadcast | None) -> Iterator[tuple[int, PackedArrays]]:
    """Push the ``due`` residuals along the edges, as a count per receiver plus the targets and their amounts."""
    indices, targets, _, residuals = unpack(block["due"])
    to_push = np.flatnonzero(_is_active_target(targets, busy))
    if not len(to_push):
        return
    to_push = to_push[np.argsort(indices[to_push], kind="stable")]
    n_due = np.bincount(indices[to_push], minlength=len(unpack(block["members"])[0]))
    end_offsets = np.cumsum(n_due)
    for dst_block, senders, receivers in routes_by_block(block):
        has_due = n_due[senders] > 0
        if has_due.any():
            counts = n_due[senders[has_due]]
            selected = to_push[
                np.arange(counts.sum())
                + np.repeat(end_offsets[senders[has_due]] - np.cumsum(counts), counts)
            ]
            id_deltas = np.diff(receivers[has_due], prepend=0)
            yield dst_block, pack_arrays(
                id_deltas,
                counts.astype(np.int32),
                targets[selected],
                residuals[selected],
            )


def receive(
    block: Block,
    messages: list[PackedArrays],
    busy: Broadcast | None,
    damping: float,
    max_pending: float,
    min_visits: float,
) -> Block:
    """Merge incoming messages into the state, pruning entries of converged targets below ``min_visits``.

    ``counts`` holds the number of entries for active targets and the number of residuals above ``max_pending``.
    """
    (members,), (degrees,) = unpack(block["members"]), unpack(block["degrees"])
    indices, targets, visits, residuals = _state_after_push(block)
    is_active = _is_active_target(targets, busy)
    keep_mask = is_active | (visits >= min_visits)
    chunks = [
        [
            column[keep_mask]
            for column in (indices, targets, visits, residuals * is_active)
        ]
    ]
    n_buffered = 0
    for id_deltas, counts, targets, amounts in map(unpack, messages):
        receivers = np.searchsorted(members, np.cumsum(id_deltas)).astype(np.int32)
        amounts = amounts * np.repeat(1 / degrees[receivers] * damping, counts)
        chunks.append([np.repeat(receivers, counts), targets, amounts, amounts])
        n_buffered += len(targets)
        if n_buffered > _MESSAGES_PER_BATCH:
            chunks = [_summed(chunks, len(members))]
            n_buffered = 0
    state = _summed(chunks, len(members)) if n_buffered else chunks[0]
    _, targets, _, residuals = state
    is_due = residuals > _EARLY_PUSH_FACTOR * max_pending
    exceeds_threshold = residuals > max_pending
    return {
        "due": pack_arrays(*(column[is_due] for column in state)),
        "held": pack_arrays(*(column[~is_due] for column in state)),
        "busy": pack_arrays(np.unique(targets[exceeds_threshold])),
        "counts": (
            len(targets) - int(np.sum(keep_mask & ~is_active)),
            int(exceeds_threshold.sum()),
        ),
    }


def found_visits(block: Block, min_visits: float) -> list[np.ndarray]:
    """Return the vertex id, target and visits of each entry with at least ``min_visits``."""
    indices, targets, visits, _ = _state_after_push(block)
    keep_mask = visits >= min_visits
    return [
        unpack(block["members"])[0][indices[keep_mask]],
        targets[keep_mask],
        visits[keep_mask],
    ]


def _state_after_push(block: Block) -> list[np.ndarray]:
    *pushed, residuals = unpack(block["due"])
    return list(
        map(
            np.concatenate,
            zip(
                unpack(block["held"]), [*pushed, np.zeros_like(residuals)], strict=True
            ),
        )
    )


def _is_active_target(targets: np.ndarray, busy: Broadcast | None) -> np.ndarray:
    if busy is None:
        return np.ones(len(targets), bool)
    return busy.value.take(np.searchsorted(busy.value, targets), mode="clip") == targets


def _summed(chunks: list[list[np.ndarray]], n_members: int) -> list[np.ndarray]:
    indices, targets, *amounts = map(np.concatenate, zip(*chunks, strict=True))
    targets, ranks = np.unique(targets, return_inverse=True)
    keys, group_ids = np.unique(ranks * n_members + indices, return_inverse=True)
    sums = (np.bincount(group_ids, column) for column in amounts)
    return [(keys % n_members).astype(np.int32), targets[keys // n_members], *sums]
