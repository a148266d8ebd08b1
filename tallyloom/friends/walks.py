"""Random walk metrics on the directed friend graph."""

from functools import partial
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.friends import reverse_push
from tallyloom.friends.blocks import GraphBlocks, unpack
from tallyloom.friends.graph import FriendGraph, SendMessages
from tallyloom.friends.lists import symmetrize_pairs
from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.workspace import checkpoint, checkpoint_and_measure, scratch_table

DAMPING = 0.85

_STEPS_PER_BLOCK = 5
# Pruning converged targets is only worthwhile when the state is large and few rows are still active.
_MIN_ROWS_TO_RETIRE = 50_000
_MAX_ACTIVE_FRACTION = 0.15
# Pruning broadcasts the active targets, so their number must be capped.
_MAX_ACTIVE_ROWS = 2_000_000


def influence(
    graph: FriendGraph, damping: float = DAMPING, tolerance: float = 0.01
) -> DataFrame:
    """Return each person's PageRank (``influence``, within a relative ``tolerance``) and in-degree (``n_listed_by``).

    PageRank is proportional to the expected visit count when one walk starts from every person, so dangling
    vertices (people who list nobody) need no special handling.
    """
    visits = _expected_visits(graph, damping, tolerance)
    ranks = visits.select(
        "id",
        (F.col("visits") / visits.agg(F.sum("visits")).scalar()).alias("influence"),
    )
    in_degrees = count_by_key(graph.links, ["dst"], "n_listed_by").withColumnRenamed(
        "dst", "id"
    )
    return graph.named(ranks.join(in_degrees, "id", "left")).fillna(0)


def random_walk_recommendations(
    graph: FriendGraph,
    min_closeness: float = 0.03,
    tolerance: float = 0.0095,
    damping: float = DAMPING,
) -> DataFrame:
    """Recommend new friends for each person using personalised PageRank.

    A walk from the person continues with probability ``damping`` and is discarded at a dangling vertex.
    ``closeness`` is the probability that it ends at the candidate, accurate to within ``tolerance``.
    Returns pairs with an estimate of at least ``min_closeness``, unless either person lists the other.
    """
    if min_closeness <= tolerance:
        raise ValueError(
            "min_closeness must exceed the tolerance, or every pair would qualify"
        )
    min_visits = (min_closeness - tolerance) / (1 - damping)
    visits = _estimate_target_visits(
        graph, damping, 2 * tolerance / damping, min_visits
    )
    # The estimated visits give a lower bound at most twice the tolerance below the true closeness.
    estimates = visits.select(
        F.col("id").alias("src"),
        F.col("target").alias("dst"),
        ((1 - damping) * F.col("visits") + tolerance).alias("closeness"),
    )
    candidates = estimates.filter(
        (F.col("closeness") >= min_closeness) & (F.col("src") != F.col("dst"))
    )
    existing_edges = never_broadcast(symmetrize_pairs(graph.links, "src", "dst"))
    recommendations = checkpoint(
        candidates.join(existing_edges, ["src", "dst"], "left_anti")
    )
    # Closeness sums to at most 1 per person, so only the candidate join key can be skewed.
    with_names = graph.name_column(recommendations, "dst").toDF(
        "id", "candidate", "closeness"
    )
    return graph.people.join(with_names, "id").drop("id")


def _expected_visits(graph: FriendGraph, damping: float, tolerance: float) -> DataFrame:
    """Iterate in blocks of steps until all normalised ``visits`` are guaranteed to be within the tolerance.

    The exact visit counts are the first block's result, ``base``, propagated indefinitely. The error is the last
    block's delta propagated in the same way, so the minimum and maximum of delta / base bound the relative error.
    """
    # Zero-probability self-loops keep vertices with no incoming edges in the result.
    self_loops = graph.people.selectExpr("id AS src", "id AS dst", "0D AS chance")
    with graph.messaging(graph.walk_steps().unionByName(self_loops)) as send:
        initial = graph.people.selectExpr("id", "1D AS visits")
        base = _propagate_visits(
            initial, send, damping, _STEPS_PER_BLOCK - 1
        ).withColumnRenamed("visits", "base")
        state = checkpoint(
            base.withColumn("visits", F.col("base") / (1 - damping**_STEPS_PER_BLOCK))
        )
        while True:
            updated = _propagate_visits(
                state.select("id", "visits"), send, damping, _STEPS_PER_BLOCK
            )
            previous = state.selectExpr("id", "base", "visits AS earlier")
            grouped = previous.unionByName(updated, allowMissingColumns=True).groupBy(
                "id"
            )
            merged = grouped.agg(
                *(F.max(name).alias(name) for name in ("base", "earlier", "visits"))
            )
            relative_delta = (F.col("visits") - F.col("earlier")) / F.col("base")
            state, min_delta, max_delta = checkpoint_and_measure(
                merged, F.min(relative_delta), F.max(relative_delta)
            )
            if min_delta is None or 1 - min(min_delta, 0) <= (1 + tolerance) * (
                1 - max(max_delta, 0)
            ):
                return state.select("id", "visits")


def _propagate_visits(
    visits: DataFrame, send: SendMessages, damping: float, n_steps: int
) -> DataFrame:
    visits_expr = (1 + damping * F.sum(F.col("chance") * F.col("visits"))).alias(
        "visits"
    )
    for _ in range(n_steps):
        visits = send(visits).groupBy("id").agg(visits_expr)
    return visits


def _estimate_target_visits(
    graph: FriendGraph, damping: float, max_pending: float, min_visits: float
) -> DataFrame:
    """Return lower bounds on the expected ``visits`` from ``id`` to ``target``, dropping those below ``min_visits``.

    Visits propagate backwards from every target (reverse push; Andersen et al., 2007). A target has converged
    once none of its residuals exceeds ``max_pending``, which bounds both the error and the work per edge.
    Only pushed residuals are shuffled, and converged targets are pruned from later iterations.
    """
    people = graph.people.join(graph.degrees(), "id", "left").selectExpr(
        "id", "array(coalesce(degree, 0)) AS facts"
    )
    receive = partial(
        reverse_push.receive,
        damping=damping,
        max_pending=max_pending,
        min_visits=min_visits,
    )
    active_targets = None
    with GraphBlocks(
        people, graph.links.selectExpr("dst AS src", "src AS dst"), reverse_push.start
    ) as blocks:
        while True:
            send = partial(reverse_push.send, busy=active_targets)
            counts = blocks.step(
                send, partial(receive, busy=active_targets), itemgetter("counts")
            )
            n_rows, n_active = np.sum([(0, 0), *counts], axis=0)
            if not n_active:
                break
            if n_active <= _MAX_ACTIVE_ROWS and n_rows >= max(
                _MIN_ROWS_TO_RETIRE, n_active / _MAX_ACTIVE_FRACTION
            ):
                targets = np.concatenate(
                    [
                        unpack(payload)[0]
                        for payload in blocks.measure(itemgetter("busy"))
                    ]
                )
                active_targets = blocks.spark.sparkContext.broadcast(np.unique(targets))
        extract_visits = partial(reverse_push.found_visits, min_visits=min_visits)
        return scratch_table(
            blocks.rows(extract_visits, "id bigint, target bigint, visits double")
        )
