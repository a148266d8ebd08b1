"""Connected components, community detection and k-core decomposition of the undirected friend graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.chains import strip_trees
from tallyloom.friends.graph import FriendGraph, SendMessages
from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.components import component_roots
from tallyloom.operators.joins import checkpoint_counts
from tallyloom.operators.partitioning import merge_totals, keeping_partitions
from tallyloom.workspace import checkpoint, checkpoint_and_measure, scratch_table

_STEPS_PER_CHECKPOINT = 5


def components(graph: FriendGraph) -> DataFrame:
    """Return each person's connected ``component``, identified by the smallest name in it."""
    people_with_roots = graph.people.join(component_roots(graph.links), "id", "left")
    members = checkpoint(
        people_with_roots.selectExpr("person", "coalesce(root, id) AS root")
    )
    groups = members.groupBy("root").agg(
        F.min("person").alias("component"), F.count("*").alias("component_size")
    )
    return _join_group_attributes(members, groups, "root", "component_size")


def communities(graph: FriendGraph, n_steps: int = 10) -> DataFrame:
    """Return each person's ``community`` after ``n_steps`` of synchronous label propagation.

    Each vertex starts with its own name as its label, then adopts the most frequent label among itself and
    its neighbours. Ties are broken by the smallest label, so the result is deterministic.
    """
    labels = graph.people.selectExpr("id", "id AS label")
    top_label = F.min(F.struct(-F.col("votes"), "label"))["label"].alias("label")
    with graph.messaging(graph.links_and_loops()) as send:
        for step in range(1, n_steps + 1):
            labels = (
                count_by_key(send(labels), ["id", "label"], "votes")
                .groupBy("id")
                .agg(top_label)
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == n_steps:
                labels = checkpoint(labels)
    sizes = count_by_key(labels, ["label"], "community_size")
    groups = graph.people.toDF("label", "community").join(sizes, "label")
    return _join_group_attributes(
        graph.named(labels), groups, "label", "community_size"
    )


def core_numbers(graph: FriendGraph) -> DataFrame:
    """Return each person's core number: the largest ``k`` for which they belong to the k-core.

    Trees are stripped first, because they would be peeled one edge at a time. All levels are then peeled
    in parallel. For each vertex and level ``k``, ``support`` counts the edges remaining at that level.
    A vertex with support below ``k`` is removed from the level and notifies its neighbours.
    """
    degrees = checkpoint(graph.degrees())
    edges = strip_trees(graph).links
    for endpoint in ("src", "dst"):
        edges = graph.hubs.join(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    # An edge only counts up to its smaller endpoint degree, so a hub costs no more than its neighbours.
    edges = scratch_table(
        edges.select("src", "dst", F.least("src_degree", "dst_degree").alias("top"))
    )
    levels = edges.select(
        F.col("src").alias("id"), F.explode(F.sequence(F.lit(1), "top")).alias("k")
    )
    state = count_by_key(levels, ["id", "k"], "support")

    unstable_level = F.when(F.col("support") < F.col("k"), F.col("k"))
    converged, active_levels = [], None
    with graph.messaging(edges) as send, keeping_partitions(state.sparkSession):
        while True:
            state, min_k, max_k = checkpoint_and_measure(
                state, F.min(unstable_level), F.max(unstable_level)
            )
            if min_k is None:
                break
            # A level with no removals has converged and can be left out of later iterations.
            if (min_k, max_k) != active_levels:
                active_levels = (min_k, max_k)
                converged.append(state.filter(~F.col("k").between(*active_levels)))
                state = state.filter(F.col("k").between(*active_levels))
            state = _peel(state, send)
    members = reduce(DataFrame.unionByName, converged, state)
    cores = members.groupBy("id").agg(F.max("k").cast("int").alias("core_number"))
    return graph.named(degrees.join(cores, "id", "left").fillna(1)).fillna(0)


def _peel(state: DataFrame, send: SendMessages) -> DataFrame:
    """Remove vertices from the levels where they lack support, and decrement their neighbours' support."""
    has_support = F.col("support") >= F.col("k")
    removed = (
        state.filter(~has_support)
        .groupBy("id")
        .agg(F.min("k").alias("low"), F.max("k").alias("high"))
    )
    decrements = (
        send(removed)
        .filter("low <= top")
        .selectExpr(
            "id", "explode(sequence(low, least(high, top))) AS k", "-1L AS support"
        )
    )
    updated = merge_totals(state.filter(has_support), decrements, ["id", "k"])
    # A negative total is a decrement for a vertex that was already removed from that level.
    return updated.filter(F.col("support") >= 0)


def _join_group_attributes(
    members: DataFrame, groups: DataFrame, key: str, size_column: str
) -> DataFrame:
    groups, hot_keys = checkpoint_counts(groups, [key], size_column)
    return hot_keys.join(members, groups, [key]).drop(key)
