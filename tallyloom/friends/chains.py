"""Prune trees and contract chains in an undirected graph, which would otherwise cost one Spark step per edge.

Edges run from ``src`` to ``dst``, in both directions. An *endpoint distance* puts ``id`` ``length`` hops from ``end``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.graph import FriendGraph
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.joins import HotKeys, Lookup, join_lookup
from tallyloom.workspace import scratch_table, scratch_table_and_measure


@dataclass(frozen=True)
class Skeleton:
    """The edges left after pruning trees (``links``) and the endpoint distances of their ``chains``.

    ``trees`` holds endpoint distances for pruned vertices, outermost first; each refers to the graph left at that point.
    """

    links: DataFrame
    chains: DataFrame
    trees: list[DataFrame]


def strip_trees(graph: FriendGraph, pinned: int | None = None) -> Skeleton:
    """Prune leaves and the chains leading to them until no leaves remain. ``pinned`` is never removed.

    Each pass at least halves the number of leaves and finds its chains in a logarithmic number of steps.
    """
    edges, trees = graph.links, []
    while True:
        neighbor_stats = edges.groupBy(F.col("src").alias("id")).agg(
            F.count("*").alias("degree"),
            F.min("dst").alias("low"),
            F.max("dst").alias("high"),
        )
        low_degree, n_leaves = scratch_table_and_measure(
            neighbor_stats.filter(
                (F.col("degree") <= 2) & ~F.col("id").eqNullSafe(pinned)
            ),
            F.count_if(F.col("degree") == 1),
        )
        chains = _find_chain_endpoints(low_degree.filter("degree = 2"), graph.hubs)
        if not n_leaves:
            return Skeleton(edges, chains, trees)
        leaves = low_degree.filter("degree = 1").selectExpr(
            "id", "low AS end", "1 AS length"
        )
        paths_to_leaves = graph.hubs.join(
            chains,
            never_broadcast(leaves.selectExpr("id AS end")),
            ["end"],
            "left_semi",
        )
        dangling_chains = scratch_table(
            chains.join(never_broadcast(paths_to_leaves), "id", "left_semi")
        )
        trees += [leaves, dangling_chains]
        edges = scratch_table(exclude_people(edges, leaves.union(dangling_chains)))


def exclude_people(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Drop edges whose source or destination matches an ``id`` in ``vertices``."""
    excluded = Lookup.of(vertices.selectExpr("id", "true AS is_gone").distinct())
    for endpoint in ("src", "dst"):
        flagged = join_lookup(
            edges.withColumn("id", F.col(endpoint)), excluded, ["id"], "keep"
        )
        edges = flagged.filter("is_gone IS NULL").select("src", "dst")
    return edges


def _find_chain_endpoints(chain_vertices: DataFrame, hubs: HotKeys) -> DataFrame:
    """Find the distance from each degree-2 vertex to both endpoints of its chain by pointer jumping.

    A path leaves ``id`` through ``first`` and reaches ``end`` from ``last``. Each iteration appends the path that
    continues from there, doubling its length. Vertices on a cycle never reach an endpoint and are omitted.
    """
    paths = chain_vertices.selectExpr(
        "id", "explode(array(low, high)) AS first"
    ).selectExpr("id", "first", "id AS last", "first AS end", "1 AS length")
    prev_n_extended = None
    while True:
        next_paths = paths.toDF(
            "end", "next_first", "next_last", "next_end", "next_length"
        )
        joined = hubs.join(paths, never_broadcast(next_paths), ["end"], "left").filter(
            "next_first IS DISTINCT FROM last"
        )
        extended = joined.selectExpr(
            "id",
            "first",
            "coalesce(next_last, last) AS last",
            "coalesce(next_end, end) AS end",
            "length + coalesce(next_length, 0) AS length",
            "next_end IS NOT NULL AS moved",
        )
        materialized, n_extended = scratch_table_and_measure(
            extended, F.count_if("moved")
        )
        if n_extended in (0, prev_n_extended):
            return materialized.filter("NOT moved").select("id", "end", "length")
        paths = materialized.drop("moved")
        prev_n_extended = n_extended
