"""Shortest-path distances and reach in the undirected friend graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.chains import Skeleton, strip_trees, exclude_people
from tallyloom.friends.graph import FriendGraph
from tallyloom.friends.lists import symmetrize_pairs
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.workspace import checkpoint, checkpoint_and_measure, scratch_table


def degrees_of_separation(graph: FriendGraph) -> DataFrame:
    """Return each person's minimum ``hops`` to the highest-degree person, and the next hop on the path, ``via``.

    Ties go to the smallest name. Both columns are null for people who are unreachable from the source.
    The search runs with trees pruned and chains contracted to weighted edges; their distances are filled in afterward.
    """
    vertices = graph.people.join(graph.degrees(), "id", "left")
    highest_degree = vertices.orderBy(F.desc_nulls_last("degree"), "id").limit(1)
    source, source_id = checkpoint_and_measure(
        highest_degree.selectExpr("id", "0 AS hops"), F.min("id")
    )
    skeleton = strip_trees(graph, pinned=source_id)

    distances = _compute_junction_hops(graph, skeleton, source)
    for endpoint_distances in [skeleton.chains, *reversed(skeleton.trees)]:
        candidates = graph.hubs.join(
            endpoint_distances, never_broadcast(distances.toDF("end", "hops")), ["end"]
        )
        distances = distances.union(
            scratch_table(
                candidates.groupBy("id").agg(F.expr("min(hops + length) AS hops"))
            )
        )

    neighbors = graph.hubs.join(
        graph.links, never_broadcast(distances.toDF("src", "hops")), ["src"]
    )
    nearest = neighbors.groupBy("dst").agg(
        F.min(F.struct("hops", "src")).alias("nearest")
    )
    next_hops = nearest.filter(F.col("dst") != F.lit(source_id)).selectExpr(
        "dst", "nearest.hops + 1", "nearest.src"
    )
    paths = scratch_table(
        source.selectExpr("*", "CAST(NULL AS bigint) AS via").union(next_hops)
    )
    return graph.named(graph.name_column(paths, "via"))


def _compute_junction_hops(
    graph: FriendGraph, skeleton: Skeleton, source: DataFrame
) -> DataFrame:
    """Compute ``hops`` for every reachable junction by propagating improved distances until convergence."""
    contracted_edges = skeleton.chains.groupBy("id").agg(
        F.min("end").alias("src"),
        F.max("end").alias("dst"),
        F.sum("length").cast("int").alias("length"),
    )
    unit_edges = exclude_people(skeleton.links, skeleton.chains).withColumn(
        "length", F.lit(1)
    )
    state = source.withColumn("improved", F.lit(True))
    n_improved = 1
    with graph.messaging(
        unit_edges.union(
            symmetrize_pairs(contracted_edges.drop("id").distinct(), "src", "dst")
        )
    ) as send:
        while n_improved:
            candidates = send(state.filter("improved")).selectExpr(
                "id", "hops + length AS offer"
            )
            next_state = (
                candidates.unionByName(state, allowMissingColumns=True)
                .groupBy("id")
                .agg(
                    F.expr("least(min(offer), min(hops)) AS hops"),
                    F.expr("min(hops) IS NULL OR min(offer) < min(hops) AS improved"),
                )
            )
            state, n_improved = checkpoint_and_measure(
                next_state, F.count_if("improved")
            )
    return scratch_table(state.drop("improved"))


def approx_friend_reach(graph: FriendGraph, precision: int = 11) -> DataFrame:
    """Return each person's ``degree`` and estimated counts of people within two and three hops, self included.

    Neighborhoods are sent as HyperLogLog sketches of at most ``2 ** precision`` bytes (Boldi, Rosa and
    Vigna, 2011), so the cost per edge is fixed. A precision of 11 gives a standard error of 2.3%.
    """
    edges = graph.links_and_loops()
    one_hop_sketches = edges.groupBy(F.col("src").alias("id")).agg(
        F.hll_sketch_agg("dst", precision).alias("seen")
    )
    merged_sketch = F.hll_union_agg("seen")
    with graph.messaging(edges) as send:
        two_hop_sketches = checkpoint(
            send(one_hop_sketches).groupBy("id").agg(merged_sketch.alias("seen"))
        )
        own_estimate = F.when(
            F.col("src") == F.col("id"), F.hll_sketch_estimate("seen")
        )
        reach = (
            send(two_hop_sketches)
            .groupBy("id")
            .agg(
                (F.count("*") - 1).alias("degree"),
                F.max(own_estimate).alias("reach_2"),
                F.hll_sketch_estimate(merged_sketch).alias("reach_3"),
            )
        )
        return graph.named(checkpoint(reach))
