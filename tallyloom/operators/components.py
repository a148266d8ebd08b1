"""Connected components of a graph with integer ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.joins import HotKeys, checkpoint_counts, join_summary
from tallyloom.workspace import scratch_table, scratch_table_and_measure

# A fixed ordering lets a large cluster keep absorbing its neighbours; periodic reseeding shortens long chains.
_STEPS_PER_ORDERING = 4


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each vertex ``id`` in ``edges`` to a ``root`` that uniquely identifies its component.

    ``edges`` must contain every (``src``, ``dst``) edge in both directions, and is read twice. Each iteration
    contracts every vertex into its minimum neighbour in a pseudo-random order (Bögeholz, Brand and Todor,
    2020). The graph shrinks geometrically, so even a very long chain converges in few iterations.
    """
    contractions, n_edges = [], None
    while n_edges != 0:
        mapping, hot_keys = _min_neighbours(
            edges, seed=len(contractions) // _STEPS_PER_ORDERING
        )
        contractions.append((mapping, hot_keys))
        for endpoint in ("src", "dst"):
            edges = (
                hot_keys.join(edges, mapping.toDF(endpoint, "root"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("root", endpoint)
            )
        # A checkpoint would inherit the joins' size estimate, which grows until query planning stalls.
        edges, n_edges = scratch_table_and_measure(
            edges.filter("src != dst").distinct(), F.count("*")
        )

    roots, _ = contractions.pop()
    for mapping, hot_keys in reversed(contractions):
        resolved = hot_keys.join(
            mapping, never_broadcast(roots.toDF("root", "final")), ["root"], "left"
        )
        roots = resolved.selectExpr("id", "coalesce(final, root) AS root")
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex ``id`` in ``edges`` with the smallest id in its ``component``. Edges are undirected."""
    symmetric_edges_expr = "inline(array(named_struct('src', src, 'dst', dst), named_struct('src', dst, 'dst', src)))"
    roots = scratch_table(
        component_roots(scratch_table(edges.selectExpr(symmetric_edges_expr)))
    )
    components = roots.groupBy("root").agg(
        F.min("id").alias("component"), F.count("*").alias("n")
    )
    return join_summary(roots, components, ["root"], "n").select("id", "component")


def _min_neighbours(edges: DataFrame, seed: int) -> tuple[DataFrame, HotKeys]:
    """Map each ``id`` to the minimum-hash ``root`` among itself and its neighbours, and also return the hot keys."""
    candidates = edges.select(
        F.col("src").alias("id"), F.explode(F.array("src", "dst")).alias("root")
    )
    min_root = F.min_by("root", F.xxhash64("root", F.lit(seed)))
    mapping = candidates.groupBy("id").agg(
        min_root.alias("root"), F.count("*").alias("n")
    )
    checkpointed, hot_keys = checkpoint_counts(mapping, ["id"], "n")
    return checkpointed.drop("n"), hot_keys
