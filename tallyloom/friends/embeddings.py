"""Vertex embeddings that give people in the same part of the friend graph a high cosine similarity."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.friends import projection
from tallyloom.friends.blocks import GraphBlocks
from tallyloom.friends.graph import FriendGraph
from tallyloom.friends.homes import assign_partitions
from tallyloom.workspace import checkpoint, scratch_table


def friend_embeddings(
    graph: FriendGraph, dimensions: int = 64, n_steps: int = 4, seed: int = 1
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each person, so dot products equal cosine similarities.

    Each vector is initialized randomly and repeatedly replaced by the normalized sum of its neighbors' vectors
    (iterated random projection; Chen et al., 2019). Two vectors are similar to the extent that walks of
    ``n_steps`` from both people end at the same vertices, which does not require a mutual friend. High-degree
    neighbors are downweighted so that a hub does not make all of its followers similar.
    """
    sign_exprs = [
        f"shiftleft(bigint(xxhash64(person, {seed}, {axis}) < 0), {axis % 64})"
        for axis in range(dimensions)
    ]
    sign_bits = (
        F.expr(" | ".join(sign_exprs[offset : offset + 64]))
        for offset in range(0, dimensions, 64)
    )
    vertices, edges = assign_partitions(graph)
    seeded = vertices.select("id", "home", F.array(*sign_bits).alias("facts"))
    with GraphBlocks(
        seeded, edges, partial(projection.start, dimensions=dimensions)
    ) as blocks:
        for _ in range(n_steps):
            blocks.step(projection.send, projection.receive)
        return graph.named(
            checkpoint(
                blocks.rows(projection.vectors, "id bigint, embedding array<float>")
            )
        )


def most_similar_unconnected(
    graph: FriendGraph, embeddings: DataFrame, person: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` people most similar to ``person``, excluding friends and friends of friends."""
    query_row = embeddings.filter(F.col("person") == person).first()
    if query_row is None:
        raise KeyError(f"No embedding for {person!r}")
    neighborhood = graph.people.filter(F.col("person") == person).select("id")
    for _ in range(2):
        out_edges = graph.hubs.join(
            graph.links_and_loops(), neighborhood.toDF("src"), ["src"], "left_semi"
        )
        neighborhood = scratch_table(
            out_edges.select(F.col("dst").alias("id")).distinct()
        )
    candidates = graph.people.join(neighborhood, "id", "left_anti").join(
        embeddings, "person"
    )
    similarity = _dot(F.col("embedding"), F.lit(query_row["embedding"])).alias(
        "similarity"
    )
    return (
        candidates.select("person", similarity)
        .orderBy(F.desc("similarity"), "person")
        .limit(n)
    )


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )
