"""Tests that embeddings avoid shuffling vectors along intra-community edges without losing precision."""

import numpy as np
import pytest

from tallyloom.friends.embeddings import friend_embeddings
from tallyloom.friends.graph import FriendGraph
from tests.costs import bytes_shuffled, make_clustered_friend_lists
from tests.support import create_adjacency_df


def test_embeddings_match_reference_with_bounded_shuffle(spark):
    graph = FriendGraph.undirected(
        create_adjacency_df(spark, make_clustered_friend_lists(40))
    )
    embeddings = {}
    shuffle_bytes = bytes_shuffled(
        spark,
        lambda: embeddings.update(friend_embeddings(graph, dimensions=70).collect()),
    )

    sign_exprs = ", ".join(f"sign(xxhash64(person, 1, {dim}))" for dim in range(70))
    ids, names, vectors = zip(
        *sorted(
            graph.people.selectExpr("id", "person", f"array({sign_exprs})").collect()
        )
    )
    adjacency_matrix = np.eye(len(ids))
    adjacency_matrix[tuple(np.searchsorted(ids, graph.links.collect()).T)] = 1
    for _ in range(4):
        vectors = adjacency_matrix @ (
            vectors / adjacency_matrix.sum(axis=1, keepdims=True)
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.array([embeddings[name] for name in names]) == pytest.approx(
        vectors, abs=1e-6
    )
    assert shuffle_bytes < 1800 * len(ids)
