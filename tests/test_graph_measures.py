"""Tests that compare the iterative graph jobs with brute-force reference implementations."""

from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyloom import workspace
from tallyloom.friends.distances import degrees_of_separation
from tallyloom.friends.embeddings import friend_embeddings, most_similar_unconnected
from tallyloom.friends.graph import FriendGraph
from tallyloom.friends.groups import components, core_numbers
from tallyloom.plans import friends
from tallyloom.sources.tables import table_path
from tests.support import create_adjacency_df, collect_sorted_rows


def build_directed_adjacency(tables: str) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for line in pq.read_table(table_path(tables, "friend_lines"))["line"].to_pylist():
        names = [name for name in (line or "").split(" ") if name]
        for name in names:
            adjacency[name].update(set(names) - {name} if name == names[0] else ())
    return dict(adjacency)


def build_undirected_adjacency(tables: str) -> dict[str, set[str]]:
    directed = build_directed_adjacency(tables)
    undirected = {person: set(neighbours) for person, neighbours in directed.items()}
    for person, neighbours in directed.items():
        for neighbour in neighbours:
            undirected[neighbour].add(person)
    return undirected


def compute_hop_distances(
    source: str, adjacency: dict[str, set[str]]
) -> dict[str, int]:
    hops, queue = {source: 0}, [source]
    for person in queue:
        for neighbour in adjacency[person]:
            if neighbour not in hops:
                hops[neighbour] = hops[person] + 1
                queue.append(neighbour)
    return hops


def compute_walk_end_probabilities(adjacency: dict[str, set[str]]) -> np.ndarray:
    """Return a matrix whose entry (i, j) is the probability that a random walk from person i ends at person j."""
    index = {person: i for i, person in enumerate(adjacency)}
    transition_matrix = np.zeros((len(index), len(index)))
    for person, neighbours in adjacency.items():
        for neighbour in neighbours:
            transition_matrix[index[person], index[neighbour]] = 1 / len(neighbours)
    return 0.15 * np.linalg.inv(np.eye(len(index)) - 0.85 * transition_matrix)


def test_connected_components(spark, tables):
    adjacency = build_undirected_adjacency(tables)
    expected = {}
    for person in sorted(adjacency):
        if person not in expected:
            members = compute_hop_distances(person, adjacency)
            expected |= {member: (member, person, len(members)) for member in members}
    assert collect_sorted_rows(friends.friend_components(spark, tables)) == sorted(
        expected.values()
    )


def test_long_path_graph_is_single_component(spark):
    adjacency = create_adjacency_df(
        spark, [f"n{index:04} n{index + 1:04}" for index in range(3000)]
    )
    result = components(FriendGraph.undirected(adjacency)).select(
        "component", "component_size"
    )
    assert collect_sorted_rows(result) == [("n0000", 3001)] * 3001


def test_degrees_of_separation(spark, tables):
    adjacency = build_undirected_adjacency(tables)
    hops = (
        compute_hop_distances(
            min(adjacency, key=lambda name: (-len(adjacency[name]), name)), adjacency
        )
        if adjacency
        else {}
    )
    expected = []
    for person in sorted(adjacency):
        predecessors = [
            neighbour
            for neighbour in adjacency[person]
            if person in hops and hops[neighbour] == hops[person] - 1
        ]
        expected.append((person, hops.get(person), min(predecessors, default=None)))
    assert collect_sorted_rows(friends.degrees_of_separation(spark, tables)) == expected


@pytest.fixture
def saved_steps():
    """Count the calls that materialise and measure a table, which happens on every iteration."""
    with patch.object(
        workspace, "_save_and_measure", wraps=workspace._save_and_measure
    ) as save_spy:
        yield save_spy


def build_path_graph_lines(*names: str) -> list[str]:
    return [f"{src} {dst}" for src, dst in pairwise(names)]


def test_long_path_graph_converges_in_few_iterations(spark, saved_steps):
    names = [f"n{index:04}" for index in range(3001)]
    graph = FriendGraph.undirected(
        create_adjacency_df(
            spark, ["n0000 x y", "x y", *build_path_graph_lines(*names)]
        )
    )
    rows = collect_sorted_rows(degrees_of_separation(graph))
    assert rows[1:3001] == [
        (names[hops], hops, names[hops - 1]) for hops in range(1, 3001)
    ]
    assert saved_steps.call_count < 30
    saved_steps.reset_mock()
    assert [core for *_, core in collect_sorted_rows(core_numbers(graph))] == [
        2,
        *[1] * 3000,
        2,
        2,
    ]
    assert saved_steps.call_count < 30


def test_hop_distances_are_exact_for_cycles_parallel_paths_and_comb_graphs(spark):
    def make_names(prefix, n):
        return [f"{prefix}{index:02}" for index in range(n)]

    lines = [
        "hub " + " ".join(make_names("fan", 9)),
        *build_path_graph_lines(*make_names("ring", 7), "ring00"),
        "lone pair",
    ]
    lines += build_path_graph_lines(
        "hub", *make_names("long", 20), "far", *make_names("short", 6), "hub"
    ) + build_path_graph_lines("far", *make_names("loop", 9), "far")
    lines += build_path_graph_lines("long15", *make_names("comb", 30)) + [
        f"{name} tooth-{name}" for name in make_names("comb", 30)
    ]
    adjacency = defaultdict(set)
    for owner, *neighbours in map(str.split, lines):
        for neighbour in neighbours:
            adjacency[owner].add(neighbour)
            adjacency[neighbour].add(owner)
    hops = compute_hop_distances("hub", adjacency)
    result = degrees_of_separation(
        FriendGraph.undirected(create_adjacency_df(spark, lines))
    )
    assert collect_sorted_rows(result.drop("via")) == [
        (person, hops.get(person)) for person in sorted(adjacency)
    ]


def test_core_numbers(spark, tables):
    adjacency = build_undirected_adjacency(tables)
    remaining_degrees = {
        person: len(neighbours) for person, neighbours in adjacency.items()
    }
    core, expected = 0, []
    while remaining_degrees:
        person = min(remaining_degrees, key=remaining_degrees.get)
        core = max(core, remaining_degrees.pop(person))
        expected.append((person, len(adjacency[person]), core))
        for neighbour in adjacency[person] & remaining_degrees.keys():
            remaining_degrees[neighbour] -= 1
    assert collect_sorted_rows(friends.friend_core_numbers(spark, tables)) == sorted(
        expected
    )


def test_approx_reach_is_within_error_bounds(spark, tables):
    adjacency = build_undirected_adjacency(tables)
    rows = friends.approx_friend_reach(spark, tables).collect()
    assert sorted((row.person, row.degree) for row in rows) == sorted(
        (p, len(adjacency[p])) for p in adjacency
    )
    reachable = {
        person: neighbours | {person} for person, neighbours in adjacency.items()
    }
    for column in ("reach_2", "reach_3"):
        reachable = {
            p: reachable[p].union(*(reachable[neighbour] for neighbour in adjacency[p]))
            for p in adjacency
        }
        errors = [
            (abs(row[column] - len(reachable[row.person])), len(reachable[row.person]))
            for row in rows
        ]
        assert sum(
            error <= max(0.1 * exact, 2) for error, exact in errors
        ) >= 0.95 * len(rows)
        assert all(error <= max(0.3 * exact, 5) for error, exact in errors)


def test_influence_is_within_one_percent_of_pagerank(spark, tables):
    adjacency = build_directed_adjacency(tables)
    raw_ranks = compute_walk_end_probabilities(adjacency).sum(axis=0)
    rows = friends.friend_influence(spark, tables).collect()
    expected = dict(zip(adjacency, raw_ranks / raw_ranks.sum(), strict=True))
    assert len(rows) == len(expected)
    assert {row.person: row.influence for row in rows} == pytest.approx(
        expected, rel=0.01
    )
    assert sum(row.influence for row in rows) == pytest.approx(
        1 if adjacency else 0, abs=1e-6
    )
    assert all(
        row.n_listed_by
        == sum(row.person in neighbours for neighbours in adjacency.values())
        for row in rows
    )


def test_random_walks_recommend_non_neighbours_above_closeness_threshold(
    spark, tables, monkeypatch
):
    # Make small graphs drop converged targets from later iterations, as large graphs do.
    monkeypatch.setattr("tallyloom.friends.walks._MIN_ROWS_TO_RETIRE", 0)
    adjacency = build_directed_adjacency(tables)
    people = list(adjacency)
    probabilities = compute_walk_end_probabilities(adjacency)
    candidates = {
        (people[i], people[j]): probabilities[i, j]
        for i, j in np.argwhere(probabilities >= 0.02)
        if i != j
        and people[j] not in adjacency[people[i]]
        and people[i] not in adjacency[people[j]]
    }
    rows = friends.random_walk_recommendations(spark, tables).collect()
    actual = {(row.person, row.candidate): row.closeness for row in rows}
    assert len(actual) == len(rows)
    assert (
        {pair for pair, probability in candidates.items() if probability >= 0.04}
        <= actual.keys()
        <= candidates.keys()
    )
    assert actual == pytest.approx(
        {pair: candidates[pair] for pair in actual}, abs=0.01
    )


def test_every_person_has_unit_norm_embedding(spark, tables):
    rows = friends.friend_embeddings(spark, tables).collect()
    assert sorted(row.person for row in rows) == sorted(
        build_directed_adjacency(tables)
    )
    assert all(
        np.linalg.norm(row.embedding) == pytest.approx(1, abs=1e-5) for row in rows
    )


def test_most_similar_unconnected_people_are_in_same_community(spark):
    rng = np.random.default_rng(5)
    lines = [
        " ".join(
            f"{community}{member}" for member in [owner, *rng.integers(60, size=2)]
        )
        for community in "abcde"
        for owner in range(60)
    ]
    bridges = ["a0 b0", "b1 c1", "c2 d2", "d3 e3", "e4 a4"]
    graph = FriendGraph.undirected(create_adjacency_df(spark, lines + bridges))
    embeddings = friend_embeddings(graph)
    for person in ("a30", "d17"):
        most_similar = most_similar_unconnected(
            graph, embeddings, person, n=5
        ).collect()
        assert [row.person[0] for row in most_similar] == [person[0]] * 5
