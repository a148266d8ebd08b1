"""Friend graph representation for iterative jobs, with integer vertex ids and edges partitioned once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.lists import (
    symmetrize_pairs,
    degree_upper_bounds,
    friends_excluding_owner,
)
from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.joins import HotKeys, checkpoint_counts, skew_join
from tallyloom.workspace import scratch_table

SendMessages = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FriendGraph:
    """A graph of ``people`` (``id``, ``person``) and distinct ``links`` (``src``, ``dst``) with no self-loops.

    Ids follow name order, so the smallest id corresponds to the smallest name. ``hubs`` are the hot keys:
    ids with too many edges for a single task.
    """

    people: DataFrame
    links: DataFrame
    hubs: HotKeys

    @classmethod
    def undirected(cls, adjacency: DataFrame) -> FriendGraph:
        """Build a graph with edges in both directions between two people if either lists the other."""
        vertices, edges, hubs = _assign_vertex_ids(adjacency)
        return cls(
            vertices,
            scratch_table(symmetrize_pairs(edges, "src", "dst").distinct()),
            hubs,
        )

    @classmethod
    def directed(cls, adjacency: DataFrame) -> FriendGraph:
        """Build a graph with an edge from each list owner to every person they list."""
        vertices, edges, hubs = _assign_vertex_ids(adjacency)
        return cls(vertices, scratch_table(edges.distinct()), hubs)

    def degrees(self) -> DataFrame:
        """Return the out-degree, as ``degree``, of every ``id`` with an outgoing edge."""
        return count_by_key(self.links, ["src"], "degree").withColumnRenamed(
            "src", "id"
        )

    def links_and_loops(self) -> DataFrame:
        """Return the edges plus a self-loop for every vertex."""
        return self.links.unionByName(self.people.selectExpr("id AS src", "id AS dst"))

    def walk_steps(self) -> DataFrame:
        """Return each edge with its random-walk transition probability from ``src``, as ``chance``."""
        with_degree = self.hubs.join(
            self.links, never_broadcast(self.degrees().toDF("src", "degree")), ["src"]
        )
        return with_degree.select("src", "dst", (1 / F.col("degree")).alias("chance"))

    @contextmanager
    def messaging(self, edges: DataFrame | None = None) -> Iterator[SendMessages]:
        """Yield a function that sends values keyed by ``id`` along ``edges``, which default to the graph's own.

        The function returns one row per edge and value, with the receiver as ``id`` and the sender as ``src``.
        Edges are partitioned once and cached, so each call shuffles only the values. Hub edges are salted
        across many tasks. Materialize any results before the context exits.
        """
        join_keys = self.hubs.join_keys(["src"])
        salted = self.hubs.salted(self.links if edges is None else edges, ["src"])
        cached_edges = (
            salted.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
        )

        def send(values: DataFrame) -> DataFrame:
            senders = never_broadcast(values.withColumnRenamed("id", "src"))
            return self.hubs.join_salted(
                cached_edges, senders, ["src"]
            ).withColumnRenamed("dst", "id")

        try:
            # The planner only sees a cache's partitioning once the cache is materialized.
            cached_edges.count()
            yield send
        finally:
            cached_edges.unpersist()

    def named(self, values: DataFrame) -> DataFrame:
        """Return every person by name, left-joined to ``values`` on ``id``, with nulls where there is no match."""
        return self.people.join(values, "id", "left").drop("id")

    def name_column(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the ids in ``column``, which may be heavily skewed, with names. ``df`` is read twice."""
        with_names = skew_join(df, self.people.toDF(column, "_name"), [column], "left")
        return with_names.withColumn(column, F.col("_name")).select(*df.columns)


def _assign_vertex_ids(adjacency: DataFrame) -> tuple[DataFrame, DataFrame, HotKeys]:
    """Assign each person an integer id and return the vertices, directed edges and hub ids."""
    lists = adjacency.select("person", friends_excluding_owner().alias("friends"))
    with_ids = (
        degree_upper_bounds(lists)
        .orderBy("person")
        .withColumn("id", F.monotonically_increasing_id())
    )
    degree_bounds, hub_names = checkpoint_counts(with_ids, ["person"], "max_links")
    vertices = degree_bounds.select("id", "person")

    with_src_ids = hub_names.join(lists, vertices, ["person"]).selectExpr(
        "id AS src", "explode(friends) AS person"
    )
    edges = hub_names.join(with_src_ids, vertices, ["person"]).selectExpr(
        "src", "id AS dst"
    )
    return (
        vertices,
        edges,
        (
            HotKeys.from_counts(degree_bounds, ["id"], "max_links")
            if hub_names
            else HotKeys()
        ),
    )
