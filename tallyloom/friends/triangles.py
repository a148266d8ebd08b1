"""Triangle counting: finds friends of a person who are also friends of each other.

Two distinct people share a single undirected edge if either lists the other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.lists import PAIR_COLUMNS, symmetrize_pairs, links
from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.joins import HotKeys, checkpoint_counts
from tallyloom.operators.pairs import canonical_pairs
from tallyloom.workspace import checkpoint


def tie_strength(adjacency: DataFrame) -> DataFrame:
    """Return each edge's ``mutual_friends`` count and the Jaccard ``overlap`` of its endpoints' other neighbours."""
    triangles = _find_triangles(adjacency)
    base_edges = triangles.selectExpr(
        "low AS one", "high AS other", "size(thirds) AS triangles", "degrees"
    )
    side_edges = triangles.withColumn("other", F.explode("thirds")).selectExpr(
        "explode(array(low, high)) AS one", "other", "1 AS triangles"
    )
    edge_counts = (
        canonical_pairs(
            base_edges.unionByName(side_edges, allowMissingColumns=True),
            "one",
            "other",
            PAIR_COLUMNS,
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.sum("triangles").alias("mutual_friends"),
            F.max("degrees").alias("degrees"),
        )
    )
    overlap = F.expr("mutual_friends / greatest(degrees - 2 - mutual_friends, 1)")
    return edge_counts.select(*PAIR_COLUMNS, "mutual_friends", overlap.alias("overlap"))


def clustering_coefficients(adjacency: DataFrame) -> DataFrame:
    """Return each person's degree, triangle count and local clustering coefficient."""
    triangles = _find_triangles(adjacency)
    endpoints = triangles.selectExpr(
        "explode(array(low, high)) AS person", "1 AS links", "size(thirds) AS triangles"
    )
    third_vertices = triangles.selectExpr(
        "explode(thirds) AS person", "0 AS links", "1 AS triangles"
    )
    owners = adjacency.selectExpr("person", "0 AS links", "0 AS triangles")
    people = (
        endpoints.unionByName(third_vertices)
        .unionByName(owners)
        .groupBy("person")
        .agg(F.sum("links").alias("degree"), F.sum("triangles").alias("triangles"))
    )
    return people.withColumn(
        "coefficient", F.expr("triangles / greatest(degree / 2 * (degree - 1), 1)")
    )


def _find_triangles(adjacency: DataFrame) -> DataFrame:
    """Return each edge (``low``, ``high``) with its higher-ranked common neighbours in ``thirds``.

    Vertices are ranked by degree and keep only their edges to higher-ranked vertices. Each triangle is thus
    found once, and with ``m`` edges no out-degree exceeds ``sqrt(2 * m)``: hubs have almost no outgoing edges.
    ``degrees`` is the sum of both endpoints' degrees.
    """
    edges, hot_keys = _oriented_links(adjacency)
    out_edges = checkpoint(
        edges.groupBy("low").agg(
            F.collect_list(F.struct("high", "degrees")).alias("above")
        )
    )
    from_low = out_edges.selectExpr(
        "low", "above.high AS above_low", "above"
    ).selectExpr("low", "above_low", "inline(above)")
    joined = hot_keys.join(
        from_low,
        out_edges.selectExpr("low AS high", "above.high AS above_high"),
        ["high"],
        "left",
    )
    third_vertices = F.coalesce(F.array_intersect("above_low", "above_high"), F.array())
    return checkpoint(
        joined.select("low", "high", "degrees", third_vertices.alias("thirds"))
    )


def _oriented_links(adjacency: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return the edges oriented from ``low`` to ``high`` degree, and the hot keys among their endpoints."""
    pairs = checkpoint(links(adjacency))
    degree_counts = count_by_key(
        symmetrize_pairs(pairs, *PAIR_COLUMNS), ["person_a"], "degree"
    )
    degrees, hot_keys = checkpoint_counts(degree_counts, ["person_a"], "degree")
    for column in PAIR_COLUMNS:
        pairs = hot_keys.join(pairs, degrees.toDF(column, f"{column}_degree"), [column])
    a, b = (
        F.struct(F.col(f"{column}_degree").alias("degree"), F.col(column).alias("name"))
        for column in PAIR_COLUMNS
    )
    oriented = pairs.select(
        F.least(a, b)["name"].alias("low"),
        F.greatest(a, b)["name"].alias("high"),
        (a["degree"] + b["degree"]).alias("degrees"),
    )
    return oriented, hot_keys
