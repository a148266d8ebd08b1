"""Parsing and transforming raw adjacency lists, where each line is an owner followed by their friends.

The ``adjacency`` table has one row per line, with ``person`` and ``friends``. It is not merged,
symmetrized or deduplicated. In a pair, ``person_a`` is the greater name in UTF-8 byte order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import pieces
from tallyloom.operators.aggregates import count_by_key, sum_by_key
from tallyloom.operators.ordering import running_totals
from tallyloom.operators.pairs import canonical_pairs
from tallyloom.operators.records import evaluate_once

PAIR_COLUMNS = ("person_a", "person_b")


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``person`` and ``friends``. Space is the only delimiter; blank lines are dropped."""
    tokenized = evaluate_once(
        lines.withColumn("names", pieces("line", " ")).drop("line"), ["names"]
    )
    parsed_columns = {
        "person": F.get("names", 0),
        "friends": F.slice("names", 2, F.size("names")),
    }
    return (
        tokenized.filter(F.size("names") > 0).withColumns(parsed_columns).drop("names")
    )


def counted_lines(adjacency: DataFrame) -> DataFrame:
    """Deduplicate lines, counting the occurrences of each as ``copies``."""
    return count_by_key(adjacency, ["person", "friends"], "copies")


def counted_lists(adjacency: DataFrame) -> DataFrame:
    """Deduplicate lists across owners, with the count as ``copies`` and the smallest owner as ``person``."""
    return adjacency.groupBy("friends").agg(
        F.min("person").alias("person"), F.count("*").alias("copies")
    )


def explode_friends(adjacency: DataFrame) -> DataFrame:
    """Explode ``friends`` into one ``friend`` row per list entry."""
    return adjacency.withColumn("friend", F.explode("friends")).drop("friends")


def friends_excluding_owner() -> Column:
    """Return an expression for a line's distinct friends, excluding its owner."""
    return F.array_except("friends", F.array("person"))


def distinct_friend_edges(adjacency: DataFrame) -> DataFrame:
    """Return the distinct directed edges from ``person`` to ``friend``, excluding self-loops."""
    return adjacency.select(
        "person", F.explode(friends_excluding_owner()).alias("friend")
    ).distinct()


def links(adjacency: DataFrame) -> DataFrame:
    """Return one undirected edge per pair where either person lists the other, excluding self-loops."""
    edges = adjacency.select(
        "person", F.explode(friends_excluding_owner()).alias("friend")
    )
    return canonical_pairs(edges, "person", "friend", PAIR_COLUMNS).distinct()


def degree_upper_bounds(adjacency: DataFrame) -> DataFrame:
    """Return a degree upper bound, ``max_links``, per ``person``: their outgoing plus incoming listings."""
    outgoing = adjacency.select("person", F.size("friends").alias("n"))
    incoming = adjacency.select(
        F.explode("friends").alias("person"), F.lit(1).alias("n")
    )
    return sum_by_key(outgoing.unionByName(incoming), ["person"], "n", "max_links")


def symmetrize_pairs(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Emit each row twice: once unchanged and once with the two columns swapped."""
    other_columns = [name for name in pairs.columns if name not in (first, second)]
    swapped = F.struct(F.col(second).alias(first), F.col(first).alias(second))
    return pairs.select(
        F.inline(F.array(F.struct(first, second), swapped)), *other_columns
    )


def friendship_edges(adjacency: DataFrame) -> DataFrame:
    """Return each listed pair with its listing count across both directions and whether it is reciprocal."""
    is_reciprocal = F.col("a_lists_b") & F.col("b_lists_a")
    return _pair_directions(adjacency).select(
        *PAIR_COLUMNS, "n_listings", is_reciprocal.alias("confirmed")
    )


def adjacency_audit(adjacency: DataFrame) -> DataFrame:
    """Report the data quality issues that distort mutual-friend counts, per person.

    Covers missing or multiple lines, duplicate friends, self-loops and unreciprocated edges.
    """
    # Emit each pair for both endpoints, so a single aggregation by person computes every metric.
    endpoints = (
        _pair_directions(adjacency)
        .selectExpr(
            "person_a != person_b AS is_other",
            "stack(2, person_a, a_lists_b, b_lists_a, person_b, b_lists_a, a_lists_b)"
            " AS (person, lists, is_listed)",
        )
        .unionByName(
            adjacency.select("person", F.size("friends").alias("length")),
            allowMissingColumns=True,
        )
    )
    person_stats = endpoints.groupBy("person").agg(
        F.expr("count(length) AS n_lines"),
        F.expr("coalesce(sum(length), 0) AS n_positions"),
        F.expr("count_if(is_other AND lists) AS n_friends"),
        F.expr("count_if(NOT is_other) > 0 AS lists_self"),
        F.expr("count_if(is_other AND is_listed) AS n_listed_by"),
        F.expr("count_if(lists AND NOT is_listed) AS n_unreturned"),
    )
    n_repeats = F.expr("n_positions - n_friends - int(lists_self) AS n_repeats")
    return person_stats.select(
        "person",
        "n_lines",
        "n_friends",
        n_repeats,
        "lists_self",
        "n_listed_by",
        "n_unreturned",
    )


def repair_adjacency(adjacency: DataFrame) -> DataFrame:
    """Return one sorted list per person, symmetrized, deduplicated and without self-loops."""
    edges = adjacency.select(
        "person", F.explode_outer(friends_excluding_owner()).alias("friend")
    )
    symmetric_edges = symmetrize_pairs(edges, "person", "friend").filter(
        F.col("person").isNotNull()
    )
    repaired = symmetric_edges.groupBy("person").agg(
        F.sort_array(F.collect_set("friend")).alias("friends")
    )
    return repaired.withColumn("degree", F.size("friends").cast("bigint"))


def pair_expansion_profile(adjacency: DataFrame) -> DataFrame:
    """Count lines and their candidate pairs per list length, with running totals from the longest down."""
    length = F.col("list_length").cast("bigint")
    histogram = count_by_key(
        adjacency.withColumn("list_length", F.size("friends")),
        ["list_length"],
        "n_lines",
    )
    return running_totals(
        histogram.withColumn(
            "n_pairs", F.shiftright(length * (length - 1), 1) * F.col("n_lines")
        ),
        [F.desc("list_length")],
        lines_at_least=F.col("n_lines"),
        pairs_at_least=F.col("n_pairs"),
    )


def _pair_directions(adjacency: DataFrame) -> DataFrame:
    directed_edges = explode_friends(adjacency).selectExpr(
        "person",
        "friend",
        "person >= friend AS a_lists_b",
        "person <= friend AS b_lists_a",
    )
    return (
        canonical_pairs(directed_edges, "person", "friend", PAIR_COLUMNS)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.count("*").alias("n_listings"),
            F.bool_or("a_lists_b").alias("a_lists_b"),
            F.bool_or("b_lists_a").alias("b_lists_a"),
        )
    )
