"""Friend recommendations: people who appear on the same list but do not list each other.

The results are tables of pairs, so a long list produces many rows. Duplicate lists are expanded
only once, ``list_pairs`` distributes that work across all tasks, and the per-pair sums are partially
aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.circle_pairs import shared_circles
from tallyloom.friends.cohorts import split_long_lists
from tallyloom.friends.lists import (
    PAIR_COLUMNS,
    symmetrize_pairs,
    distinct_friend_edges,
    counted_lists,
    degree_upper_bounds,
    explode_friends,
)
from tallyloom.operators.pairs import canonical_pairs, list_pairs
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.workspace import checkpoint


def direct_pairs(adjacency: DataFrame) -> DataFrame:
    """Return one owner-friend pair per list entry, including duplicates."""
    return canonical_pairs(
        explode_friends(adjacency), "person", "friend", PAIR_COLUMNS
    ).select(*PAIR_COLUMNS)


def candidate_pairs(adjacency: DataFrame) -> DataFrame:
    """Expand ``friends`` into one row per pair of list entries, with the line's owner as ``via``."""
    pairs = list_pairs(adjacency.withColumnRenamed("person", "via"), "friends")
    return canonical_pairs(pairs, "left", "right", PAIR_COLUMNS)


def tagged_pairs(direct: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union direct and candidate pairs, setting ``indirect`` to 0 and 1 respectively."""
    return direct.withColumn("indirect", F.lit(0)).unionByName(
        candidates.withColumn("indirect", F.lit(1)), allowMissingColumns=True
    )


def sum_indirect_pairs(
    tagged: DataFrame, *extra_aggs: Column, weight: str = "indirect"
) -> DataFrame:
    """Sum the ``weight`` column per pair as ``mutual_friends``, dropping pairs that have a direct row.

    A single shuffle performs both the aggregation and the anti-join. Additional per-pair aggregates
    can be passed as ``extra_aggs``.
    """
    aggregated = tagged.groupBy(*PAIR_COLUMNS).agg(
        F.sum(weight).alias("mutual_friends"),
        *extra_aggs,
        F.min("indirect").alias("indirect")
    )
    return aggregated.filter(F.col("indirect") == 1).drop("indirect")


def exclude_direct_pairs(candidates: DataFrame, direct: DataFrame) -> DataFrame:
    """Anti-join candidates against direct pairs. Aggregate duplicate candidates into counts first."""
    return candidates.join(direct.distinct(), list(PAIR_COLUMNS), "left_anti")


def friend_recommendations(
    adjacency: DataFrame, max_list_length: int | None = None
) -> DataFrame:
    """Return every pair that shares a list and is not listed as friends, with its ``mutual_friends`` score.

    Each pair of entries on a line adds 1, so duplicate names and lines count each time, and a name that is
    listed twice pairs with itself. Apply ``repair_adjacency`` first to get a true count of mutual friends.

    Lists longer than ``max_list_length`` generate no candidates, but are still used to exclude existing friends.
    """
    lists = counted_lists(adjacency)
    if max_list_length is not None:
        lists = lists.filter(F.size("friends") <= max_list_length)
    return sum_indirect_pairs(
        tagged_pairs(direct_pairs(adjacency), candidate_pairs(lists)), weight="copies"
    )


def top_recommendations(adjacency: DataFrame, n: int = 5) -> DataFrame:
    """Return each person's top ``n`` candidates, with the smallest name that lists both as ``via``.

    Very long lists are not expanded. Among people who share only such lists with a person, the top
    ``n`` non-friends always fall within the top ``n + 1 + d``, where ``d`` is that person's degree.
    """
    short_lists, cohorts = split_long_lists(adjacency)
    candidates = candidate_pairs(short_lists)
    if cohorts:
        candidate_limits = degree_upper_bounds(adjacency).withColumn(
            "n_wanted", F.col("max_links") + n + 1
        )
        top_partners = cohorts.best_partners(candidate_limits)
        cohort_pairs = canonical_pairs(
            top_partners, "person", "candidate", PAIR_COLUMNS
        ).withColumn("copies", F.lit(0))
        candidates = candidates.unionByName(cohort_pairs, allowMissingColumns=True)
    tagged = tagged_pairs(direct_pairs(adjacency), candidates).filter(
        "person_a != person_b"
    )
    pairs = sum_indirect_pairs(tagged, F.min("via").alias("via"), weight="copies")
    if cohorts:
        pairs = cohorts.with_long_scores(checkpoint(pairs)).selectExpr(
            *PAIR_COLUMNS,
            "mutual_friends + long_score AS mutual_friends",
            "least(via, long_via) AS via"
        )
    suggestions = symmetrize_pairs(pairs, *PAIR_COLUMNS).withColumnsRenamed(
        {"person_a": "person", "person_b": "candidate"}
    )
    top_n = top_n_per_group(suggestions, ["person"], "mutual_friends", "candidate", n)
    return top_n.select("person", "place", "candidate", "mutual_friends", "via")


def weighted_recommendations(adjacency: DataFrame) -> DataFrame:
    """Score recommendations so that very large circles and very popular people are down-weighted.

    A circle is an owner's set of friends across all their lines, excluding the owner. ``weighted_score`` is
    the Adamic-Adar sum of ``1 / ln(size)`` over the circles containing both people. ``jaccard`` is the number
    of circles containing both divided by the number containing either.
    """
    scored = canonical_pairs(
        shared_circles(checkpoint(distinct_friend_edges(adjacency))),
        "left",
        "right",
        PAIR_COLUMNS,
    )
    return scored.selectExpr(
        *PAIR_COLUMNS,
        "shared_circles",
        "weighted_score",
        "shared_circles / (memberships - shared_circles) AS jaccard"
    )
