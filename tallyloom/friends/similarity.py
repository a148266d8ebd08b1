"""Set similarity join that finds people with mostly the same friends."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.lists import PAIR_COLUMNS, distinct_friend_edges
from tallyloom.functions.numbers import unit_hash
from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.joins import join_summary, skew_join, with_group_size
from tallyloom.operators.ordering import running_total_per_group
from tallyloom.operators.pairs import canonical_pairs
from tallyloom.workspace import checkpoint, scratch_table, scratch_table_and_measure

# Prevents floating-point error in the filters from dropping a pair that is exactly at the threshold.
_EPSILON = 1e-9


def similar_friend_lists(
    adjacency: DataFrame, min_jaccard: float = 0.5, min_friends: int = 5
) -> DataFrame:
    """Return owner pairs with at least ``min_friends`` friends each and at least ``min_jaccard`` similarity.

    Candidates come from prefix filtering (Xiao et al., 2008): with every friend set sorted rarest name
    first, two similar sets must share a name in their prefixes. When many sets contain that name, the join
    key is extended with the next shared name, and so on. This has no false negatives, and a popular name
    alone does not make two sets a candidate pair.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must lie above 0 and at most at 1, not {min_jaccard}"
        )
    sized_edges = with_group_size(
        checkpoint(distinct_friend_edges(adjacency)),
        {"person": "size", "friend": "popularity"},
    )
    members = checkpoint(sized_edges.filter(F.col("size") >= min_friends))
    candidates = scratch_table(
        _prefix_filter_candidates(members, min_jaccard - _EPSILON, min_friends)
    )

    edges = never_broadcast(members.select("person", "friend"))
    candidate_friends = skew_join(candidates, edges.toDF("small", "friend"), ["small"])
    shared = candidate_friends.join(
        edges.toDF("large", "friend"), ["large", "friend"], "left_semi"
    )
    scored = count_by_key(shared, candidates.columns, "shared_friends").selectExpr(
        "small",
        "large",
        "shared_friends",
        "shared_friends / (sizes - shared_friends) AS jaccard",
    )
    return canonical_pairs(
        scored.filter(F.col("jaccard") >= min_jaccard), "small", "large", PAIR_COLUMNS
    )


def _prefix_filter_candidates(
    members: DataFrame, threshold: float, min_friends: int
) -> DataFrame:
    """Return (``small``, ``large``) pairs of sets that share a prefix key and can still meet the threshold."""
    matches = _meetings(members, threshold, min_friends).withColumn(
        "sizes", F.col("small_size") + F.col("large_size")
    )
    is_ordered = F.expr(
        "small_size < large_size OR small_size = large_size AND small < large"
    )
    can_meet_threshold = F.least("small_reach", "large_reach") >= F.col("sizes") * (
        threshold / (1 + threshold)
    )
    return (
        matches.filter(is_ordered & can_meet_threshold)
        .select("small", "large", "sizes")
        .distinct()
    )


def _meetings(members: DataFrame, threshold: float, min_friends: int) -> DataFrame:
    """Self-join the friend sets on prefix keys, each a hash of the first names two sets could share.

    ``rest`` counts a set's names after the last one in the key, and ``reach`` is the resulting overlap upper bound.
    """
    frequency_order = F.col("popularity") + unit_hash("friend")
    ranked = running_total_per_group(
        members, ["person"], [frequency_order, "friend"], F.lit(1), "rank"
    )
    tokens = scratch_table(
        ranked.filter("popularity > 1").selectExpr(
            "friend", "person", "size", "size - rank AS rest"
        )
    )
    # The smaller set of a pair must share a larger fraction of its elements, so its prefix is shorter.
    small_overlap_ratio = 2 * threshold / (1 + threshold)
    in_small_prefix = F.col("reach") >= F.col("size") * small_overlap_ratio
    slack = F.col("reach") - F.ceil(F.col("size") * threshold)

    keys = tokens.selectExpr(
        "xxhash64(friend) AS key", "person", "size", "rest", "rest + 1 AS reach"
    )
    keys, final_keys = keys.filter(slack >= 0), []
    for key_length in range(2, math.ceil(min_friends * small_overlap_ratio) + 1):
        # Extend a key only if joining on it would produce more rows than extending it does.
        key_stats = keys.groupBy("key").agg(
            F.count("*").alias("n"),
            (F.count("*") * F.count_if(in_small_prefix) > 4 * F.sum(slack + 1)).alias(
                "crowded"
            ),
        )
        flagged, n_hot_rows = scratch_table_and_measure(
            join_summary(keys, key_stats, ["key"], "n"), F.count_if("crowded")
        )
        if not n_hot_rows:
            break
        final_keys.append(flagged.filter("NOT crowded").select(*keys.columns))
        next_rest = F.explode(
            F.sequence(
                F.col("rest") - 1, F.greatest(F.col("rest") - 1 - slack, F.lit(0))
            )
        )
        extensions = flagged.filter("crowded AND rest > 0").select(
            "key", "person", next_rest.alias("rest")
        )
        keys = extensions.join(never_broadcast(tokens), ["person", "rest"]).selectExpr(
            "xxhash64(key, friend) AS key",
            "person",
            "size",
            "rest",
            f"rest + {key_length} AS reach",
        )

    prefixes = scratch_table(reduce(DataFrame.union, final_keys, keys).drop("rest"))
    return skew_join(
        prefixes.toDF("key", "large", "large_size", "large_reach"),
        never_broadcast(
            prefixes.filter(in_small_prefix).toDF(
                "key", "small", "small_size", "small_reach"
            )
        ),
        ["key"],
    )
