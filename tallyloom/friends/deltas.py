"""Compute incremental changes to pair scores when friend lists are replaced.

Pairs of unchanged names would be subtracted and added back, so they are never generated.
Adding one name to a long list is therefore linear in the list's length rather than quadratic.

A *delta line* has ``person``, ``friends``, a ``copies`` count that is negative for a retraction,
and ``n_changed``: only pairs involving one of the first ``n_changed`` friends are counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.lists import PAIR_COLUMNS, explode_friends
from tallyloom.friends.recommendations import tagged_pairs
from tallyloom.operators.aggregates import sum_by_key
from tallyloom.operators.packed_sums import packed_sums
from tallyloom.operators.pairs import canonical_pairs, list_pairs

PAIR_SCHEMA = (
    "person_a string, person_b string, mutual_friends bigint, n_listings bigint"
)


def to_delta_lines(counted_lines: DataFrame) -> DataFrame:
    """Convert counted lines to delta lines with every friend marked as changed."""
    return counted_lines.withColumn("n_changed", F.size("friends"))


def replacement_delta_lines(updates: DataFrame, replaced: DataFrame) -> DataFrame:
    """Return the delta lines that turn the counted ``replaced`` lines into their owners' ``updates``.

    Each update's ``previous`` column holds the friends from one line it replaces, or none for a new owner.
    The update is diffed against one copy of that line, and the owner's other lines are retracted in full.
    """
    sorted_updates = updates.withColumns(
        {column: F.sort_array(column) for column in ("friends", "previous")}
    )
    duplicates = F.concat(_duplicate_names("friends"), _duplicate_names("previous"))
    diffs = sorted_updates.withColumn(
        "kept", F.array_except(F.array_intersect("friends", "previous"), duplicates)
    )

    retractions = replaced.selectExpr("person", "friends", "-copies AS copies")
    baselines = updates.selectExpr("person", "previous AS friends", "1 AS copies")
    net_retractions = sum_by_key(
        retractions.unionByName(baselines), ["person", "friends"], "copies", "copies"
    )
    return (
        to_delta_lines(net_retractions.filter("copies < 0"))
        .unionByName(_order_changed_first(diffs, "previous", copies=-1))
        .unionByName(_order_changed_first(diffs, "friends", copies=1))
    )


def pair_deltas(delta_lines: DataFrame) -> DataFrame:
    """Compute the change in ``mutual_friends`` and ``n_listings`` for each affected pair.

    ``delta_lines`` is read several times.
    """
    changed = delta_lines.select(
        "person", F.slice("friends", 1, F.col("n_changed")).alias("friends"), "copies"
    )
    cooccurrences = list_pairs(
        delta_lines.drop("person"), "friends", leading=F.col("n_changed")
    )
    tagged = tagged_pairs(
        canonical_pairs(explode_friends(changed), "person", "friend", PAIR_COLUMNS),
        canonical_pairs(cooccurrences, "left", "right", PAIR_COLUMNS),
    )
    deltas = tagged.selectExpr(
        *PAIR_COLUMNS,
        "bigint(copies * indirect) AS mutual_friends",
        "bigint(copies * (1 - indirect)) AS n_listings"
    )
    n_pairs = delta_lines.agg(
        F.expr("sum(n_changed * (2L * size(friends) - n_changed + 1) DIV 2)")
    ).first()[0]
    totals = packed_sums(deltas, PAIR_COLUMNS, n_pairs or 0)
    return totals.filter("mutual_friends != 0 OR n_listings != 0")


def _order_changed_first(diffs: DataFrame, column: str, copies: int) -> DataFrame:
    return diffs.select(
        "person",
        F.concat(
            F.array_except(column, "kept"), _duplicate_names(column), "kept"
        ).alias("friends"),
        F.lit(copies).alias("copies"),
        (F.size(column) - F.size("kept")).alias("n_changed"),
    )


def _duplicate_names(column: str) -> Column:
    """Return every occurrence of each name after its first. The array must be sorted."""
    return F.filter(column, lambda name, index: name == F.get(column, index - 1))
