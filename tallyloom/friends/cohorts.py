"""Compute exact scores from very long lists without materializing or shuffling their pairs.

A cohort is a group of people who appear in exactly the same long lists, the same number of times. Those lists'
contribution to a pair's score depends only on the two cohorts, so a single list of a million names is one cohort.
Overlapping long lists can yield one cohort per person; their pairs are then scored in tiles and reduced locally.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.lists import counted_lists
from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ordering import Order, number_rows
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.settings import LONG_LIST_ITEMS, task_count
from tallyloom.workspace import checkpoint, checkpoint_and_measure, scratch_table

_COHORTS_PER_BLOCK = 50_000
# Up to this many rows per group, Spark applies the top-N limit in each task before the shuffle.
_MAX_PRESELECTED = 1000


def split_long_lists(adjacency: DataFrame) -> tuple[DataFrame, Cohorts | None]:
    """Return the counted lists that are short enough to expand, and the cohorts of the long lists, if any."""
    is_long = F.size("friends") > LONG_LIST_ITEMS.of(adjacency.sparkSession)
    long_lists, n_long = checkpoint_and_measure(
        counted_lists(adjacency.filter(is_long)), F.count("*")
    )
    return counted_lists(adjacency.filter(~is_long)), (
        Cohorts.of(long_lists) if n_long else None
    )


@dataclass(frozen=True)
class Cohorts:
    """``members`` maps each ``person`` in a long list to a ``cohort``, identified by its smallest member name.

    ``seats`` records how many ``times`` a ``cohort`` appears in a list (``line``), with that list's ``copies`` and
    smallest owner, ``via``. Both tables include the cohort's ``size`` and its list count, ``n_lines``.
    """

    members: DataFrame
    seats: DataFrame
    n_cohorts: int

    @classmethod
    def of(cls, lists: DataFrame) -> Cohorts:
        """Group the friends in the given counted lists into cohorts."""
        lists = checkpoint(lists.withColumn("line", F.monotonically_increasing_id()))
        exploded = lists.selectExpr(
            "line", "copies", "person AS via", "explode(friends) AS person"
        )
        occurrences = checkpoint(count_by_key(exploded, exploded.columns, "times"))
        # A 128-bit fingerprint supports partial aggregation, which avoids collecting each person's set of lists.
        hash_halves = (
            F.bit_xor(F.xxhash64(F.lit(seed), "line", "times")).alias(f"half_{seed}")
            for seed in (1, 2)
        )
        fingerprints = checkpoint(
            occurrences.groupBy("person").agg(
                *hash_halves, F.count("*").alias("n_lines")
            )
        )
        cohorts = fingerprints.groupBy("half_1", "half_2").agg(
            F.min("person").alias("cohort"), F.count("*").alias("size")
        )
        members, n_cohorts = checkpoint_and_measure(
            join_lookup(fingerprints, cohorts, ["half_1", "half_2"], "drop").select(
                "person", "cohort", "size", "n_lines"
            ),
            F.count_if(F.col("person") == F.col("cohort")),
        )
        memberships = join_lookup(
            occurrences, members.filter("person = cohort"), ["person"], "drop"
        ).drop("person")
        return cls(members, scratch_table(memberships), n_cohorts)

    def with_long_scores(self, pairs: DataFrame) -> DataFrame:
        """Add ``long_score`` and ``long_via`` to pairs of different people; 0 and null if they share no long list."""
        with_cohorts = pairs
        for side in ("person_a", "person_b"):
            cohorts = self.members.select(
                F.col("person").alias(side),
                F.struct("n_lines", "cohort").alias(f"{side}_in"),
            )
            with_cohorts = join_lookup(with_cohorts, cohorts, [side], "keep")
        # Put the cohort with fewer lists first, so the join does not fan out over all of a hub's lists.
        ordered = F.sort_array(F.array("person_a_in", "person_b_in"))["cohort"]
        with_cohorts = scratch_table(
            with_cohorts.select(
                *pairs.columns, ordered[0].alias("cohort"), ordered[1].alias("other")
            )
        )

        memberships = join_lookup(
            with_cohorts.select("cohort", "other").distinct(),
            self.seats,
            ["cohort"],
            "drop",
        )
        other_memberships = self.seats.selectExpr(
            "line", "cohort AS other", "times AS other_times"
        )
        scores = _sum_cooccurrences(
            join_lookup(memberships, other_memberships, ["line", "other"], "drop"),
            "cohort",
            "other",
        )
        scored = join_lookup(with_cohorts, scores, ["cohort", "other"], "keep")
        return scored.drop("cohort", "other").fillna({"long_score": 0})

    def pair_counts(self) -> DataFrame:
        """Count the pairs of different people for each ``long_score``, as ``n_pairs``."""
        ordered_pair_count = "sum(size * (other_size - int(cohort = other)))"
        return (
            self._scores(self.seats)
            .groupBy("long_score")
            .agg(F.expr(f"{ordered_pair_count} DIV 2 AS n_pairs"))
        )

    def best_partners(self, limits: DataFrame) -> DataFrame:
        """Return the top ``n_wanted`` people by long-list score for each ``person``, as ``candidate``.

        Ties go to the smaller name, and self-matches count. Only the top ``n_wanted`` cohorts need to be searched.
        """
        member_limits = checkpoint(self.members.join(never_broadcast(limits), "person"))
        can_preselect = F.col("n_wanted") <= _MAX_PRESELECTED
        cohort_limits, preselect_limit, n_over_limit = checkpoint_and_measure(
            member_limits.groupBy("cohort").agg(F.max("n_wanted").alias("n_wanted")),
            F.max(F.when(can_preselect, F.col("n_wanted"))),
            F.count_if(~can_preselect),
        )
        memberships = join_lookup(self.seats, cohort_limits, ["cohort"], "drop")
        top_cohorts = top_n_per_group(
            self._scores(memberships.filter(can_preselect)),
            ["cohort"],
            "long_score",
            "other",
            preselect_limit or 1,
        )
        if n_over_limit:
            top_cohorts = top_cohorts.unionByName(
                self._scores(memberships.filter(~can_preselect)).withColumn(
                    "place", F.lit(1)
                )
            )
        requests = join_lookup(top_cohorts, cohort_limits, ["cohort"], "drop").filter(
            "place <= n_wanted"
        )

        candidates = self.members.selectExpr("person AS candidate", "cohort AS other")
        top_candidates = _join_top_n_rows(
            scratch_table(requests), candidates, "other", ["candidate"]
        )
        candidate_scores = scratch_table(
            top_candidates.select("cohort", "long_score", "candidate")
        )
        matches = _join_top_n_rows(
            member_limits,
            candidate_scores,
            "cohort",
            [F.desc("long_score"), "candidate"],
        )
        return matches.select("person", "candidate")

    def _scores(self, memberships: DataFrame) -> DataFrame:
        """Score each cohort in ``memberships`` against every ``other`` cohort it shares a list with.

        Cohorts are hashed into blocks, and each tile receives all list memberships of two blocks. A tile therefore
        holds every co-occurrence of its pairs, so aggregating them needs no extra shuffle.
        """
        n_partitions = task_count(memberships.sparkSession)
        n_blocks = max(
            2 * math.isqrt(n_partitions), self.n_cohorts // _COHORTS_PER_BLOCK
        )
        own_block = f"pmod(hash(cohort), {n_blocks})"
        all_blocks = f"explode(sequence(0, {n_blocks - 1}))"
        list_columns = ["line", "copies", "via"]
        cohort_struct = "struct(cohort, times, size)"
        left = memberships.selectExpr(
            f"{own_block} AS tile_row",
            f"{all_blocks} AS tile_column",
            *list_columns,
            f"{cohort_struct} AS left",
        )
        right = self.seats.selectExpr(
            f"{all_blocks} AS tile_row",
            f"{own_block} AS tile_column",
            *list_columns,
            f"{cohort_struct} AS right",
        )
        cooccurrences = (
            left.unionByName(right, allowMissingColumns=True)
            .repartition(n_partitions, "tile_row", "tile_column")
            .groupBy("tile_row", "tile_column", *list_columns)
            .agg(
                F.collect_list("left").alias("lefts"),
                F.collect_list("right").alias("rights"),
            )
            .selectExpr("*", "inline(lefts)")
            .selectExpr("*", "inline(rights) AS (other, other_times, other_size)")
        )
        scores = _sum_cooccurrences(
            cooccurrences,
            "tile_row",
            "tile_column",
            "cohort",
            "size",
            "other",
            "other_size",
        )
        return scores.drop("tile_row", "tile_column")


def _sum_cooccurrences(cooccurrences: DataFrame, *keys: str) -> DataFrame:
    return cooccurrences.groupBy(*keys).agg(
        F.expr("sum(copies * times * other_times) AS long_score"),
        F.min("via").alias("long_via"),
    )


def _join_top_n_rows(
    requests: DataFrame, df: DataFrame, group_key: str, order: Order
) -> DataFrame:
    """Join each request to the first ``n_wanted`` rows of its group, regardless of group size."""
    numbered = number_rows(df, [group_key, *order])
    bounds = numbered.groupBy(group_key).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    positions = F.expr("explode(sequence(first, least(last, first + n_wanted - 1)))")
    expanded = join_lookup(requests, bounds, [group_key], "drop").withColumn(
        "position", positions
    )
    return join_lookup(expanded, numbered.drop(group_key), ["position"]).drop(
        "first", "last", "position"
    )
