"""Backtest recommendations by measuring how often recommended pairs later became friends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.cohorts import Cohorts, split_long_lists
from tallyloom.friends.lists import PAIR_COLUMNS
from tallyloom.friends.recommendations import (
    candidate_pairs,
    direct_pairs,
    tagged_pairs,
)
from tallyloom.operators.ordering import running_totals
from tallyloom.workspace import checkpoint


def recommendation_backtest(adjacency: DataFrame, updates: DataFrame) -> DataFrame:
    """Return, per score, the fraction of recommended pairs where either lists the other in any later update.

    Pairs that co-occur only in very long lists are counted by cohort instead of being enumerated.
    """
    short_lists, cohorts = split_long_lists(adjacency)
    formed_pairs = direct_pairs(updates).withColumns(
        {"copies": F.lit(0), "formed": F.lit(1)}
    )
    candidates = candidate_pairs(short_lists).unionByName(
        formed_pairs, allowMissingColumns=True
    )
    pairs = (
        tagged_pairs(direct_pairs(adjacency), candidates)
        .filter("person_a != person_b")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.sum("copies").alias("mutual_friends"),
            F.min("indirect").alias("n_pairs"),
            F.coalesce(F.max("formed"), F.lit(0)).alias("n_formed"),
        )
    )
    pair_counts = (
        _add_cohort_pair_counts(checkpoint(pairs), cohorts)
        if cohorts
        else pairs.filter("n_pairs = 1")
    )
    scores = pair_counts.groupBy("mutual_friends").agg(
        *(F.sum(c).alias(c) for c in ("n_pairs", "n_formed"))
    )
    cumulative = running_totals(
        checkpoint(scores.filter("n_pairs > 0 AND mutual_friends > 0")),
        [F.desc("mutual_friends")],
        pairs_so_far=F.col("n_pairs"),
        formed_so_far=F.col("n_formed"),
    )
    return cumulative.selectExpr(
        *scores.columns,
        "n_formed / n_pairs AS hit_rate",
        "formed_so_far / pairs_so_far AS hit_rate_at_least"
    )


def _add_cohort_pair_counts(pairs: DataFrame, cohorts: Cohorts) -> DataFrame:
    """Count all long-list pairs by cohort, then apply a correction for each of the given pairs."""
    scored = cohorts.with_long_scores(pairs)
    cohort_counts = cohorts.pair_counts().unionByName(
        scored.selectExpr("long_score", "-1 AS n_pairs")
    )
    pair_counts = scored.filter("n_pairs = 1").selectExpr(
        "mutual_friends + long_score AS mutual_friends", "n_pairs", "n_formed"
    )
    return cohort_counts.selectExpr(
        "long_score AS mutual_friends", "n_pairs", "0 AS n_formed"
    ).unionByName(pair_counts)
