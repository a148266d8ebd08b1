"""Tests that long or heavily duplicated lists give exact results without full pair expansion."""

import random
import re
from collections import Counter
from unittest.mock import patch

import pytest

from tallyloom.friends import cohorts, similarity
from tallyloom.friends.backtest import recommendation_backtest
from tallyloom.friends.recommendations import (
    friend_recommendations,
    top_recommendations,
)
from tallyloom.settings import LONG_LIST_ITEMS
from tests.support import (
    create_adjacency_df,
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    settings,
)


def generate_adjacency_lines(rng: random.Random, n_lines: int) -> list[str]:
    names = [f"p{index}" for index in range(40)]
    lines = [
        " ".join(rng.choices(names, k=rng.choice([1, 3, 4, 6, 30])))
        for _ in range(n_lines)
    ]
    return lines + rng.choices(lines, k=5)


@pytest.mark.parametrize("limit", [0, 10])
def test_cohort_results_match_pair_expansion(spark, limit):
    rng = random.Random(limit)
    adjacency_df, updates_df = (
        create_adjacency_df(spark, generate_adjacency_lines(rng, n_lines))
        for n_lines in (20, 8)
    )

    def collect_results():
        return (
            top_recommendations(adjacency_df).collect(),
            recommendation_backtest(adjacency_df, updates_df).collect(),
        )

    with settings(spark, {LONG_LIST_ITEMS.key: limit}):
        cohort_results = collect_results()
    for actual, expected in zip(cohort_results, collect_results(), strict=True):
        assert_same_rows(actual, expected)


def test_list_with_billions_of_pairs_is_not_truncated(spark):
    n_friends = 100_000
    friend_list = " ".join(f"f{n:05}" for n in range(n_friends))
    adjacency_df = create_adjacency_df(spark, [f"star {friend_list}", "f00000 f00001"])
    top_df = top_recommendations(adjacency_df, n=2)
    assert top_df.count() == 2 * n_friends
    person_top_df = top_df.filter("person = 'f00001'").drop("person")
    assert collect_sorted_rows(person_top_df) == [
        (1, "f00002", 1, "star"),
        (2, "f00003", 1, "star"),
    ]
    [backtest_row] = collect_sorted_rows(
        recommendation_backtest(
            adjacency_df, create_adjacency_df(spark, ["f00007 f99999"])
        )
    )
    assert backtest_row[:3] == (1, n_friends * (n_friends - 1) // 2 - 1, 1)


def test_list_shared_by_many_owners_is_counted_once_per_owner(spark):
    shared_list = " ".join(f"f{n}" for n in range(300))
    pairs_df = friend_recommendations(
        create_adjacency_df(spark, [f"owner{n} {shared_list}" for n in range(5000)])
    )
    assert collect_sorted_rows(pairs_df.groupBy("mutual_friends").count()) == [
        (5000, 300 * 299 // 2)
    ]


def test_overlapping_long_lists_do_not_materialize_all_pairs(spark):
    rng = random.Random(0)
    names = [f"p{n}" for n in range(600)]
    adjacency_df = create_adjacency_df(
        spark, [" ".join([f"owner{n}", *rng.sample(names, 300)]) for n in range(16)]
    )
    expected = top_recommendations(adjacency_df).collect()
    materialized_dfs = []

    def make_spy(materialize):
        return (
            lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1]
        )

    spies = {
        "scratch_table": make_spy(cohorts.scratch_table),
        "checkpoint": make_spy(cohorts.checkpoint),
    }
    with settings(spark, {LONG_LIST_ITEMS.key: 100}), patch.multiple(cohorts, **spies):
        assert_same_rows(top_recommendations(adjacency_df).collect(), expected)
        histogram_df = cohorts.split_long_lists(adjacency_df)[1].pair_counts()
    assert max(df.count() for df in materialized_dfs) < 20 * len(names)
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", get_query_plan(histogram_df)
    ) == ["long_score", "tile_row"]


def test_similarity_avoids_all_pairs_join_for_lists_sharing_popular_friends(spark):
    rng = random.Random(0)
    popular_names = [f"star{n}" for n in range(40)]
    friend_sets = [frozenset(rng.sample(popular_names, 4)) for _ in range(4000)]
    adjacency_df = create_adjacency_df(
        spark,
        [
            " ".join([f"owner{n}", f"own{n}", *friends])
            for n, friends in enumerate(friend_sets)
        ],
    )
    with patch.object(
        similarity, "_meetings", wraps=similarity._meetings
    ) as candidate_join_spy:
        n_similar_pairs = similarity.similar_friend_lists(adjacency_df).count()
    assert n_similar_pairs == sum(
        n * (n - 1) // 2 for n in Counter(friend_sets).values()
    )
    assert similarity._meetings(*candidate_join_spy.call_args.args).count() < 10 * len(
        friend_sets
    )
