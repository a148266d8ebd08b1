"""Tests that merging a large update batch with stored pairs shuffles compressed columnar data."""

from datetime import datetime

from tallyloom.friends.lists import parse_adjacency
from tallyloom.friends.stores import RecommendationStore
from tallyloom.settings import BROADCAST_BYTES
from tests.costs import bytes_shuffled, make_long_friend_list
from tests.support import create_adjacency_df, settings, create_table_df


def test_load_and_refresh_shuffle_under_five_bytes_per_pair(spark, tmp_path):
    store = RecommendationStore(spark, str(tmp_path))
    n_pairs = 400 * 399 // 2
    changed_rows = []
    assert (
        bytes_shuffled(
            spark,
            lambda: store.load(
                create_adjacency_df(spark, [make_long_friend_list("a", 400)])
            ),
        )
        < 5 * n_pairs
    )
    updates_df = parse_adjacency(
        create_table_df(
            spark,
            "friend_updates",
            [(1, datetime(2025, 1, 1), make_long_friend_list("a", 401))],
        )
    )
    with settings(spark, {BROADCAST_BYTES.key: 0}):
        assert (
            bytes_shuffled(
                spark, lambda: changed_rows.extend(store.merge(updates_df).collect())
            )
            < 5 * n_pairs
        )
    assert [
        (row.old_mutual_friends, row.new_mutual_friends) for row in changed_rows
    ] == [(None, 1)] * 400
