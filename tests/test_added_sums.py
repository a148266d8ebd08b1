"""Tests that streaming jobs update stored sums incrementally without shuffling the existing table."""

import pytest

from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.streaming.friends import RunningRecommendations
from tests.costs import bytes_shuffled, make_long_friend_list
from tests.support import create_adjacency_df, collect_sorted_rows

SCHEMA = "key string, value bigint"


def test_batch_shuffle_bytes_per_pair_are_bounded(spark, tmp_path):
    job = RunningRecommendations(spark, str(tmp_path))
    n_pairs = 400 * 399 // 2
    job.commit(create_adjacency_df(spark, [make_long_friend_list("a", 400)]), 0)
    assert (
        bytes_shuffled(
            spark,
            lambda: job.commit(
                create_adjacency_df(spark, [make_long_friend_list("b", 400)]), 1
            ),
        )
        < 5 * n_pairs
    )
    assert collect_sorted_rows(job.result().groupBy("mutual_friends").count()) == [
        (2, n_pairs)
    ]


def test_add_after_upsert_merges_increments_idempotently(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], max_changes=1, n_buckets=2
    )
    for value in (1, 10):
        table.upsert(spark.createDataFrame([("a", value)], SCHEMA))
    increments = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    for version in (2, 3, 3, 4, 5):
        table.add(increments, version)
        assert collect_sorted_rows(table.read()) == [
            ("a", 9 + version),
            ("b", 2 * version - 2),
        ]
    with pytest.raises(RuntimeError, match="cannot mix"):
        table.upsert(increments)
