"""Tests that weighted recommendations shuffle friend lists and generate pairs in the tasks that aggregate them."""

import math

import pytest

from tallyloom.friends.recommendations import weighted_recommendations
from tests.costs import bytes_shuffled, make_long_friend_list
from tests.support import create_adjacency_df


def test_pairs_from_long_friend_list_are_not_shuffled(spark):
    adjacency = create_adjacency_df(spark, [make_long_friend_list("a", 400)])
    n_pairs = 400 * 399 // 2
    actual = []
    assert (
        bytes_shuffled(
            spark, lambda: actual.extend(weighted_recommendations(adjacency).collect())
        )
        < 5 * n_pairs
    )
    assert len({row[:2] for row in actual}) == len(actual) == n_pairs
    assert list({row[2:] for row in actual}) == [
        pytest.approx((1, 1 / math.log(400), 1))
    ]
