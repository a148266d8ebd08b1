"""Tests of the generic operators' large-table code paths against plain Python reference results."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloom.operators.joins import HotKeys, join_lookup, skew_join
from tallyloom.operators.ordering import (
    next_per_group,
    number_repetitive_rows,
    number_rows,
    running_total_per_group,
    running_totals,
)
from tallyloom.operators.pairs import group_pairs, list_pairs
from tallyloom.operators.ranking import first_n_per_group
from tallyloom.settings import BROADCAST_BYTES
from tests.support import (
    get_largest_partition_fraction,
    get_query_plan,
    collect_sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(4000).select("id", (F.col("id") % 2 * F.col("id")).alias("key"))


def test_tiled_list_pairs_emits_each_pair_once(spark):
    lists = [(length, list(range(length))) for length in (0, 1, 2, 3, 8, 9, 27, 40)]
    pairs_df = list_pairs(
        spark.createDataFrame(lists, "length int, items array<int>"), "items"
    )
    expected = [
        (length, *pair) for length, items in lists for pair in combinations(items, 2)
    ]
    assert collect_sorted_rows(pairs_df) == expected


@pytest.mark.parametrize("leading", [0, 1, 13, 40])
def test_list_pairs_can_be_limited_to_pairs_with_a_leading_item(spark, leading):
    lists_df = spark.createDataFrame([(list(range(40)),)], "items array<int>")
    expected = [pair for pair in combinations(range(40), 2) if pair[0] < leading]
    assert (
        collect_sorted_rows(list_pairs(lists_df, "items", F.lit(leading))) == expected
    )


def test_tiled_group_pairs_emits_each_pair_once(spark):
    sizes = (1, 2, 7, 30)
    members = [(size, item, size) for size in sizes for item in range(size)]
    members_df = spark.createDataFrame(members, "group int, item int, size int")
    pairs_df = group_pairs(members_df, "group", "item", "size")
    actual_df = pairs_df.select(
        "group", F.least("left", "right"), F.greatest("left", "right")
    )
    assert collect_sorted_rows(actual_df) == [
        (size, *pair) for size in sizes for pair in combinations(range(size), 2)
    ]


def test_list_pairs_distributes_long_list_across_partitions(spark):
    lists_df = spark.range(1).select(F.sequence(F.lit(1), F.lit(1000)).alias("items"))
    assert get_largest_partition_fraction(list_pairs(lists_df, "items")) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    tags = [(0, "a"), (0, "b"), (3, "c"), (4, "d"), (None, "e")]
    tags_df = spark.createDataFrame(tags, "key long, tag string")
    assert collect_sorted_rows(
        skew_join(skewed, tags_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(tags_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    names_df = skewed.select("key").distinct().withColumn("name", F.hex("key"))
    assert get_largest_partition_fraction(skewed.join(names_df, "key")) > 0.5
    assert get_largest_partition_fraction(skew_join(skewed, names_df, ["key"])) < 0.25


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        HotKeys().join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2000, True), (1000, False)])
def test_lookup_table_is_broadcast_only_if_measured_size_is_within_limit(
    spark, limit, is_broadcast
):
    facts_df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "code string")
    long_name = "x" * 1500
    lookup_df = spark.createDataFrame([("a", long_name)], "code string, name string")
    with settings(spark, {BROADCAST_BYTES.key: limit}):
        all_rows_df, matched_df, strict_df = (
            join_lookup(facts_df, lookup_df, ["code"], on_missing)
            for on_missing in ("keep", "drop", "fail")
        )
    assert ("BroadcastHashJoin" in get_query_plan(all_rows_df)) == is_broadcast
    assert collect_sorted_rows(all_rows_df) == [
        (None, None),
        ("a", long_name),
        ("a", long_name),
        ("b", None),
    ]
    assert matched_df.count() == 2
    with pytest.raises(PySparkException, match="No dictionary entry"):
        strict_df.count()


def test_number_rows_distributes_duplicates_and_leaves_no_gaps(skewed):
    numbered_df = number_rows(skewed.select("key"), ["key"])
    keys = sorted(row.key for row in skewed.collect())
    assert collect_sorted_rows(numbered_df.select("position", "key")) == list(
        enumerate(keys, start=1)
    )
    assert get_largest_partition_fraction(numbered_df) < 0.25


def test_running_totals_accumulate_across_range_partitions(skewed):
    totals_df = running_totals(skewed, [F.desc("id")], total=F.col("key"))
    keys = [row.key for row in skewed.orderBy(F.desc("id")).collect()]
    assert [row.total for row in totals_df.orderBy(F.desc("id")).collect()] == list(
        accumulate(keys)
    )


def test_running_total_and_lead_are_exact_when_groups_span_partitions(spark):
    rng = random.Random(3)
    rows = [
        ("big" if rng.random() < 0.8 else f"g{rng.randrange(20)}", i**3)
        for i in range(2000)
    ]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "group string, at long")
    group_counts, expected_totals = Counter(), []
    for group, at in rows:
        group_counts[group] += 1
        expected_totals.append((group, at, group_counts[group]))
    value_by_position = {
        (group, position): at for group, at, position in expected_totals
    }
    expected_leads = [
        (group, at, value_by_position.get((group, position + 1)))
        for group, at, position in expected_totals
    ]

    totals_df = running_total_per_group(df, ["group"], ["at"], F.lit(1), "number")
    assert collect_sorted_rows(totals_df) == sorted(expected_totals)
    assert collect_sorted_rows(
        next_per_group(df, ["group"], "at", F.col("at"), "next")
    ) == sorted(expected_leads)
    assert get_largest_partition_fraction(totals_df) < 0.4


def test_first_n_per_group_rejects_limit_below_one(skewed):
    with pytest.raises(ValueError, match="at least 1"):
        first_n_per_group(skewed, ["key"], ["id"], 0)


def test_heavily_duplicated_row_is_numbered_in_balanced_partitions(spark):
    df = spark.range(200_000).selectExpr("if(id % 1000 = 0, id, 500) AS value")
    numbered_df = number_repetitive_rows(df, ["value"])
    values = sorted(row.value for row in df.collect())
    assert numbered_df.collect() == [
        (value, position) for position, value in enumerate(values, 1)
    ]
    assert (
        get_largest_partition_fraction(numbered_df)
        < 1.01 / spark.sparkContext.defaultParallelism
    )
