"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallyloom.corpus.counts import word_count
from tallyloom.corpus.index import inverted_index
from tallyloom.operators.partitioning import merge_totals, keeping_partitions
from tallyloom.plans import corpus, friends, inputs, weather
from tallyloom.settings import BROADCAST_BYTES
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.replay import split_by_arrival
from tallyloom.sources.results import filter_new_rows, write_result
from tallyloom.weather.jobs import secondary_sort
from tallyloom.weather.peaks import daily_peak, monthly_hottest_days
from tallyloom.workspace import checkpoint
from tests.support import get_query_plan, collect_sorted_rows, settings


def test_word_count_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, sample_tables
):
    plan = get_query_plan(word_count(inputs.text_lines(spark, sample_tables)))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan.partition("Exchange")[2]
    assert "ReadSchema: struct<line:string>" in plan


def test_readings_are_parsed_once_and_broadcast_joined_before_shuffle(
    spark, sample_tables
):
    plan = get_query_plan(monthly_hottest_days(inputs.readings(spark, sample_tables)))
    before_first_shuffle = plan.rpartition("Exchange hashpartitioning")[2]
    assert "BroadcastHashJoin" in before_first_shuffle
    assert "ReadSchema: struct<line:string>" in before_first_shuffle
    assert len(re.findall(r"try_cast\(\S+ as date\)", plan)) == 1


def test_arrival_cutoff_is_pushed_down_to_scan(spark, sample_tables):
    _, incremental_df = split_by_arrival(
        inputs.reading_lines(spark, sample_tables), "2024-07-01"
    )
    assert "GreaterThanOrEqual(arrived_at" in get_query_plan(incremental_df)


@pytest.mark.parametrize(
    "query",
    [corpus.top_words_per_folder, corpus.file_keywords, friends.top_recommendations],
)
def test_top_n_applies_partial_window_group_limit_before_shuffle(
    spark, sample_tables, query
):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_query_plan(query(spark, sample_tables))
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus.word_count_folded,
        corpus.word_count_by_language,
        weather.temperature_rollup,
        weather.warming_trends,
        friends.hub_limited_recommendations,
        friends.weighted_recommendations,
        friends.pair_expansion_profile,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, sample_tables, query
):
    forbidden_pattern = "Python|CartesianProduct|NestedLoop|SinglePartition"
    assert not re.search(forbidden_pattern, get_query_plan(query(spark, sample_tables)))


@pytest.mark.parametrize("n_changes", [0, 2])
def test_small_batch_is_joined_without_shuffling_stored_table(
    spark, tmp_path, n_changes
):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    for value in range(n_changes + 1):
        table.upsert(spark.range(1000).selectExpr("id", f"{value}L AS value"))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_BYTES.key: 1000}
    ):
        matched_df = table.with_stored(spark.range(3))
        fragments_above_scans = get_query_plan(matched_df).split("FileScan")[:-1]
    assert fragments_above_scans
    for fragment in fragments_above_scans:
        assert re.search(
            r"BroadcastHashJoin .* LeftSemi", fragment.rpartition("Exchange")[2]
        )
    assert [row.stored.value for row in matched_df.collect()] == [n_changes] * 3


def test_merge_totals_shuffles_changes_but_not_existing_totals(spark):
    changes_df = spark.range(90).selectExpr("id % 30 AS key", "id % 30 AS amount")
    with keeping_partitions(spark):
        totals_df = checkpoint(merge_totals(changes_df, changes_df, ["key"]))
        merged_df = merge_totals(
            totals_df.filter("amount < 60"), changes_df.filter("key < 20"), ["key"]
        )
        assert get_query_plan(merged_df).count("Exchange") == 1
        assert "ExistingRDD" not in get_query_plan(merged_df).partition("Exchange")[2]
        assert collect_sorted_rows(merged_df) == [
            (key, key * (9 if key < 10 else 3)) for key in range(20)
        ]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_daily_peak_uses_hash_aggregation_before_any_sort(spark, sample_tables):
    first_stage = get_query_plan(
        daily_peak(inputs.readings(spark, sample_tables))
    ).rpartition("Exchange hashpartitioning")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_global_sort_reads_each_row_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    readings_df = spark.range(500).selectExpr(
        "DATE '2024-01-01' AS observed_on", "'a' AS location", "id AS temperature"
    )
    assert (
        len(
            secondary_sort(
                readings_df.mapInArrow(count_rows, readings_df.schema)
            ).collect()
        )
        == rows_read.value
        == 500
    )


def test_inverted_index_shuffles_position_arrays_instead_of_occurrences(
    spark, sample_tables
):
    plan = get_query_plan(inverted_index(inputs.text_lines(spark, sample_tables)))
    assert plan.count("Exchange") == 1
    assert "positions:array<bigint>" in plan and "Generate" not in plan


@pytest.mark.parametrize(
    ("limit", "broadcast_joins"), [(0, []), (10_000, ["LeftSemi, BuildRight"])]
)
def test_filter_new_rows_broadcasts_only_small_batches_and_never_stored_ids(
    spark, tmp_path, limit, broadcast_joins
):
    stored_df = write_result(spark.range(1000), str(tmp_path))
    with settings(spark, {BROADCAST_BYTES.key: limit}):
        new_rows_df = filter_new_rows(spark.range(990, 1002), stored_df, ["id"])
    assert (
        re.findall(r"BroadcastHashJoin .* (\w+, Build\w+)", get_query_plan(new_rows_df))
        == broadcast_joins
    )
    assert "GreaterThanOrEqual(id,990)" in get_query_plan(new_rows_df)
    assert sorted(row.id for row in new_rows_df.collect()) == [1000, 1001]
