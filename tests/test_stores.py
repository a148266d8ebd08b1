"""Stores handle out-of-order batches, replayed batches and retries after a failure."""

import shutil
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloom.friends.lists import parse_adjacency
from tallyloom.friends.recommendations import friend_recommendations
from tallyloom.friends.stores import FriendListStore, RecommendationStore
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.weather.readings import valid_readings
from tallyloom.weather.stores import CorrectionStore, DailyPeakStore, YearStore
from tests.support import create_adjacency_df, collect_sorted_rows, create_table_df

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)
SCHEMA = "key string, value int"


@pytest.fixture
def readings_of(spark, cities):
    def create_readings_df(*lines):
        rows = [
            (line_id, "feed", "file", arrived_at, line)
            for line_id, arrived_at, line in lines
        ]
        return valid_readings(
            create_table_df(spark, "reading_lines", rows), cities, "drop"
        )

    return create_readings_df


def create_updates_df(spark, *rows):
    return parse_adjacency(create_table_df(spark, "friend_updates", rows))


def test_keyed_table_compacts_changes_and_retains_version_history(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], max_changes=2, n_buckets=1
    )
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2), ("c", 2)],
        [("b", None)],
        [("b", 4), ("c", None)],
        [("a", 5)],
    ]
    state, expected_snapshots = {}, []
    for batch in batches:
        table.upsert(
            spark.createDataFrame(batch, SCHEMA), delete_where=F.isnull("value")
        )
        state = {
            key: value
            for key, value in (state | dict(batch)).items()
            if value is not None
        }
        expected_snapshots.append(sorted(state.items()))
    assert [
        collect_sorted_rows(table.read(version)) for version in range(len(batches))
    ] == expected_snapshots
    assert table.superseded_folders()


def test_upsert_reads_and_writes_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], max_changes=2, n_buckets=4
    )
    table.replace(
        spark.range(20_000).selectExpr("md5(string(id)) AS key", "0 AS value")
    )
    initial_files = set(tmp_path.rglob("part-*"))
    batch_df = spark.sql("SELECT md5('7') AS key")
    for value in (1, None, 3, 4):
        table.upsert(
            batch_df.withColumn("value", F.lit(value).cast("int")),
            delete_where=F.isnull("value"),
        )
    [bucket] = {
        path.parent.name for path in set(tmp_path.rglob("part-*")) - initial_files
    }
    assert {
        path.split("/")[-2] for path in table.with_stored(batch_df).inputFiles()
    } == {bucket}
    # The change files were compacted together, but are too small to justify rewriting the whole bucket.
    assert [folder.split("/")[-2] for folder in table.superseded_folders()] == [
        "_version=1",
        "_version=2",
    ]
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (0, 19_999),
        (4, 1),
    ]


def test_latest_version_lookup_avoids_linear_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for latest in (-1, 0, 1, 2, 4095, 5000):
        with patch.object(
            table, "_is_complete", side_effect=range(latest + 1).__contains__
        ) as mock_is_complete:
            assert table.version() == latest and mock_is_complete.call_count < 30


def test_compaction_is_atomic_sorts_rows_and_is_idempotent(
    spark, readings_of, tmp_path
):
    store = YearStore(spark, str(tmp_path))
    store.merge(readings_of((9, None, "2021-1-1\t1\t5")))
    for line_id, line in enumerate(
        ["2020-3-1\t1\t5", "2020-1-2\t1\t5", "2020-1-2\t1\t8"]
    ):
        store.merge(readings_of((line_id, None, line)))
    rows_before = collect_sorted_rows(store.read())
    with patch(
        "tallyloom.sources.folder_table.write_new_text", side_effect=InterruptedError
    ):
        with pytest.raises(InterruptedError):
            store.compact()
    assert collect_sorted_rows(store.read()) == rows_before

    assert collect_sorted_rows(
        store.compact().select("year", "files_before", "files_after")
    ) == [(2020, 3, 1), (2021, 1, 1)]
    assert [row.line_id for row in store.table.read([2020]).collect()] == [2, 1, 0]
    assert all("year=2020" in folder for folder in store.table.superseded_folders())
    files_after_compaction = set(tmp_path.rglob("part-*"))
    store.compact()
    assert set(tmp_path.rglob("part-*")) == files_after_compaction
    store.merge(readings_of((0, None, "2020-3-1\t1\t5"), (10, None, "2020-3-1\t1\t5")))
    assert collect_sorted_rows(store.read().select("line_id")) == [
        (0,),
        (1,),
        (2,),
        (9,),
        (10,),
    ]


def test_failed_write_is_not_visible_and_retry_reuses_its_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    table.replace(df)
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(df.withColumn("value", F.raise_error("stopped").cast("int")))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(df.withColumn("value", F.lit(2)))
    assert (table.version(), collect_sorted_rows(table.read())) == (1, [("a", 2)])


def test_backfill_writes_only_affected_partitions_and_is_idempotent(
    spark, readings_of, tmp_path
):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("year=*/*/part-*")
        }

    store = YearStore(spark, str(tmp_path))
    store.merge(readings_of((1, None, "2020-1-1\t1\t5"), (2, None, "2021-1-1\t1\t5")))
    initial_mtimes = get_file_mtimes()
    batch_df = readings_of(
        (1, None, "2020-1-1\t1\t5"),
        (3, None, "2021-1-1\t1\t5"),
        (3, None, "2021-1-1\t1\t5"),
    )
    store.merge(batch_df)
    backfilled_mtimes = get_file_mtimes()
    assert initial_mtimes.items() < backfilled_mtimes.items()
    assert {
        path.parents[1].name
        for path in backfilled_mtimes.keys() - initial_mtimes.keys()
    } == {"year=2021"}
    store.merge(batch_df)
    assert get_file_mtimes() == backfilled_mtimes
    assert collect_sorted_rows(store.read().select("line_id", "year")) == [
        (1, 2020),
        (2, 2021),
        (3, 2021),
    ]


def test_orphaned_files_from_killed_append_are_not_committed(
    spark, readings_of, tmp_path
):
    batch_df = readings_of((1, None, "2020-1-1\t1\t5"))
    YearStore(spark, str(tmp_path / "finished")).merge(batch_df)
    # Simulate the temporary output left by a job that is killed after a task has finished.
    shutil.copytree(
        tmp_path / "finished", tmp_path / "store/_temporary/0/task_0_0001_m_000000"
    )
    store = YearStore(spark, str(tmp_path / "store"))
    store.merge(batch_df)
    assert store.read().count() == 1


def test_daily_peak_merge_is_idempotent(spark, readings_of, tmp_path):
    store = DailyPeakStore(spark, str(tmp_path))
    store.merge(readings_of((1, None, "2024-1-1\t2\t5"), (2, None, "2024-1-2\t2\t5")))
    batch_df = readings_of(
        (3, None, "2024-1-1\t1\t5"),
        (4, None, "2024-1-2\t1\t4"),
        (5, None, "2024-1-3\t1\t0"),
    )
    expected_peaks = [
        (date(2024, 1, 1), "Alder", 5),
        (date(2024, 1, 2), "Birch", 5),
        (date(2024, 1, 3), "Alder", 0),
    ]
    assert [row[3] for row in collect_sorted_rows(store.merge(batch_df))] == [
        "updated",
        "unchanged",
        "inserted",
    ]
    assert collect_sorted_rows(store.merge(batch_df)) == [
        (*peak, "unchanged") for peak in expected_peaks
    ]


def test_stale_or_invalid_line_does_not_overwrite_correction(
    spark, readings_of, tmp_path
):
    store = CorrectionStore(spark, str(tmp_path))
    correction_df = readings_of(
        (1, LATE, "2024-1-1 9:00\t1\t7"), (2, LATE, "2024-1-1 9:00\t1\tseven")
    )
    original_df = readings_of(
        (3, EARLY, "2024-1-1 9:00\t1\t70"), (4, None, "2024-1-1 9:00\t1\t71")
    )
    for batch_df in (original_df, correction_df, original_df, correction_df):
        store.merge(batch_df)
    assert collect_sorted_rows(store.read()) == [("1", "2024-1-1 9:00", 7, 1)]


def test_stale_update_does_not_overwrite_newer_friend_list(spark, tmp_path):
    store = FriendListStore(spark, str(tmp_path))
    store.load(create_adjacency_df(spark, ["a b", "c b", "c a a c"]))
    newer_df = create_updates_df(spark, (1, LATE, "a z y"))
    older_df = create_updates_df(spark, (2, EARLY, "a x"), (3, EARLY, "d"))
    for batch_df in (newer_df, older_df, older_df):
        store.merge(batch_df)
    assert collect_sorted_rows(store.read()) == [
        ("a", ["y", "z"], LATE),
        ("c", ["a", "b"], None),
        ("d", [], EARLY),
    ]


def test_interrupted_merge_is_applied_exactly_once_on_retry(spark, tmp_path):
    store = RecommendationStore(spark, str(tmp_path))
    store.load(create_adjacency_df(spark, ["a b c d", "a b c d", "b c", "e c d"]))
    rows_before = collect_sorted_rows(store.read())
    batch_df = create_updates_df(spark, (1, EARLY, "a b c f f"), (2, EARLY, "b"))

    with patch.object(
        store.lines, "upsert", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        store.merge(batch_df)
    assert collect_sorted_rows(store.read()) == rows_before

    assert ("c", "b", None, 1) in collect_sorted_rows(store.merge(batch_df))
    assert store.merge(batch_df).isEmpty()
    expected_df = friend_recommendations(
        create_adjacency_df(spark, ["a b c f f", "e c d"])
    )
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(expected_df)


def test_merge_raises_after_incomplete_reload(spark, tmp_path):
    store = RecommendationStore(spark, str(tmp_path))
    store.load(create_adjacency_df(spark, ["a b c"]))
    with patch.object(
        store.lines, "replace", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        store.load(create_adjacency_df(spark, ["x y z"]))
    with pytest.raises(RuntimeError, match="whole load"):
        store.merge(create_updates_df(spark, (1, EARLY, "a b d")))
    assert collect_sorted_rows(store.read()) == [("c", "b", 1)]
