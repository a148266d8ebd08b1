"""Streaming jobs are up to date after every micro-batch and restart without losing or duplicating rows."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.plans import friends_sql, inputs, streams, streams_sql, weather_sql
from tallyloom.sources.replay import as_stream
from tallyloom.sources.tables import stream_rows
from tallyloom.streaming.friends import RunningRecommendations
from tallyloom.streaming.readings import (
    CityDailySummary,
    HeatAlerts,
    ReadingsIngest,
    ReadingsJob,
    RunningHottestDays,
)
from tallyloom.streaming.seen_ids import IDS_PER_RANGE, with_id_range
from tallyloom.streaming.sessions import FeedSessions
from tallyloom.streaming.words import RunningWordCount, WindowTopWords
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    fetch_sql_rows,
    create_table_df,
    write_rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes rows to a new input file, runs the job and returns its sorted result."""
    input_dir = tmp_path / "arrivals"

    def write_and_process(job, *rows):
        write_rows(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", job.reads, rows
        )
        return collect_sorted_rows(
            job.catch_up(stream_rows(spark, str(input_dir), job.reads))
        )

    return write_and_process


def run_with_restart(spark, tables, job_type, path):
    """Fail the job after its second batch is written but before the checkpoint commit, then restart it."""

    class FailingJob(job_type):
        def commit(self, batch_df, batch_id):
            super().commit(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped on purpose")

    extra_args = (
        [inputs.cities(spark, tables)] if issubclass(job_type, ReadingsJob) else []
    )
    stream_df = as_stream(spark, tables, job_type.reads)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        FailingJob(spark, str(path), *extra_args).catch_up(stream_df)
    job = job_type(spark, str(path), *extra_args)
    job.catch_up(stream_df)
    return job


def assert_one_alert_per_hot_day(alerts_df, tables):
    candidate_alerts = set(fetch_sql_rows(tables, streams_sql.ALERTING_READINGS))
    actual_alerts = collect_sorted_rows(alerts_df)
    assert set(actual_alerts) <= candidate_alerts
    assert [row[:2] for row in actual_alerts] == sorted(
        {row[:2] for row in candidate_alerts}
    )


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (RunningWordCount, streams_sql.RUNNING_WORD_COUNT),
        (WindowTopWords, streams_sql.WINDOW_TOP_WORDS),
        (RunningRecommendations, friends_sql.FRIEND_RECOMMENDATIONS),
        (FeedSessions, streams_sql.FEED_SESSIONS),
        (RunningHottestDays, streams_sql.RANKED_HOTTEST_DAYS),
        (CityDailySummary, streams_sql.CITY_DAILY_SUMMARY),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_replayed_batch_is_applied_exactly_once(
    spark, awkward_tables, tmp_path, job_type, sql
):
    job = run_with_restart(spark, awkward_tables, job_type, tmp_path)
    assert_matches_sql(job.result(), awkward_tables, sql)


def test_each_line_is_ingested_or_quarantined_exactly_once(
    spark, awkward_tables, tmp_path
):
    job = run_with_restart(spark, awkward_tables, ReadingsIngest, tmp_path)
    assert_matches_sql(job.result(), awkward_tables, streams_sql.INGESTED_READINGS)
    distinct_quarantine_sql = (
        f"SELECT DISTINCT * FROM ({weather_sql.QUARANTINED_READINGS})"
    )
    assert_matches_sql(job.quarantine(), awkward_tables, distinct_quarantine_sql)


def test_deduplicating_batch_with_old_id_reads_only_matching_id_ranges(
    spark, cities, deliver, tmp_path
):
    def make_rows(*line_ids):
        return [
            (line_id, "feed", "file", None, "2024-7-1\t1\t5") for line_id in line_ids
        ]

    job = ReadingsIngest(spark, str(tmp_path / "job"), cities)
    deliver(job, *make_rows(*range(0, 10 * IDS_PER_RANGE, IDS_PER_RANGE)))
    late_rows = make_rows(0, 9 * IDS_PER_RANGE + 1)
    _, seen_ids_df = job.seen.table.look_up(
        with_id_range(create_table_df(spark, "reading_lines", late_rows)), ["line_id"]
    )
    assert (len(seen_ids_df.inputFiles()), len(job.seen.table.read().inputFiles())) == (
        2,
        10,
    )
    assert len(deliver(job, *late_rows)) == 11
    job.compact()
    assert len(deliver(job, *late_rows)) == 11
    assert (
        len(job.result().inputFiles()),
        len(job.seen.table.read().inputFiles()),
    ) == (1, 10)


def test_emits_one_alert_per_hot_day(spark, tables):
    assert_one_alert_per_hot_day(streams.stream_heat_alerts(spark, tables), tables)


def test_restart_does_not_lose_or_duplicate_alerts(spark, awkward_tables, tmp_path):
    job = run_with_restart(spark, awkward_tables, HeatAlerts, tmp_path)
    assert_one_alert_per_hot_day(job.result(), awkward_tables)


def test_alert_is_emitted_by_first_batch_to_reach_threshold(
    spark, cities, deliver, tmp_path
):
    job = HeatAlerts(spark, str(tmp_path / "job"), cities)
    expected_alert = ("1", date(2024, 7, 1), "Alder", 9, 35)
    assert deliver(job, (9, "feed", "file", None, "2024-7-1\t1\t35")) == [
        expected_alert
    ]
    assert deliver(job, (1, "feed", "file", None, "2024-7-1\t1\t40")) == [
        expected_alert
    ]


def test_recommendation_is_permanently_retracted_once_users_are_friends(
    spark, deliver, tmp_path
):
    job = RunningRecommendations(spark, str(tmp_path / "job"))
    assert deliver(job, (1, "file", "a b c")) == [("c", "b", 1)]
    assert deliver(job, (2, "file", "b c")) == []
    assert deliver(job, (3, "file", "d b c")) == []


def test_late_event_merges_two_sessions(spark, deliver, tmp_path):
    job = FeedSessions(spark, str(tmp_path / "job"))
    first_ts = datetime(2024, 1, 1)
    middle_ts = datetime(2024, 1, 1, 12)
    last_ts = datetime(2024, 1, 2)
    initial_sessions = deliver(
        job, (1, "feed", "file", first_ts, None), (2, "feed", "file", last_ts, None)
    )
    assert initial_sessions == [
        ("feed", first_ts, first_ts, 1),
        ("feed", last_ts, last_ts, 1),
    ]
    assert deliver(job, (3, "feed", "file", middle_ts, None)) == [
        ("feed", first_ts, last_ts, 3)
    ]


def test_multi_file_table_is_replayed_without_copying(spark, tmp_path):
    for n in range(6):
        write_rows(
            tmp_path / f"friend_lines.parquet/{n}.parquet",
            "friend_lines",
            [(n, "file", "a b")],
        )
    batches = []
    stream_df = as_stream(spark, str(tmp_path), "friend_lines").select(
        "_metadata.file_path"
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    batch_writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
    ).trigger(availableNow=True)
    batch_writer.start().awaitTermination()
    assert [len(batch) for batch in batches] == [2, 2, 2]
    assert all(tmp_path.name in path for batch in batches for (path,) in batch)
