"""Small test cases with hand-computed expected results. All input data is synthetic."""

from datetime import date, datetime

from tallyloom.corpus.index import inverted_index
from tallyloom.corpus.search import phrase_search
from tallyloom.friends.lists import parse_adjacency
from tallyloom.friends.updates import friendship_churn, friendship_history
from tallyloom.weather.climate import trusted_readings
from tallyloom.weather.peaks import monthly_hottest_days
from tallyloom.weather.quality import feed_scorecard
from tallyloom.weather.readings import classify_lines, valid_readings
from tallyloom.weather.series import fill_short_gaps
from tests.support import create_adjacency_df, collect_sorted_rows, create_table_df


def test_trusted_readings_apply_corrections_and_drop_uncorrected_outliers(
    spark, cities
):
    lines = [f"2024-7-{day} 12:00\t1\t{20 + day % 5}" for day in range(1, 25)]
    lines += [
        "2024-7-25 12:00\t1\t99",
        "2024-7-26 12:00\t1\t98",
        "2024-7-25 12:00\t1\t27",
    ]
    lines_df = create_table_df(
        spark,
        "reading_lines",
        [(line_id, "feed", "file", None, line) for line_id, line in enumerate(lines)],
    )
    hottest_days_df = monthly_hottest_days(
        trusted_readings(valid_readings(lines_df, cities))
    )
    assert collect_sorted_rows(hottest_days_df) == [
        (2024, 7, 1, 25, "Alder", 27),
        (2024, 7, 2, 4, "Alder", 24),
    ]


def test_interpolates_three_day_gap_but_not_four_day_gap(spark):
    daily_peaks = [
        ("1", date(2024, 1, day), peak) for day, peak in [(1, 0), (5, 10), (10, 0)]
    ]
    filled_df = fill_short_gaps(
        spark.createDataFrame(
            daily_peaks, "city_code string, observed_on date, peak int"
        )
    )
    assert [
        (day.day, peak, is_filled)
        for _, day, peak, is_filled in collect_sorted_rows(filled_df)
    ] == [
        (1, 0, False),
        (2, 2.5, True),
        (3, 5, True),
        (4, 7.5, True),
        (5, 10, False),
        (10, 0, False),
    ]


def test_scorecard_deduplicates_invalid_lines_and_excludes_them_from_delay_metrics(
    spark, cities
):
    arrived_at = datetime(2024, 1, 10)
    lines = [
        (1, "2024-1-9\t1\t5"),
        (2, "2024-1-6\t1\t5"),
        *[(3, "2020-1-1\t1\twarm")] * 3,
    ]
    lines_df = create_table_df(
        spark,
        "reading_lines",
        [(line_id, "north", "file", arrived_at, line) for line_id, line in lines],
    )
    assert collect_sorted_rows(feed_scorecard(classify_lines(lines_df, cities))) == [
        ("north", 3, 2, 1, 1, 4)
    ]


def test_churn_counts_both_changes_when_friend_is_removed_and_readded_in_same_week(
    spark,
):
    rows = [
        (1, datetime(2025, 1, 7), "a c"),
        (2, datetime(2025, 1, 12), "a b c"),
        (3, datetime(2025, 1, 13), "a b"),
    ]
    updates_df = parse_adjacency(create_table_df(spark, "friend_updates", rows))
    churn_df = friendship_churn(
        friendship_history(create_adjacency_df(spark, ["a b c"]), updates_df)
    )
    assert collect_sorted_rows(churn_df) == [
        (date(2025, 1, 6), 1, 1, 2),
        (date(2025, 1, 13), 0, 1, 1),
    ]


def test_phrase_matches_can_overlap_and_span_lines_and_blocks_but_not_files(spark):
    lines = [
        (1, "f", "x", None, "a a"),
        (2, "f", "x", None, "a b"),
        (3, "f", "y", None, "a"),
    ]
    phrases_df = create_table_df(
        spark,
        "search_phrases",
        [(1, "a a"), (2, " a\ta "), (3, "b a"), (4, "a a a b"), (5, "A")],
    )
    matches_df = phrase_search(
        inverted_index(create_table_df(spark, "text_lines", lines)),
        phrases_df,
        block_words=2,
    )
    assert collect_sorted_rows(matches_df.drop("folder")) == [
        (1, "x", 1),
        (1, "x", 2),
        (2, "x", 1),
        (2, "x", 2),
        (4, "x", 1),
    ]
