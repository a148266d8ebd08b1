"""Tests for parsing raw lines into words, dates, readings and friend lists.

All input lines, including the malformed ones, are synthetic.
"""

import re
from datetime import date

import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PySparkException

from tallyloom.friends.recommendations import friend_recommendations
from tallyloom.operators.records import cast_measure, normalize_dates, tokenize
from tallyloom.weather.cities import read_dictionary
from tallyloom.weather.peaks import monthly_first_days, monthly_hottest_days
from tallyloom.weather.readings import valid_readings
from tests.support import create_adjacency_df, create_lines_df, collect_sorted_rows

_DAYS_IN_400_YEARS = 146_097


def parse_date_reference(text: str) -> date | None:
    match = re.match(r" *([0-9]+)- *([0-9]+)- *([0-9]+)", text)
    if not match or max(map(int, match.groups())) > 9999:
        return None
    year, month, day = map(int, match.groups())
    year, month_index = divmod(year * 12 + month - 1, 12)
    # Use the 400-year Gregorian cycle to handle years outside Python's supported date range.
    cycles, year_index = divmod(year - 1, 400)
    ordinal = (
        date(year_index + 1, month_index + 1, 1).toordinal()
        + cycles * _DAYS_IN_400_YEARS
        + day
        - 1
    )
    return date.fromordinal(ordinal) if 1 <= ordinal <= date.max.toordinal() else None


def _date_field_strategy(typical_range: range):
    number = strategies.sampled_from(typical_range) | strategies.integers(0, 11_000)
    padding = strategies.sampled_from(["", "", "", "0", "000", " ", "+"])
    return strategies.builds("{}{}".format, padding, number)


date_texts = strategies.builds(
    "{}-{}{}{}{}".format,
    _date_field_strategy(range(1500, 2100)),
    _date_field_strategy(range(14)),
    strategies.sampled_from(["-", "-", "-", "/", " "]),
    _date_field_strategy(range(33)),
    strategies.sampled_from(
        ["", " 22:22:22", "T1", "junk", "-", "\x0b", ".5", "\u0665"]
    ),
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(strategies.lists(date_texts, min_size=40, max_size=80))
def test_normalize_dates_matches_reference_parser(spark, texts):
    parsed_rows = normalize_dates(
        create_lines_df(spark, texts), "line", "date"
    ).collect()
    assert {row.line: row.date for row in parsed_rows} == {
        text: parse_date_reference(text) for text in texts
    }


def test_normalize_dates_rolls_over_and_parses_year_literally(spark):
    expected = {
        "2019-2-30": date(2019, 3, 2),
        "2019-13-1": date(2020, 1, 1),
        "2019-3-0": date(2019, 2, 28),
        "19-6-1": date(19, 6, 1),
        "2019-06-01junk": date(2019, 6, 1),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2019",
                "2019-6",
                "2019/6/1",
                "+2019-6-1",
                "12019-6-1",
                "9999-12-32",
                "0000-1-1",
            ]
        ),
    }
    assert (
        dict(
            collect_sorted_rows(
                normalize_dates(create_lines_df(spark, expected), "line", "date")
            )
        )
        == expected
    )


def test_tokenize_splits_on_only_five_whitespace_characters(spark):
    lines = [
        "To be,  or\tnot\fto\r\nbe",
        "",
        None,
        "a\x0bb c\xa0d e\N{IDEOGRAPHIC SPACE}f",
    ]
    tokens = [row.word for row in tokenize(create_lines_df(spark, lines)).collect()]
    assert tokens == [
        "To",
        "be,",
        "or",
        "not",
        "to",
        "be",
        "a\x0bb",
        "c\xa0d",
        "e\N{IDEOGRAPHIC SPACE}f",
    ]


def test_cast_measure_accepts_only_plain_32_bit_integers(spark):
    expected = {"+5": 5, "-0": 0, "0000000000007": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["2147483648", " 39", "39 ", "39\n", "39.0", "1e2", "+", ""]
    )
    assert (
        dict(
            collect_sorted_rows(
                cast_measure(create_lines_df(spark, expected), "line", "value")
            )
        )
        == expected
    )


def test_strict_mode_drops_lines_without_a_date(spark, cities):
    lines = [
        "date\tcity\ttemp",
        "2019/6/1\t1\t5",
        "junk",
        "2019-06-01junk\t\t1\t+5\textra",
    ]
    readings_df = valid_readings(create_lines_df(spark, lines), cities).select(
        "observed_on", "location", "temperature"
    )
    assert collect_sorted_rows(readings_df) == [(date(2019, 6, 1), "Alder", 5)]


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("", "empty"),
        ("2019-6-1\t1", "missing_field"),
        ("2019-6-1\t1\t39.5", "bad_temperature"),
        ("2019-6-1\t01\t5", "No dictionary entry for .*01"),
    ],
)
def test_strict_mode_fails_on_other_invalid_lines_despite_column_pruning(
    spark, cities, line, message
):
    lines_df = create_lines_df(spark, ["2019-6-1\t1\t5", line])
    with pytest.raises(PySparkException, match=message):
        valid_readings(lines_df, cities).count()
    assert valid_readings(lines_df, cities, "drop").count() == 1


def test_read_dictionary_keeps_last_entry_for_duplicate_code(spark, tmp_path):
    path = tmp_path / "cities.txt"
    path.write_bytes(b"1 Old\n2 New Town\r\n3  Gap\n1 Alder\n")
    assert collect_sorted_rows(read_dictionary(spark, str(path))) == [
        ("1", "Alder"),
        ("2", "New"),
        ("3", ""),
    ]


@pytest.mark.parametrize("bad_line", ["", "7", "7  "])
def test_read_dictionary_fails_on_missing_name_unless_in_drop_mode(
    spark, tmp_path, bad_line
):
    path = tmp_path / "cities.txt"
    path.write_text(f"{bad_line}\n1 Alder\n")
    with pytest.raises(PySparkException, match="Invalid dictionary line"):
        read_dictionary(spark, str(path)).count()
    assert collect_sorted_rows(read_dictionary(spark, str(path), "drop")) == [
        ("1", "Alder")
    ]


def test_monthly_first_and_hottest_days_differ(spark, cities):
    lines = [
        "2020-7-1\t1\t20",
        "2020-7-1\t2\t25",
        "2020-7-2\t1\t10",
        "2020-7-15\t2\t40",
        "2020-7-15\t1\t39",
    ]
    lines += [
        "2020-7-20\t1\t35",
        "2020-12-3\t2\t-5",
        "2020-12-3\t1\t-5",
        "2021-7-9\t2\t30",
    ]
    readings_df = valid_readings(create_lines_df(spark, lines), cities)
    single_day_months = [(2020, 12, 1, 3, "Alder", -5), (2021, 7, 1, 9, "Birch", 30)]
    earliest_days = [(2020, 7, 1, 1, "Birch", 25), (2020, 7, 2, 2, "Alder", 10)]
    hottest_days = [(2020, 7, 1, 15, "Birch", 40), (2020, 7, 2, 20, "Alder", 35)]
    assert (
        collect_sorted_rows(monthly_first_days(readings_df))
        == earliest_days + single_day_months
    )
    assert (
        collect_sorted_rows(monthly_hottest_days(readings_df))
        == hottest_days + single_day_months
    )


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        pytest.param(
            ["  a  b   c ", "", "a"], [("c", "b", 1)], id="greater name first"
        ),
        pytest.param(["a b c", "b c"], [], id="one-way listing excludes"),
        pytest.param(["a b c", "a b c"], [("c", "b", 2)], id="repeated line"),
        pytest.param(["a b", "a c"], [], id="lines are not merged"),
        pytest.param(["a b b c"], [("b", "b", 1), ("c", "b", 2)], id="repeated friend"),
        pytest.param(["a a b"], [], id="owner in own list"),
        pytest.param(["a b\tc d"], [("d", "b\tc", 1)], id="tab is no separator"),
        pytest.param(
            ["x c-b a", "y c b-a"],
            [("c", "b-a", 1), ("c-b", "a", 1)],
            id="hyphens do not merge",
        ),
    ],
)
def test_friend_lists_are_scored_without_normalization(spark, lines, expected):
    assert (
        collect_sorted_rows(friend_recommendations(create_adjacency_df(spark, lines)))
        == expected
    )
