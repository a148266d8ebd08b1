"""Weather jobs that read and write files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.keys import day_key
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ordering import number_repetitive_rows
from tallyloom.operators.records import OnInvalid, format_keys, with_date_parts
from tallyloom.sources.filesystem import validate_output_path
from tallyloom.sources.results import write_result
from tallyloom.sources.text_files import read_lines, write_key_values
from tallyloom.weather.cities import read_dictionary
from tallyloom.weather.quality import FILE, file_verdicts, rejected_lines
from tallyloom.weather.readings import classify_lines, valid_readings
from tallyloom.workspace import checkpoint


def read_readings(
    spark: SparkSession,
    input_path: str,
    dictionary_path: str,
    on_invalid: OnInvalid = "fail",
) -> DataFrame:
    """Load valid readings from text files and join city names from a dictionary file."""
    cities = read_dictionary(spark, dictionary_path, on_invalid)
    return valid_readings(read_lines(spark, input_path), cities, on_invalid)


def publish_monthly_days(
    spark: SparkSession,
    input_path: str,
    dictionary_path: str,
    output_path: str,
    select_days: Callable[[DataFrame, int], DataFrame],
    days_per_month: int = 2,
    on_invalid: OnInvalid = "fail",
) -> DataFrame:
    """Write selected days of each month as ``year-month-day@location TAB temperature`` lines in date order.

    ``select_days`` is ``monthly_first_days`` or ``monthly_hottest_days``. Existing output is overwritten
    only after all input has been read and validated. Returns the published days.
    """
    validate_output_path(spark, output_path, input_path, dictionary_path)
    readings = read_readings(spark, input_path, dictionary_path, on_invalid)
    days = checkpoint(
        select_days(readings, days_per_month)
        .drop("place")
        .orderBy("year", "month", "day")
    )
    write_key_values(
        format_keys(days, day_key(), "temperature"), output_path, "overwrite"
    )
    return days


def secondary_sort(readings: DataFrame) -> DataFrame:
    """Assign each reading a global ``position``, ordered by date and then by descending temperature."""
    projected = readings.select("observed_on", "location", "temperature")
    numbered = number_repetitive_rows(
        projected, ["observed_on", F.desc("temperature"), "location"]
    )
    return with_date_parts(numbered, "observed_on").select(
        "position", "year", "month", "day", "location", "temperature"
    )


def publish_sorted(readings: DataFrame, path: str) -> DataFrame:
    """Write the ``secondary_sort`` result to files whose names sort in ``position`` order."""
    return write_result(secondary_sort(readings), path)


def publish_quarantine(lines: DataFrame, cities: DataFrame, path: str) -> DataFrame:
    """Write and return the invalid lines with their rejection reasons."""
    return write_result(rejected_lines(classify_lines(lines, cities)), path)


def publish_passed_files(lines: DataFrame, cities: DataFrame, path: str) -> DataFrame:
    """Write the valid readings from files with no fatal errors, and return each file's validation result."""
    file_results = checkpoint(file_verdicts(classify_lines(lines, cities)))
    passed_lines = join_lookup(
        lines, file_results.filter("passed").select(*FILE), FILE, "drop"
    )
    readings = valid_readings(passed_lines, cities, "drop")
    columns = ["line_id", *FILE, "observed_on", "city_code", "location", "temperature"]
    write_result(readings.select(*columns), path)
    return file_results
