"""Parsing and validation of raw ``date TAB city code TAB temperature`` lines into typed readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import Lookup, join_lookup
from tallyloom.operators.records import (
    OnInvalid,
    cast_measure,
    evaluate_once,
    filter_valid,
    normalize_dates,
    split_fields,
)

FIELDS = ("observed_at", "city_code", "temperature_text")
# Readings with the same observation key are corrections: keep the latest arrival, then the highest ID.
OBSERVATION = ("city_code", "observed_at")
RECENCY = ("arrived_at", "line_id")

# Headers and comments do not start with a date, so this is the only error that a strict job tolerates.
NON_FATAL_REASON = "bad_date"


def parse_readings(lines: DataFrame) -> DataFrame:
    """Split each line into three fields and parse ``observed_on`` and ``temperature``, null where invalid."""
    with_dates = normalize_dates(
        split_fields(lines, FIELDS), "observed_at", "observed_on"
    )
    typed = cast_measure(with_dates, "temperature_text", "temperature")
    return evaluate_once(typed, [*FIELDS, "observed_on", "temperature"])


def filter_valid_readings(
    parsed: DataFrame, on_invalid: OnInvalid = "fail"
) -> DataFrame:
    """Keep the parsed lines that have a date, a city code and a temperature.

    A line whose first field is not a date is always dropped. Any other invalid line fails the job,
    unless ``on_invalid`` is ``drop``.
    """
    reason = _parse_error_reason()
    error_message = F.format_string("Invalid reading (%s)", reason)
    non_fatal = filter_valid(
        parsed,
        reason.isNull() | (reason == NON_FATAL_REASON),
        error_message,
        on_invalid,
    )
    return non_fatal.filter(~reason.eqNullSafe(NON_FATAL_REASON))


def valid_readings(
    lines: DataFrame, cities: DataFrame | Lookup, on_invalid: OnInvalid = "fail"
) -> DataFrame:
    """Parse lines and return the valid readings, with the city name added as ``location``.

    An unknown city code is treated like any other invalid field.
    """
    readings = filter_valid_readings(parse_readings(lines), on_invalid)
    return join_lookup(readings, cities, ["city_code"], on_invalid)


def classify_lines(lines: DataFrame, cities: DataFrame | Lookup) -> DataFrame:
    """Parse all lines, join the city lookup and add a rejection ``reason``, which is null for valid lines.

    ``fatal`` indicates whether the line would fail a strict job.
    """
    with_location = join_lookup(parse_readings(lines), cities, ["city_code"], "keep")
    reason = _parse_error_reason().when(F.col("location").isNull(), "unknown_city")
    is_fatal = F.coalesce(F.col("reason") != NON_FATAL_REASON, F.lit(False))
    return with_location.withColumn("reason", reason).withColumn("fatal", is_fatal)


def _parse_error_reason() -> Column:
    return (
        F.when(F.col("observed_at").isNull(), "empty")
        .when(F.col("observed_on").isNull(), NON_FATAL_REASON)
        .when(F.col("temperature_text").isNull(), "missing_field")
        .when(F.col("temperature").isNull(), "bad_temperature")
    )
