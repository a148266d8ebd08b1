"""Daily peak temperatures and the top-N days of each month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ranking import first_n_per_group, top_n_per_group
from tallyloom.operators.records import with_date_parts

MONTH = ("year", "month")
_RANKED_DAY = (*MONTH, "place", "day", "location", "temperature")


def daily_peak(readings: DataFrame) -> DataFrame:
    """Return each day's hottest reading across all cities, breaking ties by ascending city name."""
    negated_temp = -F.col("temperature").cast("bigint")
    hottest = F.min(F.struct(negated_temp, "location", "temperature")).alias("hottest")
    # Aggregating a struct requires a sort, so first reduce to one row per city and day with a plain max.
    per_city = readings.groupBy("observed_on", "location").agg(
        F.max("temperature").alias("temperature")
    )
    days = per_city.groupBy("observed_on").agg(hottest)
    return days.select("observed_on", "hottest.location", "hottest.temperature")


def city_peaks(readings: DataFrame) -> DataFrame:
    """Return the maximum temperature per city and day as ``peak``.

    Each city has at most one row per day regardless of its number of readings, so windows partitioned
    by city stay bounded in size.
    """
    return readings.groupBy("city_code", "observed_on").agg(
        F.max("temperature").alias("peak")
    )


def monthly_first_days(readings: DataFrame, n: int = 2) -> DataFrame:
    """Return the first ``n`` observed days of each month, each with its hottest reading."""
    days = with_date_parts(daily_peak(readings), "observed_on")
    return first_n_per_group(days, MONTH, ["day"], n).select(*_RANKED_DAY)


def monthly_hottest_days(readings: DataFrame, n: int = 2) -> DataFrame:
    """Return the ``n`` hottest days of each month with their hottest readings, breaking ties by earliest day."""
    days = with_date_parts(daily_peak(readings), "observed_on")
    return top_n_per_group(days, MONTH, "temperature", "day", n).select(*_RANKED_DAY)


def city_monthly_hottest_days(readings: DataFrame, n: int = 2) -> DataFrame:
    """Return the ``n`` hottest days per city and month, breaking ties by earliest day."""
    peaks = readings.groupBy("city_code", "location", "observed_on").agg(
        F.max("temperature").alias("temperature")
    )
    days = with_date_parts(peaks, "observed_on")
    hottest = top_n_per_group(days, ["city_code", *MONTH], "temperature", "day", n)
    return hottest.select("city_code", *_RANKED_DAY)
