"""Queries over the temperature readings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import inputs
from tallyloom.sources import replay
from tallyloom.sources.tables import read_table
from tallyloom.weather import (
    climate,
    clusters,
    correlations,
    forecast,
    jobs,
    peaks,
    quality,
    seasons,
    series,
    stores,
)
from tallyloom.weather.readings import classify_lines, valid_readings
from tallyloom.workspace import scratch_path

SECOND_LOAD_FROM = "2024-07-01"


def monthly_first_days(spark: SparkSession, tables: str) -> DataFrame:
    """Run the monthly job on text files to get the peak readings of each month's two earliest days."""
    return _run_monthly_job(spark, tables, peaks.monthly_first_days)


def monthly_hottest_days(spark: SparkSession, tables: str) -> DataFrame:
    """Run the monthly job on text files to get each month's two hottest days."""
    return _run_monthly_job(spark, tables, peaks.monthly_hottest_days)


def city_monthly_hottest_days(spark: SparkSession, tables: str) -> DataFrame:
    """Return the two hottest days per city and month."""
    return peaks.city_monthly_hottest_days(inputs.readings(spark, tables))


def trusted_hottest_days(spark: SparkSession, tables: str) -> DataFrame:
    """Return each month's two hottest days after applying corrections and removing sensor spikes."""
    return peaks.monthly_hottest_days(
        climate.trusted_readings(inputs.readings(spark, tables))
    )


def write_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Write the readings partitioned by year and return the stored rows."""
    return stores.write_by_year(
        inputs.readings(spark, tables), scratch_path(spark, "by-year")
    )


def secondary_sort(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return all readings globally sorted by date, then by descending temperature."""
    return jobs.publish_sorted(
        inputs.readings(spark, tables), scratch_path(spark, "sorted")
    )


def quarantine_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine and return each invalid line with its rejection reason."""
    lines = inputs.reading_lines(spark, tables)
    cities = inputs.cities(spark, tables)
    return jobs.publish_quarantine(lines, cities, scratch_path(spark, "quarantine"))


def reading_file_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Write readings only from files that pass validation and return each file's validation result."""
    lines = inputs.reading_lines(spark, tables)
    cities = inputs.cities(spark, tables)
    return jobs.publish_passed_files(lines, cities, scratch_path(spark, "passed"))


def feed_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Report duplicates, invalid lines and arrival latency for each feed."""
    lines = inputs.reading_lines(spark, tables)
    cities = inputs.cities(spark, tables)
    return quality.feed_scorecard(classify_lines(lines, cities))


def city_code_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report unknown, unused and redefined city codes."""
    city_lines = read_table(spark, tables, "city_lines")
    return quality.city_code_audit(inputs.reading_lines(spark, tables), city_lines)


def daily_peak_upsert(
    spark: SparkSession, tables: str, cutoff: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Store the daily peaks as of the cutoff, upsert the later arrivals and return the changes."""
    initial_df, incremental_df = _read_two_loads(spark, tables, cutoff)
    store = stores.DailyPeakStore(spark, scratch_path(spark, "daily-peaks"))
    store.merge(initial_df)
    return store.merge(incremental_df)


def reading_corrections_upsert(
    spark: SparkSession, tables: str, cutoff: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert two batches split at the arrival cutoff and return the stored temperature per city and time."""
    store = stores.CorrectionStore(spark, scratch_path(spark, "corrections"))
    for batch_df in _read_two_loads(spark, tables, cutoff):
        store.merge(batch_df)
    return store.read()


def year_folder_backfill(
    spark: SparkSession, tables: str, cutoff: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Load pre-cutoff arrivals into year partitions, backfill the rest and return a per-year summary."""
    initial_df, incremental_df = _read_two_loads(spark, tables, cutoff)
    store = stores.YearStore(spark, scratch_path(spark, "years"))
    store.merge(initial_df)
    return store.backfill(incremental_df)


def temperature_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up temperature statistics per city by day, month, year and all time, with a grand total."""
    return climate.temperature_rollup(inputs.readings(spark, tables))


def temperature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute temperature quantiles per city and calendar month."""
    return climate.temperature_quantiles(inputs.readings(spark, tables))


def temperature_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return readings that are outliers for their city and season."""
    return climate.temperature_outliers(inputs.readings(spark, tables))


def monthly_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each city's monthly temperature anomalies relative to its baseline."""
    return climate.monthly_anomalies(inputs.peaks(spark, tables))


def warming_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each city's long-term temperature trend, robust to seasonality and faulty readings."""
    return climate.warming_trends(inputs.peaks(spark, tables))


def record_days(spark: SparkSession, tables: str) -> DataFrame:
    """Return the days on which a city broke its record high for that calendar month."""
    return series.record_days(inputs.peaks(spark, tables))


def heat_waves(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of three or more consecutive hot days per city."""
    return series.heat_waves(inputs.peaks(spark, tables))


def reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find the date ranges in which a city has no valid readings."""
    return series.reporting_gaps(inputs.peaks(spark, tables))


def filled_daily_peaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each city's daily peaks, interpolating gaps of up to three days."""
    return series.fill_short_gaps(inputs.peaks(spark, tables))


def rolling_peaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily peaks with their day-over-day change, 7-day rolling mean and 30-day rolling maximum."""
    return series.rolling_peaks(inputs.peaks(spark, tables))


def city_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation of seasonally adjusted daily peaks for each pair of cities."""
    return correlations.city_correlations(inputs.peaks(spark, tables))


def city_seasonal_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit an annual temperature curve for each city."""
    return seasons.city_seasonal_model(inputs.peaks(spark, tables))


def city_climate_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the cities into six climate types."""
    return clusters.city_climate_clusters(inputs.peaks(spark, tables))


def next_day_peak_forecast(
    spark: SparkSession, tables: str, train_cutoff: str = "2024-01-01"
) -> DataFrame:
    """Forecast each city's next-day peak with a model trained only on data before the cutoff."""
    return forecast.next_day_peak_forecast(inputs.peaks(spark, tables), train_cutoff)


def _run_monthly_job(
    spark: SparkSession, tables: str, select_days: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    in_path = replay.as_text_files(inputs.reading_lines(spark, tables))
    lookup_path = replay.as_text_files(
        read_table(spark, tables, "city_lines").orderBy("line_no")
    )
    out_path = scratch_path(spark, "monthly-days")
    return jobs.publish_monthly_days(
        spark, in_path, lookup_path, out_path, select_days, on_invalid="drop"
    )


def _read_two_loads(spark: SparkSession, tables: str, cutoff: str) -> list[DataFrame]:
    cities = inputs.cities(spark, tables)
    batches = replay.split_by_arrival(inputs.reading_lines(spark, tables), cutoff)
    return [valid_readings(lines, cities, "drop") for lines in batches]
