"""Climate statistics by city and season: normals, outliers, anomalies and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.aggregates import latest_per_key, values_at_ranks
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.pairs import list_pairs
from tallyloom.operators.records import with_date_parts
from tallyloom.weather.readings import OBSERVATION, RECENCY
from tallyloom.workspace import checkpoint

SEASON = ("city_code", "month")

_ROLLUP_LEVELS = ("city_code", "year", "month", "day")
# Grain names, indexed by the number of rolled-up levels.
_GRAINS = ["day", "month", "year", "city", "all"]


def temperature_rollup(readings: DataFrame) -> DataFrame:
    """Compute count, min, max and mean per city by day, month, year and all time, plus a grand total."""
    # Pre-aggregate by day so that the rollup's fivefold row expansion applies to a smaller table.
    daily_stats = readings.groupBy("city_code", "observed_on").agg(
        F.count("*").alias("n"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
        F.sum(F.col("temperature").cast("double")).alias("total"),
    )
    measures = {
        "n_readings": F.sum("n"),
        "min_temperature": F.min("low"),
        "max_temperature": F.max("high"),
        "mean_temperature": F.sum("total") / F.sum("n"),
    }
    grain = F.lit(_GRAINS)[F.bit_count(F.grouping_id())]
    return (
        with_date_parts(daily_stats, "observed_on")
        .rollup(*_ROLLUP_LEVELS)
        .agg(
            grain.alias("grain"),
            *(measure.alias(name) for name, measure in measures.items())
        )
        .select("grain", *_ROLLUP_LEVELS, *measures)
    )


def temperature_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the 5th, 50th and 95th temperature percentiles per city and calendar month.

    The results are exact: with integer temperatures, a histogram is as compact as a quantile sketch.
    """
    quantiles = values_at_ranks(
        with_date_parts(readings, "observed_on"),
        SEASON,
        "temperature",
        p05=lambda n: n / 20,
        p50=lambda n: n / 2,
        p95=lambda n: n * 19 / 20,
    )
    return quantiles.withColumnRenamed("n", "n_readings")


def temperature_outliers(
    readings: DataFrame, iqr_multiplier: int = 3, min_readings: int = 20
) -> DataFrame:
    """Deduplicate redelivered readings and return those flagged by ``flag_outliers``, with their quartiles."""
    columns = ["line_id", "city_code", "observed_on", "temperature"]
    flagged = flag_outliers(
        readings.select(*columns).distinct(), iqr_multiplier, min_readings
    )
    return flagged.filter("is_outlier").select(*columns, "q1", "q3")


def trusted_readings(readings: DataFrame) -> DataFrame:
    """Return the latest version of each observation, excluding outliers such as sensor spikes."""
    projected = readings.select(
        *OBSERVATION, *RECENCY, "observed_on", "location", "temperature"
    )
    flagged = flag_outliers(latest_per_key(projected, OBSERVATION, RECENCY))
    return flagged.filter("NOT is_outlier").select(*projected.columns)


def flag_outliers(
    readings: DataFrame, iqr_multiplier: int = 3, min_readings: int = 20
) -> DataFrame:
    """Add ``is_outlier`` and the quartiles ``q1`` and ``q3`` for each reading's city and calendar month.

    An outlier lies more than ``iqr_multiplier`` interquartile ranges below ``q1`` or above ``q3``.
    Groups with fewer than ``min_readings`` readings have null quartiles and no outliers.
    """
    with_dates = with_date_parts(checkpoint(readings), "observed_on")
    quartiles = values_at_ranks(
        with_dates, SEASON, "temperature", q1=lambda n: n / 4, q3=lambda n: n * 3 / 4
    )
    with_quartiles = join_lookup(
        with_dates, quartiles.filter(F.col("n") >= min_readings), SEASON, "keep"
    )
    margin = (F.col("q3").cast("bigint") - F.col("q1")) * iqr_multiplier
    is_inlier = F.col("q1").isNull() | F.col("temperature").between(
        F.col("q1") - margin, F.col("q3") + margin
    )
    return with_quartiles.select(
        *readings.columns, "q1", "q3", (~is_inlier).alias("is_outlier")
    )


def monthly_anomalies(peaks: DataFrame) -> DataFrame:
    """Compare each month's mean peak with the city's mean daily peak for that calendar month over all years."""
    season_window = Window.partitionBy(*SEASON)
    normal_peak = F.sum("total").over(season_window) / F.sum("n_days").over(
        season_window
    )
    monthly_stats = (
        _monthly_means(peaks).withColumn("normal_peak", normal_peak).drop("total")
    )
    return monthly_stats.withColumn(
        "anomaly", F.col("mean_peak") - F.col("normal_peak")
    )


def warming_trends(peaks: DataFrame) -> DataFrame:
    """Estimate each city's trend in degrees per year with the seasonal Theil-Sen estimator.

    The trend is the median pairwise slope between means of the same month in different years. The
    number of slopes depends on the years covered, not on the number of readings.
    """
    history = F.collect_list(F.struct("year", "mean_peak")).alias("years")
    pairs = list_pairs(_monthly_means(peaks).groupBy(*SEASON).agg(history), "years")
    peak_delta = F.col("right.mean_peak") - F.col("left.mean_peak")
    slopes = pairs.withColumn(
        "slope", peak_delta / (F.col("right.year") - F.col("left.year"))
    )
    medians = values_at_ranks(
        slopes, ["city_code"], "slope", low=lambda n: n / 2, high=lambda n: (n + 1) / 2
    )
    return medians.selectExpr(
        "city_code", "n AS n_slopes", "(low + high) / 2 AS degrees_per_year"
    )


def _monthly_means(peaks: DataFrame) -> DataFrame:
    by_month = with_date_parts(peaks, "observed_on").groupBy(
        "city_code", "year", "month"
    )
    return by_month.agg(
        F.count("*").alias("n_days"),
        F.sum("peak").alias("total"),
        F.avg("peak").alias("mean_peak"),
    )
