"""Time series analysis of each city's daily peak temperatures. Public functions take the output of ``city_peaks``."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

HOT_DEGREES = 35


def calendar_day_window(start: int, end: int) -> WindowSpec:
    """Build a per-city range window between day offsets ``start`` and ``end``, counting days without data."""
    return (
        Window.partitionBy("city_code")
        .orderBy(F.unix_date("observed_on"))
        .rangeBetween(start, end)
    )


def rolling_peaks(peaks: DataFrame) -> DataFrame:
    """Return each peak with its day-over-day change, 7-day rolling count and mean, and 30-day rolling max."""
    window_7d = calendar_day_window(-6, 0)
    return peaks.select(
        "city_code",
        "observed_on",
        "peak",
        (
            F.col("peak").cast("bigint")
            - F.max("peak").over(calendar_day_window(-1, -1))
        ).alias("change_1d"),
        F.count("*").over(window_7d).cast("int").alias("days_7d"),
        F.avg("peak").over(window_7d).alias("mean_7d"),
        F.max("peak").over(calendar_day_window(-29, 0)).alias("max_30d"),
    )


def record_days(peaks: DataFrame) -> DataFrame:
    """Return the days on which a city broke its record high for that calendar month, across all years."""
    history_window = (
        Window.partitionBy("city_code", F.month("observed_on"))
        .orderBy("observed_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_record = peaks.withColumn(
        "record", _max_peak_with_earliest_date().over(history_window)
    )
    return with_previous_record.filter(F.col("peak") > F.col("record.peak")).select(
        "city_code",
        "observed_on",
        F.col("peak").alias("temperature"),
        F.col("record.peak").alias("previous_record"),
        F.col("record.observed_on").alias("previous_record_on"),
    )


def heat_waves(
    peaks: DataFrame, threshold: int = HOT_DEGREES, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days on which a city's peak reached ``threshold``."""
    # Gaps and islands: the date minus the row number is constant within a run of consecutive days.
    hot_day_number = F.row_number().over(
        Window.partitionBy("city_code").orderBy("observed_on")
    )
    runs = (
        peaks.filter(F.col("peak") >= threshold)
        .withColumn("run", F.unix_date("observed_on") - hot_day_number)
        .groupBy("city_code", "run")
        .agg(
            F.min("observed_on").alias("first_day"),
            F.max("observed_on").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.max("peak").alias("max_temperature"),
            _max_peak_with_earliest_date()["observed_on"].alias("hottest_day"),
        )
    )
    return runs.filter(F.col("n_days") >= min_days).drop("run")


def reporting_gaps(peaks: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between each city's consecutive observations."""
    previous_date = F.lag("observed_on").over(
        Window.partitionBy("city_code").orderBy("observed_on")
    )
    gaps = peaks.withColumn(
        "n_days", F.datediff("observed_on", previous_date) - 1
    ).filter(F.col("n_days") > 0)
    return gaps.select(
        "city_code",
        F.date_sub("observed_on", "n_days").alias("first_missing"),
        F.date_sub("observed_on", 1).alias("last_missing"),
        "n_days",
    )


def fill_short_gaps(peaks: DataFrame, max_days: int = 3) -> DataFrame:
    """Fill gaps of up to ``max_days`` by linear interpolation, flagging the added rows with ``is_filled``."""
    city_window = Window.partitionBy("city_code").orderBy("observed_on")
    spans = peaks.withColumns(
        {
            "span": F.datediff(F.lead("observed_on").over(city_window), "observed_on"),
            "rise": F.lead("peak").over(city_window).cast("double") - F.col("peak"),
        }
    )
    n_filled = F.when(F.col("span") <= max_days + 1, F.col("span") - 1).otherwise(0)
    offset = F.col("offset")
    return spans.withColumn("offset", F.explode(F.sequence(F.lit(0), n_filled))).select(
        "city_code",
        F.date_add("observed_on", offset).alias("observed_on"),
        (
            F.col("peak") + F.coalesce(F.col("rise") * offset / F.col("span"), F.lit(0))
        ).alias("peak"),
        (offset > 0).alias("is_filled"),
    )


def _max_peak_with_earliest_date() -> Column:
    """Aggregate to a struct with the maximum ``peak``, breaking ties by the earliest ``observed_on``."""
    return F.max(F.struct("peak", -F.unix_date("observed_on"), "observed_on"))
