"""Data quality reports for incoming readings, by line, file, feed and city code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.aggregates import count_by_key, values_at_ranks
from tallyloom.weather.cities import city_definitions
from tallyloom.weather.readings import (
    NON_FATAL_REASON,
    filter_valid_readings,
    parse_readings,
)
from tallyloom.workspace import checkpoint

FILE = ("feed", "file_name")
REJECTED_SCHEMA = "line_id bigint, feed string, file_name string, line string, reason string, fatal boolean"


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their source and rejection reason, so that producers can fix them."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "line_id", *FILE, "line", "reason", "fatal"
    )


def file_verdicts(classified: DataFrame) -> DataFrame:
    """Count valid, dropped and fatal lines per file. ``passed`` is true if the file has no fatal lines."""
    counts = classified.groupBy(*FILE).agg(
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.count_if(F.col("reason") == NON_FATAL_REASON).alias("n_dropped"),
        F.count_if("fatal").alias("n_fatal"),
        F.min(F.when(F.col("fatal"), F.col("line_id"))).alias("first_fatal_line_id"),
    )
    return counts.withColumn("passed", F.col("n_fatal") == 0)


def feed_scorecard(classified: DataFrame) -> DataFrame:
    """Report distinct, redelivered and invalid line counts per feed, with arrival delay percentiles in days.

    The delays indicate the grace period that daily aggregates need for the feed's late data.
    """
    delay = F.when(
        F.col("reason").isNull(), F.datediff(F.to_date("arrived_at"), "observed_on")
    )
    annotated = classified.withColumns(
        {"is_invalid": F.col("reason").isNotNull(), "delay": delay}
    )
    lines = checkpoint(
        count_by_key(annotated, ["feed", "line_id", "is_invalid", "delay"]).drop(
            "line_id"
        )
    )
    totals = lines.groupBy("feed").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.col("count") - 1).alias("n_redelivered"),
        F.count_if("is_invalid").alias("n_invalid"),
    )
    delays = values_at_ranks(
        lines.filter(F.col("delay").isNotNull()),
        ["feed"],
        "delay",
        p50_delay_days=lambda n: n / 2,
        p99_delay_days=lambda n: n * 99 / 100,
    )
    return totals.join(delays.drop("n"), "feed", "left")


def city_code_audit(reading_lines: DataFrame, city_lines: DataFrame) -> DataFrame:
    """Classify each city code in the readings or the dictionary as ``used``, ``unused`` or ``unknown``."""
    readings = filter_valid_readings(parse_readings(reading_lines), "drop")
    definitions = (
        city_definitions(city_lines, "drop")
        .groupBy("city_code")
        .agg(
            F.max_by("location", "line_no").alias("location"),
            F.count("*").alias("n_definitions"),
        )
    )
    codes = definitions.join(
        count_by_key(readings, ["city_code"], "n_readings"), "city_code", "full"
    ).fillna(0)
    status = (
        F.when(F.col("n_definitions") == 0, "unknown")
        .when(F.col("n_readings") == 0, "unused")
        .otherwise("used")
    )
    return codes.withColumn("status", status)
