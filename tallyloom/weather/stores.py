"""Stores for weather readings that support incremental batch loads.

Every ``merge`` compares its batch with the stored data and writes the difference. Merges are
therefore idempotent: a batch can safely be replayed, including after an interrupted run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.records import with_date_parts
from tallyloom.sources.filesystem import exists
from tallyloom.sources.folder_table import TARGET_FILE_BYTES, FolderTable
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.results import write_result
from tallyloom.weather.peaks import daily_peak
from tallyloom.weather.readings import OBSERVATION, RECENCY

READING_COLUMNS = ("year", "month", "day", "city_code", "location", "temperature")

_WRITERS_PER_YEAR = 16


def write_by_year(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with the readings, partitioned by year, and return the stored rows."""
    projected = with_date_parts(readings, "observed_on").select(*READING_COLUMNS)
    ordered = _repartition_by_year(projected).sortWithinPartitions(
        "year", *_sort_order_within_year()
    )
    return write_result(ordered, path, partition_by=["year"])


class YearStore:
    """Readings partitioned by year, with one row per ``line_id``."""

    SCHEMA = "line_id bigint, month int, day int, city_code string, location string, temperature int, year int"

    def __init__(self, spark: SparkSession, path: str):
        self.table = FolderTable(
            spark, path, self.SCHEMA, "year", _sort_order_within_year()
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the stored readings. Later merges do not affect the result."""
        return self.table.read()

    def add(self, readings: DataFrame) -> None:
        """Append readings as new files in their year partitions. They must be distinct and not yet stored."""
        self.table.append(_repartition_by_year(to_store_schema(readings)))

    def merge(self, readings: DataFrame) -> None:
        """Insert the readings that are not stored yet. Only the batch's year partitions are scanned."""
        new_readings = to_store_schema(readings).distinct()
        if exists(self.table.spark, self.table.path):
            new_readings = self.table.missing(new_readings, ["line_id"])
        self.table.append(_repartition_by_year(new_readings))

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact the small files left by loads and return reading, file and byte statistics per year."""
        sizes_before = self.table.file_sizes()
        self.table.compact(target_bytes)
        file_stats = [
            (year, len(sizes_before[year]), len(sizes), sum(sizes))
            for year, sizes in self.table.file_sizes().items()
        ]
        schema = "year int, files_before bigint, files_after bigint, bytes_after bigint"
        totals = (
            self.read()
            .groupBy("year")
            .agg(
                F.count("*").alias("n_readings"),
                F.count_distinct("city_code").alias("n_cities"),
                F.sum("temperature").alias("temperature_sum"),
                F.min("line_id").alias("min_line_id"),
                F.max("line_id").alias("max_line_id"),
            )
        )
        # Safe to broadcast: one row per year means fewer than 10,000 rows.
        return totals.join(
            F.broadcast(self.table.spark.createDataFrame(file_stats, schema)), "year"
        )

    def backfill(self, readings: DataFrame) -> DataFrame:
        """Run ``merge`` and return each year's previous, added and total row counts and maximum temperature."""
        counts_before = count_by_key(self.read(), ["year"], "earlier_rows")
        self.merge(readings)
        aggregates = F.count("*").alias("total_rows"), F.max("temperature").alias(
            "max_temperature"
        )
        yearly_stats = (
            self.read()
            .groupBy("year")
            .agg(*aggregates)
            .join(counts_before, "year", "left")
            .fillna(0)
        )
        added_rows = (F.col("total_rows") - F.col("earlier_rows")).alias("added_rows")
        return yearly_stats.select(
            "year", "earlier_rows", added_rows, "total_rows", "max_temperature"
        )


class DailyPeakStore:
    """Each day's hottest reading across all cities."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "observed_on date, location string, temperature int"
        self.table = KeyedTable(spark, path, schema, ["observed_on"], n_buckets=1)

    def read(self) -> DataFrame:
        """Return the stored daily peaks."""
        return self.table.read()

    def merge(self, readings: DataFrame) -> DataFrame:
        """Upsert daily peaks and return every day with its ``outcome``: inserted, updated or unchanged."""
        existing = self.read()
        # With one row per calendar day, the table is small enough to overwrite in full.
        self.table.replace(
            daily_peak(existing.unionByName(readings.select(*existing.columns)))
        )
        peak = F.struct("location", "temperature")
        joined = self.read().join(
            existing.select("observed_on", peak.alias("old")), "observed_on", "left"
        )
        outcome = (
            F.when(F.col("old").isNull(), "inserted")
            .when(F.col("old") != peak, "updated")
            .otherwise("unchanged")
        )
        return joined.select(*existing.columns, outcome.alias("outcome"))


class CorrectionStore:
    """The latest temperature per city and observation time. Observation times are compared as raw strings."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "city_code string, observed_at string, arrived_at timestamp_ntz, line_id bigint, temperature int"
        # A batch covers only a few days, so bucketing by date limits the number of buckets it touches.
        self.table = KeyedTable(
            spark,
            path,
            schema,
            OBSERVATION,
            bucket_by="substring_index(observed_at, ' ', 1)",
        )

    def read(self) -> DataFrame:
        """Return the current temperatures with their source ``line_id``."""
        return self.table.read().select(*OBSERVATION, "temperature", "line_id")

    def merge(self, readings: DataFrame) -> None:
        """Upsert the latest arrival per key, breaking ties by highest ``line_id``. Null arrivals rank as oldest."""
        self.table.upsert_latest(readings, RECENCY)


def to_store_schema(readings: DataFrame) -> DataFrame:
    """Project readings onto the ``YearStore`` columns."""
    return with_date_parts(readings, "observed_on").select("line_id", *READING_COLUMNS)


def _repartition_by_year(readings: DataFrame) -> DataFrame:
    """Rebalance each year's rows into a few partitions; adaptive query execution splits large years further."""
    salt = F.spark_partition_id() % _WRITERS_PER_YEAR
    return (
        readings.withColumn("_writer", salt)
        .hint("rebalance", "year", "_writer")
        .drop("_writer")
    )


def _sort_order_within_year() -> list:
    return ["month", "day", F.desc("temperature")]
