"""Streaming jobs that process raw reading lines.

Each job uses its output table as its state. Batches are partially aggregated before the shuffle,
unlike with Spark's streaming deduplication, so heavily duplicated rows do not cause task skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import Lookup
from tallyloom.sources.folder_table import FolderTable
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.streaming.job import StreamJob
from tallyloom.streaming.seen_ids import SeenIds, with_id_range
from tallyloom.weather.peaks import monthly_hottest_days
from tallyloom.weather.quality import REJECTED_SCHEMA, rejected_lines
from tallyloom.weather.readings import classify_lines, valid_readings
from tallyloom.weather.series import HOT_DEGREES
from tallyloom.weather.stores import YearStore

_CITY_DAY = ["city_code", "observed_on"]


class ReadingsJob(StreamJob):
    """Base class for jobs that join readings to a city lookup, which is static while the job runs."""

    reads = "reading_lines"

    def __init__(self, spark: SparkSession, path: str, cities: DataFrame):
        super().__init__(spark, path)
        self.cities = Lookup.of(cities)

    def readings(self, batch: DataFrame) -> DataFrame:
        """Parse a batch and return its valid readings."""
        return valid_readings(batch, self.cities, "drop")


class ReadingsIngest(ReadingsJob):
    """Ingest each ``line_id`` once: as a typed reading partitioned by year, or into quarantine if invalid."""

    def __init__(self, spark: SparkSession, path: str, cities: DataFrame):
        super().__init__(spark, path, cities)
        self.store = YearStore(spark, f"{path}/readings")
        schema = f"{REJECTED_SCHEMA}, id_range int"
        self.rejected = FolderTable(
            spark, f"{path}/quarantine", schema, "id_range", ["line_id"]
        )
        self.seen = SeenIds(spark, f"{path}/seen")
        self.appended = [self.store.table, self.rejected, self.seen.table]

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        lines, is_replay = self.seen.claim(batch, batch_id)
        rejected = with_id_range(rejected_lines(classify_lines(lines, self.cities)))
        # Only a batch replayed after a restart can have rows already written, so other batches skip the read.
        if is_replay:
            self.store.merge(self.readings(lines))
            rejected = self.rejected.missing(rejected, ["line_id"])
        else:
            self.store.add(self.readings(lines))
        self.rejected.append(rejected)

    def result(self) -> DataFrame:
        observed_on = F.make_date("year", "month", "day").alias("observed_on")
        return self.store.read().select(
            "line_id", observed_on, "city_code", "location", "temperature"
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return self.rejected.read().drop("id_range")


class RunningHottestDays(ReadingsJob):
    """Maintain the ``n`` hottest days seen so far for each month."""

    def __init__(self, spark: SparkSession, path: str, cities: DataFrame, n: int = 2):
        super().__init__(spark, path, cities)
        self.n = n
        schema = (
            "year int, month int, place int, day int, location string, temperature int"
        )
        self.leaders = KeyedTable(
            spark, f"{path}/leaders", schema, ["year", "month", "place"], n_buckets=1
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        # An evicted day can only re-enter the top N with a hotter reading, so its earlier peak is not needed.
        top_days = self.leaders.read().withColumn(
            "observed_on", F.make_date("year", "month", "day")
        )
        columns = ["observed_on", "location", "temperature"]
        candidates = (
            self.readings(batch).select(*columns).union(top_days.select(*columns))
        )
        self.leaders.replace(monthly_hottest_days(candidates, self.n))

    def result(self) -> DataFrame:
        return self.leaders.read()


class CityDailySummary(ReadingsJob):
    """Aggregate on-time readings and count late readings per city and day.

    A reading is late if it arrives over ``grace_days`` after its day ends. Rows are deduplicated by ``line_id``.
    """

    def __init__(
        self, spark: SparkSession, path: str, cities: DataFrame, grace_days: int = 3
    ):
        super().__init__(spark, path, cities)
        self.grace_days = grace_days
        schema = (
            "city_code string, observed_on date, n_on_time bigint, n_late bigint,"
            " min_temperature int, max_temperature int, total bigint"
        )
        self.days = KeyedTable(
            spark, f"{path}/days", schema, _CITY_DAY, bucket_by="observed_on"
        )
        self.seen = SeenIds(spark, f"{path}/seen")
        self.appended = [self.seen.table]

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        is_on_time = (
            F.datediff(F.to_date("arrived_at"), "observed_on") <= self.grace_days
        )
        on_time_temp = F.when(is_on_time, F.col("temperature")).alias("timely")
        new_readings, _ = self.seen.claim(
            self.readings(batch).select("line_id", *_CITY_DAY, on_time_temp), batch_id
        )
        if self.days.version() < batch_id:
            self.days.upsert(self._added_to_stored(new_readings), version=batch_id)

    def result(self) -> DataFrame:
        mean = F.try_divide("total", "n_on_time")
        return self.days.read().withColumn("mean_temperature", mean).drop("total")

    def _added_to_stored(self, new_readings: DataFrame) -> DataFrame:
        batch_stats = new_readings.groupBy(*_CITY_DAY).agg(
            F.count("timely").alias("more_on_time"),
            F.count_if(F.col("timely").isNull()).alias("more_late"),
            F.min("timely").alias("low"),
            F.max("timely").alias("high"),
            F.sum("timely").alias("more_total"),
        )
        return self.days.with_stored(batch_stats).selectExpr(
            *_CITY_DAY,
            "coalesce(stored.n_on_time, 0) + more_on_time AS n_on_time",
            "coalesce(stored.n_late, 0) + more_late AS n_late",
            "least(stored.min_temperature, low) AS min_temperature",
            "greatest(stored.max_temperature, high) AS max_temperature",
            "coalesce(stored.total, 0) + coalesce(more_total, 0) AS total",
        )


class HeatAlerts(ReadingsJob):
    """Log one alert per city and day, from the first batch with a temperature of at least ``degrees``."""

    SCHEMA = "city_code string, observed_on date, location string, line_id bigint, temperature int"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cities: DataFrame,
        degrees: int = HOT_DEGREES,
    ):
        super().__init__(spark, path, cities)
        self.degrees = degrees
        self.log = FolderTable(
            spark, f"{path}/alerts", f"{self.SCHEMA}, year int", "year", ["observed_on"]
        )
        self.appended = [self.log]

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        hot_readings = self.readings(batch).filter(F.col("temperature") >= self.degrees)
        first = F.min(F.struct("line_id", "temperature")).alias("first")
        alerts = (
            hot_readings.groupBy(*_CITY_DAY, "location")
            .agg(first)
            .select(*_CITY_DAY, "location", "first.*")
        )
        with_year = alerts.withColumn("year", F.year("observed_on"))
        self.log.append(self.log.missing(with_year, _CITY_DAY))

    def result(self) -> DataFrame:
        return self.log.read().drop("year")
