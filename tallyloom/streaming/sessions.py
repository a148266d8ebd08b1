"""Sessionization of arrivals per feed. Gaps between sessions indicate outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import epoch_seconds
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.streaming.job import StreamJob


class FeedSessions(StreamJob):
    """Group each feed's arrivals into sessions separated by gaps of more than ``gap_hours``.

    A late row can merge two existing sessions.
    """

    reads = "reading_lines"

    def __init__(self, spark: SparkSession, path: str, gap_hours: int = 12):
        super().__init__(spark, path)
        self.gap_seconds = gap_hours * 3600
        schema = "feed string, first_arrival timestamp_ntz, last_arrival timestamp_ntz, n_lines bigint"
        self.sessions = KeyedTable(
            spark, f"{path}/sessions", schema, ["feed", "first_arrival"], n_buckets=1
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter("arrived_at IS NOT NULL").selectExpr(
            "feed",
            "arrived_at AS first_arrival",
            "arrived_at AS last_arrival",
            "1L AS n_lines",
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        if self.sessions.version() >= batch_id:
            return
        # Pre-aggregate to one interval per feed and time bucket before sorting. Buckets are as wide
        # as the session gap, so a feed's rows in one bucket always belong to the same session.
        time_bucket = F.floor(
            epoch_seconds(F.col("first_arrival")).cast("double") / self.gap_seconds
        )
        intervals = _combine(batch.withColumn("part", time_bucket)).unionByName(
            self.sessions.read()
        )
        self.sessions.replace(self._join_periods(intervals), batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _join_periods(self, intervals: DataFrame) -> DataFrame:
        feed_window = Window.partitionBy("feed").orderBy("first_arrival")
        previous_end = F.max("last_arrival").over(
            feed_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = epoch_seconds(F.col("first_arrival")) - epoch_seconds(previous_end)
        flagged = intervals.withColumn("after_gap", gap > self.gap_seconds)
        return _combine(
            flagged.withColumn("part", F.count_if("after_gap").over(feed_window))
        )


def _combine(intervals: DataFrame) -> DataFrame:
    """Merge intervals into one row per ``feed`` and ``part``."""
    merged = intervals.groupBy("feed", "part").agg(
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.sum("n_lines").alias("n_lines"),
    )
    return merged.drop("part")
