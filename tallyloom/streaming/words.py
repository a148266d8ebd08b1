"""Streaming word counts over text lines with an ``arrived_at`` timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import week_start
from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.operators.records import tokenize
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.streaming.job import StreamJob


class RunningWordCount(StreamJob):
    """Maintain each word's count and first and last seen times. A batch upserts only the words it contains."""

    reads = "text_lines"
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "word string, count bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
        self.counts = KeyedTable(spark, f"{path}/counts", schema, ["word"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            tokenize(stream)
            .groupBy("word")
            .agg(
                F.count("*").alias("count"),
                F.min("arrived_at").alias("first_seen"),
                F.max("arrived_at").alias("last_seen"),
            )
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch)

    def result(self) -> DataFrame:
        return self.counts.read()


class WindowTopWords(StreamJob):
    """Maintain the ``n`` most frequent words in sliding windows of ``weeks`` weeks, starting every Monday."""

    reads = "text_lines"
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, n: int = 20, weeks: int = 2):
        super().__init__(spark, path)
        self.n = n
        self.weeks = weeks
        schema = "window_start date, place int, word string, count bigint"
        self.leaders = KeyedTable(
            spark, f"{path}/leaders", schema, ["window_start", "place"], n_buckets=1
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        with_week = stream.filter(F.col("arrived_at").isNotNull()).withColumn(
            "monday", week_start("arrived_at")
        )
        window_starts = F.array(
            *(F.date_sub("monday", 7 * weeks_ago) for weeks_ago in range(self.weeks))
        )
        occurrences = tokenize(with_week).withColumn(
            "window_start", F.explode(window_starts)
        )
        return count_by_key(occurrences, ["window_start", "word"])

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        # Counts only increase, so a top-N word was either already in the top N or updated in this batch.
        candidates = batch.unionByName(self.leaders.read().drop("place"))
        counts = candidates.groupBy("window_start", "word").agg(
            F.max("count").alias("count")
        )
        self.leaders.replace(
            top_n_per_group(counts, ["window_start"], "count", "word", self.n)
        )

    def result(self) -> DataFrame:
        return self.leaders.read()
