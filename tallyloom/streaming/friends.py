"""Friend recommendations over a stream of friend lists."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.friends.deltas import PAIR_SCHEMA, pair_deltas, to_delta_lines
from tallyloom.friends.lists import PAIR_COLUMNS, counted_lines, parse_adjacency
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.streaming.job import StreamJob
from tallyloom.workspace import checkpoint


class RunningRecommendations(StreamJob):
    """Maintain running mutual-friend scores. A pair is permanently excluded once either person lists the other.

    The pairs table is the only state. Each micro-batch explodes every distinct line once and writes its sums as
    additive deltas to the affected buckets, without joining against the stored rows.
    """

    reads = "friend_lines"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.pairs = KeyedTable(
            spark, f"{path}/pairs", PAIR_SCHEMA, PAIR_COLUMNS, gather=False
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_adjacency(stream_df)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.pairs.version() >= batch_id:
            return
        self.pairs.add(
            pair_deltas(to_delta_lines(checkpoint(counted_lines(batch_df)))), batch_id
        )

    def result(self) -> DataFrame:
        return self.pairs.read().filter("n_listings = 0").drop("n_listings")
