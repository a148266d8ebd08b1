"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.sources.folder_table import FolderTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and result under one path.

    Restarting a job on the same path resumes from the checkpoint. Spark then replays the in-flight
    micro-batch, so every ``commit`` must be idempotent. No job sets a watermark, since late data must
    never be dropped.
    """

    # Name of the input table that defines the stream's schema.
    reads: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # Append-only tables that accumulate files with every micro-batch.
        self.appended: list[FolderTable] = []

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each resulting micro-batch is passed to ``commit``."""
        return stream_df

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the latest committed micro-batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or by default process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/progress")
            .foreachBatch(self.commit)
            .trigger(**trigger)
            .start()
        )

    def compact(self) -> None:
        """Compact the small files written by micro-batches. The job must not be running at the same time."""
        for table in self.appended:
            table.compact()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
