"""Replay an archived table through jobs that normally consume files, batch loads or a stream.

Rows are passed through unchanged. Used to rebuild a stored result from historical data.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import midnight
from tallyloom.sources.tables import read_rows, stream_rows, table_path
from tallyloom.sources.text_files import write_lines
from tallyloom.workspace import scratch_path


def as_text_files(lines_df: DataFrame) -> str:
    """Write the ``line`` column to text files in the shared scratch directory and return their path."""
    path = scratch_path(lines_df.sparkSession, "lines")
    write_lines(lines_df, path)
    return path


def split_by_arrival(
    lines_df: DataFrame, cutoff_date: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with ``arrived_at`` null or before the cutoff date, and those on or after it."""
    arrived_at = F.col("arrived_at")
    cutoff_ts = midnight(cutoff_date)
    return lines_df.filter(
        arrived_at.isNull() | (arrived_at < cutoff_ts)
    ), lines_df.filter(arrived_at >= cutoff_ts)


def as_stream(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = 3
) -> DataFrame:
    """Stream every row of a table once, in about ``n_batches`` micro-batches.

    The file source consumes whole files. A table with enough files is streamed in place; one with
    fewer than ``n_batches`` is first copied into smaller files.
    """
    path = table_path(data_dir, table_name)
    df = read_rows(spark, path, table_name)
    if _count_input_files(df) < n_batches:
        path = scratch_path(spark, "arrivals")
        rows_per_file = math.ceil(
            df.count() / (n_batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = read_rows(spark, path, table_name)
    return stream_rows(
        spark, path, table_name, math.ceil(_count_input_files(df) / n_batches)
    )


def _count_input_files(df: DataFrame) -> int:
    # The public DataFrame.inputFiles() would copy every path from the JVM into Python.
    return len(df._jdf.inputFiles())
