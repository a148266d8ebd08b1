"""Input table schemas and readers. Raw lines are stored as Parquet, one table per file type."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "reading_lines": "line_id bigint, feed string, file_name string, arrived_at timestamp_ntz, line string",
    "city_lines": "line_no bigint, line string",
    "text_lines": "line_id bigint, folder string, file_name string, arrived_at timestamp_ntz, line string",
    "friend_lines": "line_id bigint, file_name string, line string",
    "friend_updates": "update_id bigint, changed_at timestamp_ntz, line string",
    "search_phrases": "phrase_id bigint, phrase string",
    "documents": "doc_id bigint, text string, lang string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``. The table may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_rows(spark, table_path(data_dir, table_name), table_name)


def read_rows(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files from any path, such as a daily load, with the named table's schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_rows(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, with the named table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
