"""Helpers for Parquet tables that are fully overwritten or appended to."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.broadcasts import prefilter_by_keys, size_in_bytes
from tallyloom.sources.filesystem import exists, validate_output_path
from tallyloom.workspace import checkpoint_and_measure


def write_result(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame that reads it back.

    Mode ``overwrite`` replaces existing output, while ``errorifexists`` raises an error.
    """
    if mode == "overwrite":
        validate_output_path(df.sparkSession, path)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode, list(partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table without modifying its existing files."""
    # Use a unique staging directory to avoid committing files left by an interrupted write.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.parquet(path, "append", list(partition_by))


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a stored table, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(_to_struct_type(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def filter_new_rows(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose integer keys are not in ``stored_df``.

    Only the key range of ``df`` is scanned. When keys increase over time, partition pruning and
    Parquet statistics skip the older part of the stored table.
    """
    min_max_exprs = (F.struct(F.min(key), F.max(key)) for key in keys)
    batch_df, key_bytes, *key_ranges = checkpoint_and_measure(
        df, size_in_bytes(keys), *min_max_exprs
    )
    for key, (min_key, max_key) in zip(keys, key_ranges, strict=True):
        stored_df = stored_df.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    return batch_df.join(
        prefilter_by_keys(stored_df, batch_df, keys, key_bytes), list(keys), "left_anti"
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
