"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyloom-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    base_dir = shared_folder(spark).rstrip("/")
    return f"{base_dir}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage, preserving partitioning and order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(rows: DataFrame, *metrics: Column) -> tuple:
    """Return the checkpointed DataFrame, followed by the value of each aggregate metric.

    The metrics are observed during the write, so they need no extra pass over the data.
    """
    return _save_and_measure(checkpoint, rows, metrics)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet and read it back.

    Unlike a checkpoint, this allows column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def scratch_table_and_measure(rows: DataFrame, *metrics: Column) -> tuple:
    """Return the DataFrame materialized by ``scratch_table``, followed by the value of each aggregate metric."""
    return _save_and_measure(scratch_table, rows, metrics)


def _save_and_measure(
    save: Callable, rows: DataFrame, metrics: Sequence[Column]
) -> tuple:
    observation = Observation()
    aliased_metrics = (
        metric.alias(f"measure_{index}") for index, metric in enumerate(metrics)
    )
    materialized = save(rows.observe(observation, *aliased_metrics))
    return materialized, *observation.get.values()
