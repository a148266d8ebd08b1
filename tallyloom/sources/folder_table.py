"""Append-only Parquet tables, partitioned so that each batch scans only a small part of the data."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.broadcasts import prefilter_by_keys, size_in_bytes
from tallyloom.operators.sorted_parts import partition_and_sort
from tallyloom.settings import overridden
from tallyloom.sources.filesystem import (
    list_child_names,
    exists,
    file_sizes,
    write_new_text,
)
from tallyloom.sources.results import append_rows, empty_table
from tallyloom.workspace import checkpoint_and_measure

TARGET_FILE_BYTES = 128 << 20

# Without concurrent file writers, Spark re-sorts each task's rows by the partition columns.
_ORDERED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 2}


class FolderTable:
    """A table partitioned by the integer ``column``, with every file sorted by ``order``.

    Each partition is read from its latest committed generation. Compaction writes the next generation and then
    commits it with a marker, so an interruption never loses or duplicates rows. Assumes a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        column: str,
        order: Sequence[Column | str],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.column = column
        self.order = order
        self.folders = [column, "generation"]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows, optionally from the given partitions only, without listing the others."""
        paths = [self._folder(*entry) for entry in self._current(partitions).items()]
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, generation int").option(
            "basePath", self.path
        )
        return reader.parquet(*paths).drop("generation")

    def look_up(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Checkpoint a batch and return it with the stored rows that may match its keys, ready to be joined."""
        batch_df, key_bytes, partitions, min_key, max_key = checkpoint_and_measure(
            df,
            size_in_bytes(keys),
            F.collect_set(self.column),
            F.min(keys[0]),
            F.max(keys[0]),
        )
        stored_df = self.read(partitions).filter(
            F.col(keys[0]).between(F.lit(min_key), F.lit(max_key))
        )
        return batch_df, prefilter_by_keys(
            stored_df.drop(self.column), batch_df, keys, key_bytes
        )

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not in the table yet."""
        batch_df, stored_df = self.look_up(df, keys)
        return batch_df.join(stored_df, list(keys), "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, one per task and table partition."""
        output_df = df.withColumn("generation", self._by_folder(self._current()))
        append_rows(
            output_df.sortWithinPartitions(*self.folders, *self.order),
            self.path,
            self.folders,
        )

    def file_sizes(self) -> dict[int, list[int]]:
        """Return the sizes of each partition's current data files."""
        return {
            value: file_sizes(self.spark, self._folder(value, gen))
            for value, gen in self._current().items()
        }

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact only the partitions whose files average less than a quarter of the target size.

        One job rewrites all of them, splitting large partitions across tasks. Small files overstate the data size,
        so a partition may need a second pass. Each file's rows are sorted by multiple tasks, as they are much
        larger in memory than on disk.
        """
        while file_counts := {
            value: math.ceil(sum(sizes) / target_bytes)
            for value, sizes in self.file_sizes().items()
            if len(sizes) > 1 + 4 * sum(sizes) / target_bytes
        }:
            file_offsets = dict(
                zip(file_counts, accumulate(file_counts.values(), initial=0))
            )
            df = self.read(file_counts)
            file_id = self._by_folder(file_offsets) + F.pmod(
                F.hash(*df.columns), self._by_folder(file_counts)
            )
            next_gens = {
                value: max(self._generations(value)) + 1 for value in file_counts
            }
            sorted_df = partition_and_sort(
                df, file_id, sum(file_counts.values()), self.order
            )
            with overridden(self.spark, _ORDERED_WRITE_CONF):
                append_rows(
                    sorted_df.withColumn("generation", self._by_folder(next_gens)),
                    self.path,
                    self.folders,
                )
            for value, generation in next_gens.items():
                write_new_text(
                    self.spark, f"{self._folder(value, generation)}/_SUCCESS", ""
                )

    def superseded_folders(self) -> list[str]:
        """List directories replaced by compaction, which a retention job may delete once no reader uses them."""
        return [
            self._folder(value, generation)
            for value, current_generation in self._current().items()
            for generation in self._generations(value)
            if generation < current_generation
        ]

    def _by_folder(self, mapping: Mapping[int, int]) -> Column:
        entries = ", ".join(
            f"{partition}, {value}" for partition, value in (mapping or {0: 0}).items()
        )
        return F.expr(f"coalesce(try_element_at(map({entries}), {self.column}), 0)")

    def _current(self, partitions: Iterable[int] | None = None) -> dict[int, int]:
        """Return each partition's latest committed generation. Generation 0 needs no ``_SUCCESS`` marker."""
        return {
            value: generation
            for value in (
                self._numbers(self.path, self.column)
                if partitions is None
                else partitions
            )
            for generation in self._generations(value)
            if generation == 0
            or exists(self.spark, f"{self._folder(value, generation)}/_SUCCESS")
        }

    def _generations(self, partition: int) -> list[int]:
        return self._numbers(f"{self.path}/{self.column}={partition}", "generation")

    def _numbers(self, path: str, partition_column: str) -> list[int]:
        parsed_names = (
            name.partition("=") for name in list_child_names(self.spark, path)
        )
        return sorted(
            int(value)
            for column, _, value in parsed_names
            if column == partition_column
        )

    def _folder(self, partition: int, generation: int) -> str:
        return f"{self.path}/{self.column}={partition}/generation={generation}"
