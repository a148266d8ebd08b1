"""A Parquet table with one row per key that supports inserts, updates and deletes."""

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.aggregates import latest_per_key
from tallyloom.operators.broadcasts import (
    fits_broadcast,
    never_broadcast,
    size_in_bytes,
)
from tallyloom.operators.packed_sums import packed_sums
from tallyloom.sources.filesystem import (
    list_child_names,
    exists,
    file_sizes,
    read_text,
    write_new_text,
)
from tallyloom.sources.results import empty_table
from tallyloom.workspace import checkpoint_and_measure, scratch_table

_MAX_FILES_PER_TASK = 64


class _Manifest(NamedTuple):
    """Each bucket's version chain, oldest first, and the size of the keys in its deltas."""

    chains: list[list[int]]
    changed_key_bytes: list[int]
    is_whole_load: bool = True
    changes_are_added: bool = False


class KeyedTable:
    """A merge-on-read table, hash-bucketed by key. Each bucket has a base directory followed by delta directories.

    A batch reads and writes only the buckets it affects. Every write creates a new version, committed by writing
    its manifest, so an interrupted write is invisible and a retry overwrites it. Once a bucket has ``max_changes``
    deltas they are compacted, and the base is rewritten only if they have grown to half its size. Assumes
    non-null keys and a single writer.

    The bucket count defaults to the cluster's core count and is fixed by ``replace``. ``bucket_by`` is an SQL
    expression over the keys to hash instead of the keys themselves, which can co-locate keys that change together.

    Rows are rebalanced by bucket before writing. If they come straight from a shuffle, ``gather=False`` skips
    this second shuffle and each task writes one file per bucket, provided the bucket count is small.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 16,
        n_buckets: int | None = None,
        bucket_by: str | None = None,
        gather: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self.max_changes = max_changes
        self.n_buckets = n_buckets or spark.sparkContext.defaultParallelism
        self.bucket_by = [F.expr(bucket_by)] if bucket_by else self.keys
        self.gather = gather

    def version(self) -> int:
        """Binary search for the latest committed version, counting from 0. Return -1 if there is none."""
        upper = 0
        while self._is_complete(upper):
            upper = 2 * upper + 1
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2,
                key=lambda version: not self._is_complete(version),
            )
            - 1
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read a snapshot of the latest or the given version. Later writes do not affect the result."""
        manifest = self._contents(as_of)
        return self._resolve(manifest, range(len(manifest.chains)))

    def n_stored_rows(self, as_of: int | None = None) -> int:
        """Count the rows a full scan would read, including deltas. Only Parquet footers are read."""
        chains = enumerate(self._contents(as_of).chains)
        return self._scan(
            [
                self._folder(version, bucket)
                for bucket, chain in chains
                for version in chain
            ]
        ).count()

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current rows of the buckets that the keys in ``df`` hash to."""
        manifest = self._contents()
        buckets = (
            df.agg(F.collect_set(self._bucket(len(manifest.chains)))).first()[0]
            if manifest.chains
            else []
        )
        return self._resolve(manifest, buckets)

    def with_stored(self, df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Add a ``stored`` struct of each key's stored values, or null if absent. Keys in ``df`` must be unique."""
        manifest = self._contents(as_of)
        stored_df = empty_table(self.spark, self.schema)
        if manifest.chains:
            df, key_bytes, buckets = self._measure(df, manifest)
            keys_df = (
                F.broadcast(df.select(*self.keys))
                if fits_broadcast(self.spark, key_bytes)
                else None
            )
            stored_df = self._resolve(manifest, buckets, keys_df)
        value_struct = F.struct(
            *(name for name in self.columns if name not in self.keys)
        ).alias("stored")
        return df.join(
            never_broadcast(stored_df.select(*self.keys, value_struct)),
            self.keys,
            "left",
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``, as the given version or by default the next one."""
        output_df = df.select(
            *self.columns, F.lit(False).alias("_deleted"), self._bucket(self.n_buckets)
        )
        self._write(
            output_df,
            self._next(version),
            _Manifest([[] for _ in range(self.n_buckets)], [0] * self.n_buckets),
        )

    def upsert(
        self,
        df: DataFrame,
        delete_where: Column | None = None,
        version: int | None = None,
    ) -> None:
        """Insert or update one row per key, deleting the keys of rows that match ``delete_where``."""
        version = self._next(version)
        is_deleted = F.lit(False) if delete_where is None else delete_where
        if version == 0:
            self.replace(df.filter(~is_deleted), version)
            return
        manifest = self._contents_before(version, changes_are_added=False)
        batch_df, key_bytes, buckets = self._measure(
            df.select(*self.columns, is_deleted.alias("_deleted")), manifest
        )

        paths_to_compact = []
        for bucket in buckets:
            chain = manifest.chains[bucket]
            n_retained = self._n_folders_to_keep(chain, bucket)
            paths_to_compact += [
                self._folder(old_version, bucket) for old_version in chain[n_retained:]
            ]
            del chain[n_retained:]
            bucket_key_bytes = manifest.changed_key_bytes[bucket] + key_bytes // len(
                buckets
            )
            manifest.changed_key_bytes[bucket] = bucket_key_bytes if chain else 0
        output_df = batch_df.select(
            "*", F.lit(version).alias("_version"), self._bucket(len(manifest.chains))
        )
        if paths_to_compact:
            output_df = latest_per_key(
                output_df.unionByName(self._scan(paths_to_compact)),
                self.keys,
                ["_version"],
            )
        # Tombstones can be dropped when the bucket has no older version that could contain the key.
        is_new_base = F.col("_bucket").isin(
            [bucket for bucket in buckets if not manifest.chains[bucket]]
        )
        self._write(
            output_df.filter(~(F.col("_deleted") & is_new_base)).drop("_version"),
            version,
            manifest,
        )

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Increment the stored values without having to read them. Keys in ``df`` must be unique.

        If the last write was an upsert, the table is fully rewritten. After additive writes, upserts are rejected
        until the table is replaced.
        """
        version = self._next(version)
        if version == 0:
            self.replace(df, version)
            return
        previous_manifest = self._contents(version - 1)
        if not (previous_manifest.is_whole_load or previous_manifest.changes_are_added):
            self.replace(self._summed(self.read(version - 1), df), version)
            return
        manifest = self._contents_before(version, changes_are_added=True)
        paths_to_compact = []
        for bucket, chain in enumerate(manifest.chains):
            n_retained = self._n_folders_to_keep(chain, bucket)
            paths_to_compact += [
                self._folder(old_version, bucket) for old_version in chain[n_retained:]
            ]
            del chain[n_retained:]
        if paths_to_compact:
            df = self._summed(self._scan(paths_to_compact), df)
        output_df = df.select(
            *self.columns,
            F.lit(False).alias("_deleted"),
            self._bucket(len(manifest.chains)),
        )
        self._write(output_df, version, manifest)

    def upsert_latest(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert each key's latest row by the ``order_by`` columns, unless the stored row is at least as recent."""
        latest_df = latest_per_key(df.select(*self.columns), self.keys, order_by)
        stored = F.col("stored")
        is_newer = stored.isNull() | (
            F.struct(*order_by) > F.struct(*(stored[name] for name in order_by))
        )
        self.upsert(self.with_stored(latest_df).filter(is_newer))

    def superseded_folders(self) -> list[str]:
        """List directories not in the latest manifest, which a retention job may delete once no reader uses them."""
        chains = self._contents().chains
        return [
            self._folder(version, bucket)
            for version in range(self.version())
            for bucket in self._buckets_written(version)
            if bucket >= len(chains) or version not in chains[bucket]
        ]

    def _resolve(
        self,
        manifest: _Manifest,
        buckets: Iterable[int],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the base and deltas of the given buckets, filtering to ``keys_df`` before any shuffle."""
        chains = {bucket: manifest.chains[bucket] for bucket in buckets}
        base_paths = [
            self._folder(version, bucket)
            for bucket, chain in chains.items()
            for version in chain[:1]
        ]
        delta_paths = [
            self._folder(version, bucket)
            for bucket, chain in chains.items()
            for version in chain[1:]
        ]
        if delta_paths and manifest.changes_are_added:
            return self._summed(self._scan(base_paths + delta_paths, keys_df))
        df = self._scan(base_paths, keys_df)
        if delta_paths:
            delta_df = self._scan(delta_paths, keys_df)
            can_broadcast = fits_broadcast(self.spark, sum(manifest.changed_key_bytes))
            changed_keys_df = (F.broadcast if can_broadcast else never_broadcast)(
                delta_df.select(*self.keys)
            )
            if any(len(chain) > 2 for chain in chains.values()):
                delta_df = latest_per_key(delta_df, self.keys, ["_version"])
            df = delta_df.unionByName(df.join(changed_keys_df, self.keys, "left_anti"))
        return df.filter(~F.col("_deleted")).select(*self.columns)

    def _summed(
        self, stored_df: DataFrame, increments_df: DataFrame | None = None
    ) -> DataFrame:
        df = stored_df.select(*self.columns)
        if increments_df is not None:
            df = df.unionByName(scratch_table(increments_df.select(*self.columns)))
        return packed_sums(df, self.keys, df.count())

    def _scan(self, paths: list[str], keys_df: DataFrame | None = None) -> DataFrame:
        schema = f"{self.schema}, _deleted boolean, _version int, _bucket int"
        if not paths:
            return empty_table(self.spark, schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df if keys_df is None else df.join(keys_df, self.keys, "left_semi")

    def _measure(
        self, df: DataFrame, manifest: _Manifest
    ) -> tuple[DataFrame, int, list[int]]:
        return checkpoint_and_measure(
            df,
            size_in_bytes(self.keys),
            F.collect_set(self._bucket(len(manifest.chains))),
        )

    def _bucket(self, n_buckets: int) -> Column:
        return (
            F.pmod(F.xxhash64(*self.bucket_by), n_buckets).cast("int").alias("_bucket")
        )

    def _n_folders_to_keep(self, chain: list[int], bucket: int) -> int:
        if len(chain) <= self.max_changes:
            return len(chain)
        base_size, *delta_sizes = (
            sum(file_sizes(self.spark, self._folder(version, bucket)))
            for version in chain
        )
        return int(base_size > 2 * sum(delta_sizes))

    def _write(self, df: DataFrame, version: int, manifest: _Manifest) -> None:
        if self.gather or len(manifest.chains) > _MAX_FILES_PER_TASK:
            df = df.hint("rebalance", "_bucket")
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            f"{self.path}/_version={version}",
            "overwrite",
            "_bucket",
            compression="zstd",
        )
        for bucket in self._buckets_written(version):
            manifest.chains[bucket].append(version)
        write_new_text(
            self.spark, self._contents_file(version), json.dumps(manifest._asdict())
        )

    def _contents(self, as_of: int | None = None) -> _Manifest:
        version = self.version() if as_of is None else as_of
        if version < 0:
            return _Manifest([], [])
        return _Manifest(
            **json.loads(read_text(self.spark, self._contents_file(version)))
        )

    def _contents_before(self, version: int, changes_are_added: bool) -> _Manifest:
        """Return the starting manifest for an incremental write, based on the previous version."""
        if self._is_complete(version) and self._contents(version).is_whole_load:
            raise RuntimeError(
                f"Version {version} of {self.path} belongs to a whole load; finish that first"
            )
        manifest = self._contents(version - 1)
        if manifest.changes_are_added != changes_are_added and any(
            len(chain) > 1 for chain in manifest.chains
        ):
            raise RuntimeError(
                f"{self.path} cannot mix additions and upserts; load it whole first"
            )
        return manifest._replace(
            is_whole_load=False, changes_are_added=changes_are_added
        )

    def _buckets_written(self, version: int) -> list[int]:
        names = list_child_names(self.spark, f"{self.path}/_version={version}")
        return [
            int(name.removeprefix("_bucket="))
            for name in names
            if name.startswith("_bucket=")
        ]

    def _is_complete(self, version: int) -> bool:
        return exists(self.spark, self._contents_file(version))

    def _next(self, version: int | None) -> int:
        return self.version() + 1 if version is None else version

    def _contents_file(self, version: int) -> str:
        return f"{self.path}/_version={version}/_contents.json"

    def _folder(self, version: int, bucket: int) -> str:
        return f"{self.path}/_version={version}/_bucket={bucket}"
