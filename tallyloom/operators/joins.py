"""Skew-aware joins that salt hot keys to keep partitions balanced."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.broadcasts import (
    fits_broadcast,
    never_broadcast,
    size_in_bytes,
)
from tallyloom.settings import HOT_KEY_ROWS, task_count
from tallyloom.workspace import checkpoint_and_measure, scratch_table_and_measure

OnMissing = Literal["fail", "drop", "keep"]

# Maximum hot keys to collect per task. Any key beyond this cap has under a quarter of an average task's rows.
_HOT_KEYS_PER_TASK = 4
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table, grouped by their number of salt buckets.

    Keys are stored as hashes, so the lists stay small regardless of key length. A hash collision only
    causes a key to be salted unnecessarily.
    """

    hashes_by_parts: Mapping[int, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting rows per key."""
        return cls._from_hashes(df.groupBy(F.xxhash64(*keys)).count())

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, keys: Sequence[str], count_col: str
    ) -> HotKeys:
        """Detect hot keys from precomputed row counts per key."""
        return cls._from_hashes(
            counts_df.select(F.xxhash64(*keys), F.col(count_col).alias("count"))
        )

    @classmethod
    def given(
        cls,
        counts_df: DataFrame,
        keys: Sequence[str],
        count_col: str,
        max_count: int | None,
    ) -> HotKeys:
        """Like ``from_counts``, but skip the Spark job if ``max_count`` is within the hot key threshold."""
        is_balanced = (max_count or 0) <= HOT_KEY_ROWS.of(counts_df.sparkSession)
        return cls() if is_balanced else cls.from_counts(counts_df, keys, count_col)

    @classmethod
    def _from_hashes(cls, counts_df: DataFrame) -> HotKeys:
        threshold = HOT_KEY_ROWS.of(counts_df.sparkSession)
        n_tasks = task_count(counts_df.sparkSession)
        hot_keys_df = counts_df.filter(F.col("count") > threshold).orderBy(
            F.desc("count")
        )
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, n_rows in hot_keys_df.take(_HOT_KEYS_PER_TASK * n_tasks):
            # Powers of four limit the CASE branches; extra buckets balance the load when several hash to one task.
            min_buckets = min(n_rows / threshold, n_tasks)
            hashes_by_bucket_count[4 ** math.ceil(math.log(min_buckets, 4) + 1)].append(
                key_hash
            )
        return cls(dict(hashes_by_bucket_count))

    def __bool__(self) -> bool:
        return bool(self.hashes_by_parts)

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner, left, semi or anti join, salting these hot keys in ``skewed_df``."""
        return self.join_salted(self.salted(skewed_df, on), other_df, on, how)

    def salted(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Assign each row of a hot key to a salt bucket, deterministically across task retries."""
        if not self:
            return df
        return df.withColumn(
            _SALT, F.pmod(F.hash(*df.columns, F.spark_partition_id()), self._parts(on))
        )

    def join_keys(self, on: Sequence[str]) -> list[str]:
        """Return the join keys for a ``salted`` DataFrame."""
        return [*on, _SALT] if self else list(on)

    def join_salted(
        self,
        salted_df: DataFrame,
        other_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Like ``join``, for a DataFrame that is already ``salted`` for reuse across multiple joins."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A salted {how} join would repeat unmatched rows")
        if not self:
            return salted_df.join(other_df, list(on), how)
        replicated_df = other_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), self._parts(on) - 1))
        )
        return salted_df.join(replicated_df, self.join_keys(on), how).drop(_SALT)

    def _parts(self, on: Sequence[str]) -> Column:
        # A SQL string is parsed in one call, whereas ``isin`` would make a JVM call for every hash.
        key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
        cases = (
            f"WHEN {key_hash} IN ({', '.join(map(str, hashes))}) THEN {n_buckets}"
            for n_buckets, hashes in self.hashes_by_parts.items()
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def checkpoint_counts(
    counts_df: DataFrame, keys: Sequence[str], count_col: str
) -> tuple[DataFrame, HotKeys]:
    """Checkpoint a DataFrame of row counts per key and detect its hot keys."""
    checkpointed_df, max_count = checkpoint_and_measure(counts_df, F.max(count_col))
    return checkpointed_df, HotKeys.given(checkpointed_df, keys, count_col, max_count)


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame to its per-key aggregate, using ``count_col`` to decide which keys to salt."""
    saved_df, max_count = scratch_table_and_measure(summary_df, F.max(count_col))
    return HotKeys.given(saved_df, keys, count_col, max_count).join(
        df, never_broadcast(saved_df), keys, how
    )


def skew_join(
    skewed_df: DataFrame, other_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join after salting the hot keys of ``skewed_df``. It is scanned twice, so it should be cheap to read."""
    return HotKeys.of(skewed_df, on).join(skewed_df, other_df, on, how)


def with_group_size(df: DataFrame, size_cols: Mapping[str, str]) -> DataFrame:
    """For each key column in ``size_cols``, add a column with the number of rows that share the key.

    Unlike a window, this does not shuffle all rows of a key to one task. Keys must be non-null, and the
    input is scanned one extra time per key column.
    """
    result_df = df
    for key, output_col in size_cols.items():
        counts_df, hot_keys = checkpoint_counts(
            count_by_key(df, [key], output_col), [key], output_col
        )
        result_df = hot_keys.join(result_df, counts_df, [key])
    return result_df


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table and its size in bytes, reusable across joins and batches."""

    entries: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, lookup_table: DataFrame | Lookup) -> Lookup:
        """Checkpoint a lookup table and measure its size, or return an existing ``Lookup`` unchanged."""
        if isinstance(lookup_table, Lookup):
            return lookup_table
        return cls(
            *checkpoint_and_measure(lookup_table, size_in_bytes(lookup_table.columns))
        )


def join_lookup(
    facts_df: DataFrame,
    lookup_table: DataFrame | Lookup,
    on: Sequence[str],
    on_missing: OnMissing = "fail",
) -> DataFrame:
    """Enrich fact rows with the columns of a lookup table that has one row per key.

    Depending on ``on_missing``, an unmatched row fails the job, is dropped, or is kept with nulls. The
    lookup table is broadcast if its measured size allows; otherwise a salted join is used.
    """
    if on_missing not in ("fail", "drop", "keep"):
        raise ValueError(
            f"on_missing must be 'fail', 'drop' or 'keep', not {on_missing!r}"
        )
    how = "inner" if on_missing == "drop" else "left"
    lookup = Lookup.of(lookup_table)
    lookup_df = (
        lookup.entries.withColumn("_found", F.lit(True))
        if on_missing == "fail"
        else lookup.entries
    )
    if fits_broadcast(facts_df.sparkSession, lookup.n_bytes):
        joined_df = facts_df.join(F.broadcast(lookup_df), list(on), how)
    else:
        joined_df = skew_join(facts_df, never_broadcast(lookup_df), on, how)
    if on_missing != "fail":
        return joined_df
    # Validate in a filter so that column pruning cannot remove the check.
    message = F.concat(F.lit("No dictionary entry for "), F.to_json(F.struct(*on)))
    return joined_df.filter(F.coalesce("_found", F.raise_error(message))).drop("_found")
