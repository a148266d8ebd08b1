"""Persistent friend lists and recommendations, maintained incrementally from list updates.

An update applies only if it is newer than the stored record for its owner. Batches can therefore arrive
out of order, and replaying one is idempotent, even after an interrupted run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.friends.deltas import (
    PAIR_SCHEMA,
    pair_deltas,
    replacement_delta_lines,
    to_delta_lines,
)
from tallyloom.friends.lists import PAIR_COLUMNS, counted_lines, friends_excluding_owner
from tallyloom.friends.updates import RECENCY_COLUMNS, filter_timestamped_updates
from tallyloom.operators.aggregates import latest_per_key
from tallyloom.operators.broadcasts import fits_broadcast, size_in_bytes
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.packed_sums import packed_sums
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.workspace import checkpoint, checkpoint_and_measure, scratch_table

_LIST_SCHEMA = (
    "person string, friends array<string>, changed_at timestamp_ntz, update_id bigint"
)
_NULL_UPDATE_COLUMNS = (
    "CAST(NULL AS timestamp_ntz) AS changed_at",
    "CAST(NULL AS bigint) AS update_id",
)


class FriendListStore:
    """Stores each owner's current friend list, sorted, deduplicated and excluding the owner."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _LIST_SCHEMA, ["person"])

    def read(self) -> DataFrame:
        """Return the current lists; ``changed_at`` is null for a list that was never updated."""
        return self.table.read().select("person", "friends", "changed_at")

    def load(self, adjacency: DataFrame) -> None:
        """Overwrite the store, merging each owner's lines into a single list."""
        edges = adjacency.select(
            "person", F.explode_outer(friends_excluding_owner()).alias("friend")
        )
        lists = edges.groupBy("person").agg(
            F.sort_array(F.collect_set("friend")).alias("friends")
        )
        self.table.replace(lists.selectExpr("*", *_NULL_UPDATE_COLUMNS))

    def merge(self, updates: DataFrame) -> None:
        """Upsert each owner's latest update, replacing their stored list."""
        cleaned = filter_timestamped_updates(updates).withColumn(
            "friends", F.sort_array(friends_excluding_owner())
        )
        self.table.upsert_latest(cleaned, RECENCY_COLUMNS)


class RecommendationStore:
    """Maintains the result of ``friend_recommendations`` incrementally from the names each update changes.

    ``pairs`` also stores scores for existing friends, because they are needed again if the friendship
    ends. ``lines`` is written last, and its version determines the committed version of ``pairs``.
    """

    def __init__(self, spark: SparkSession, path: str):
        line_schema = f"{_LIST_SCHEMA}, copies bigint"
        self.pairs = KeyedTable(
            spark, f"{path}/pairs", PAIR_SCHEMA, PAIR_COLUMNS, gather=False
        )
        self.lines = KeyedTable(
            spark,
            f"{path}/lines",
            line_schema,
            ["person", "friends"],
            bucket_by="person",
        )

    def read(self) -> DataFrame:
        """Return the current recommendations."""
        return (
            self.pairs.read(self.lines.version())
            .filter("n_listings = 0")
            .drop("n_listings")
        )

    def load(self, adjacency: DataFrame) -> None:
        """Rebuild the store from a full snapshot of the lists."""
        version = self.lines.version() + 1
        lines = checkpoint(counted_lines(adjacency))
        self.pairs.replace(pair_deltas(to_delta_lines(lines)), version)
        self.lines.replace(lines.selectExpr("*", *_NULL_UPDATE_COLUMNS), version)

    def merge(self, updates: DataFrame) -> DataFrame:
        """Replace each owner's lines with their latest update and return the pairs that changed.

        The old or new score is null if the pair is not recommended before or after the merge, respectively.
        """
        version = self.lines.version()
        accepted, replaced = self._compare(updates)
        affected_pairs = self._rescored(
            pair_deltas(checkpoint(replacement_delta_lines(accepted, replaced))),
            version,
        )
        self.pairs.upsert(
            affected_pairs, F.expr("mutual_friends = 0 AND n_listings = 0"), version + 1
        )

        deletes = replaced.withColumn("copies", F.lit(0).cast("bigint"))
        inserts = accepted.withColumn("copies", F.lit(1).cast("bigint")).select(
            *deletes.columns
        )
        line_changes = latest_per_key(
            deletes.union(inserts), self.lines.keys, RECENCY_COLUMNS
        )
        self.lines.upsert(line_changes, F.col("copies") == 0, version + 1)

        report = affected_pairs.select(
            *PAIR_COLUMNS,
            "old_mutual_friends",
            _recommended_score().alias("new_mutual_friends"),
        )
        return report.filter("old_mutual_friends IS DISTINCT FROM new_mutual_friends")

    def _compare(self, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the updates to apply, each with its owner's longest stored line, and the lines they replace."""
        latest = checkpoint(
            latest_per_key(
                filter_timestamped_updates(updates), ["person"], RECENCY_COLUMNS
            )
        )
        stored_lines = checkpoint(
            join_lookup(
                self.lines.read_near(latest),
                latest.select("person"),
                ["person"],
                "drop",
            )
        )
        owner_state = stored_lines.groupBy("person").agg(
            F.max(F.struct(*RECENCY_COLUMNS)).alias("stored"),
            F.max_by("friends", F.size("friends")).alias("previous"),
        )
        is_newer = F.col("stored").isNull() | (
            F.struct(*RECENCY_COLUMNS) > F.col("stored")
        )
        accepted = checkpoint(
            latest.join(owner_state, "person", "left")
            .filter(is_newer)
            .withColumn("previous", F.coalesce("previous", F.array()))
        )
        return accepted, join_lookup(
            stored_lines, accepted.select("person"), ["person"], "drop"
        )

    def _rescored(self, deltas: DataFrame, version: int) -> DataFrame:
        """Return the updated rows of the affected pairs, each with its previous recommendation score."""
        increments, key_bytes, n_increments = checkpoint_and_measure(
            deltas.toDF(*PAIR_COLUMNS, "more_mutual", "more_listings"),
            size_in_bytes(PAIR_COLUMNS),
            F.count("*"),
        )
        if fits_broadcast(increments.sparkSession, key_bytes):
            joined = self.pairs.with_stored(increments, version).select("*", "stored.*")
        else:
            # Pairs are unique on each side, so union-and-sum is equivalent to a join with a far smaller shuffle.
            unioned = self.pairs.read(version).unionByName(
                increments, allowMissingColumns=True
            )
            n_rows = self.pairs.n_stored_rows(version) + n_increments
            joined = packed_sums(unioned, PAIR_COLUMNS, n_rows).filter(
                "more_mutual IS NOT NULL"
            )
        zero_filled = joined.fillna(0)
        return scratch_table(
            zero_filled.select(
                *PAIR_COLUMNS,
                _recommended_score().alias("old_mutual_friends"),
                (F.col("mutual_friends") + F.col("more_mutual")).alias(
                    "mutual_friends"
                ),
                (F.col("n_listings") + F.col("more_listings")).alias("n_listings"),
            )
        )


def _recommended_score() -> Column:
    return F.expr(
        "CASE WHEN n_listings = 0 AND mutual_friends > 0 THEN mutual_friends END"
    )
