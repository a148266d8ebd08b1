"""Change history and churn of friend lists.

An ``updates`` table is an adjacency table with ``update_id`` and ``changed_at``. Each row is a full snapshot
of one person's list. Updates are ordered by ``changed_at``, then by ``update_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.lists import friends_excluding_owner
from tallyloom.functions.dates import epoch_seconds, week_start
from tallyloom.operators.aggregates import latest_per_key
from tallyloom.operators.joins import skew_join
from tallyloom.operators.ordering import (
    next_per_group,
    running_total_per_group,
    running_totals,
)
from tallyloom.workspace import checkpoint

RECENCY_COLUMNS = ("changed_at", "update_id")


def filter_timestamped_updates(updates: DataFrame) -> DataFrame:
    """Drop updates with a null ``changed_at``, since they cannot be ordered."""
    return updates.filter(F.col("changed_at").isNotNull()).select(
        "person", *RECENCY_COLUMNS, "friends"
    )


def friendship_history(adjacency: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous period (``spell``) in which a person listed a friend.

    ``valid_from`` is null for friendships in the initial snapshot, and ``valid_to`` is null for current ones.
    """
    # Each version emits an open and a close event per friend. If the next version retains the friend,
    # the close and open events cancel out, leaving only the boundaries of each continuous period.
    events = _listing_validity_periods(adjacency, updates).selectExpr(
        "person",
        "friend",
        "stack(2, changed_at, true, replaced_at, false) AS (at, opens)",
    )
    event_flags = (
        events.filter("opens OR at IS NOT NULL")
        .groupBy("person", "friend", "at")
        .agg(
            F.bool_or("opens").alias("opens"),
            F.bool_or(~F.col("opens")).alias("closes"),
        )
    )
    is_start = F.col("opens")
    boundaries = running_total_per_group(
        checkpoint(event_flags.filter("opens != closes")),
        ["person", "friend"],
        [epoch_seconds(F.col("at"))],
        is_start.cast("int"),
        "spell",
    )
    return boundaries.groupBy(
        "person", "friend", F.col("spell").cast("int").alias("spell")
    ).agg(
        F.max(F.when(is_start, F.col("at"))).alias("valid_from"),
        F.max(F.when(~is_start, F.col("at"))).alias("valid_to"),
    )


def friendship_churn(history: DataFrame) -> DataFrame:
    """For each week with changes, count the friend list entries added, dropped and active at the end of the week."""
    changes = history.selectExpr(
        "stack(2, valid_from, true, valid_to, false) AS (at, is_added)"
    )
    weekly_counts = (
        changes.filter("is_added OR at IS NOT NULL")
        .groupBy(week_start("at").alias("week_start"))
        .agg(
            F.count_if("is_added").alias("n_added"),
            F.count_if(~F.col("is_added")).alias("n_dropped"),
        )
    )
    # The initial snapshot has a null week, so it sorts first in the running total.
    totals = running_totals(
        checkpoint(weekly_counts),
        ["week_start"],
        n_listed=F.expr("n_added - n_dropped"),
    )
    return totals.filter(F.col("week_start").isNotNull())


def _listing_validity_periods(adjacency: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per list version and friend, valid from ``changed_at`` until ``replaced_at``."""
    versions = checkpoint(
        latest_per_key(
            filter_timestamped_updates(updates), ["person", "changed_at"], ["update_id"]
        )
    )
    changed_at_seconds = epoch_seconds(F.col("changed_at"))
    updated_lists = next_per_group(
        versions, ["person"], "changed_at", changed_at_seconds, "replaced_at"
    )
    first_changes = versions.groupBy("person").agg(
        F.min("changed_at").alias("replaced_at")
    )
    initial_lists = skew_join(adjacency, first_changes, ["person"], "left")
    return updated_lists.unionByName(initial_lists, allowMissingColumns=True).select(
        "person",
        F.explode(friends_excluding_owner()).alias("friend"),
        "changed_at",
        "replaced_at",
    )
