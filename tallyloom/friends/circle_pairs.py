"""Aggregate over the circles (friend lists) that two people share, without shuffling the pairs.

Each pair's partition, ``home``, is determined by the person who is in fewer circles, so popular people cause
no skew. A circle's names are sent once to every partition that needs them, and pairs are generated and
aggregated locally. Very large circles are split into tiles first and are never collected in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.operators.joins import checkpoint_counts
from tallyloom.operators.pairs import replicate_to_tiles
from tallyloom.settings import LONG_LIST_ITEMS, task_count


def shared_circles(members: DataFrame) -> DataFrame:
    """Compute ``shared_circles`` and ``weighted_score`` for non-friends ``left`` and ``right`` who share a circle.

    ``memberships`` is the sum of both people's circle counts. ``members`` must hold distinct (``person``,
    ``friend``) rows and is read several times.
    """
    circle_counts, hot_friends = checkpoint_counts(
        count_by_key(members, ["friend"], "n_circles"), ["friend"], "n_circles"
    )
    sizes = count_by_key(members, ["person"], "size").join(
        circle_counts.toDF("person", "n_listed_by"), "person", "left"
    )
    owners, hot_owners = checkpoint_counts(sizes.fillna(0), ["person"], "size")
    n_partitions = task_count(
        members.sparkSession,
        owners.agg(F.expr("sum(size * (size + 1) DIV 2)")).first()[0] or 0,
    )

    with_sizes = hot_owners.join(members, never_broadcast(owners), ["person"])
    enriched = hot_friends.join(
        with_sizes, never_broadcast(circle_counts), ["friend"]
    ).selectExpr(
        "struct(n_listed_by AS n, person AS name) AS owner",
        "size",
        "struct(n_circles AS n, friend AS name) AS member",
    )
    pairs = _partition_pairs(_build_pair_sides(enriched, n_partitions), n_partitions)
    pair_totals = pairs.groupBy("home", "left", "right").agg(
        F.count("*").alias("shared_circles"),
        F.sum(1 / F.log("size")).alias("weighted_score"),
        F.max(F.col("left_n") + F.col("right_n")).alias("memberships"),
        F.bool_or(F.col("size").isNull()).alias("is_direct"),
    )
    return pair_totals.filter("NOT is_direct").drop("home", "is_direct")


def _build_pair_sides(members: DataFrame, n_partitions: int) -> DataFrame:
    """Build the ``lefts`` and ``rights`` arrays to pair, with the circle ``size`` (null if one lists the other).

    Every pair is emitted in both directions.
    """
    n_blocks = F.ceil(F.col("size") / LONG_LIST_ITEMS.of(members.sparkSession)).cast(
        "int"
    )
    tile_keys = ["owner", "size", "tile_row", "tile_column"]
    replicated = replicate_to_tiles(members, "member", n_blocks).repartition(
        n_partitions, *tile_keys
    )
    tiles = replicated.groupBy(*tile_keys).agg(
        F.collect_list(F.when(F.col("on_left"), F.col("member"))).alias("first"),
        F.collect_list(F.when(~F.col("on_left"), F.col("member"))).alias("second"),
    )

    def make_sides(lefts: Column, rights: Column, size: Column) -> Column:
        return F.struct(
            lefts.alias("lefts"), rights.alias("rights"), size.alias("size")
        )

    first = F.col("first")
    second = F.col("second")
    size = F.col("size")
    owner = F.array("owner")
    null_size = F.lit(None)
    diagonal = F.array(
        make_sides(first, first, size),
        make_sides(owner, first, null_size),
        make_sides(first, owner, null_size),
    )
    off_diagonal = F.array(
        make_sides(first, second, size), make_sides(second, first, size)
    )
    return tiles.select(
        F.inline(
            F.when(F.col("tile_row") == F.col("tile_column"), diagonal).otherwise(
                off_diagonal
            )
        )
    )


def _partition_pairs(sides: DataFrame, n_partitions: int) -> DataFrame:
    """Generate the pairs in which ``left`` is the less popular person, partitioned by ``home``."""
    partition_expr = f"pmod(hash(member.name), {n_partitions})"
    pruned = (
        sides.selectExpr(
            "*",
            f"explode(array_distinct(transform(lefts, member -> {partition_expr}))) AS home",
        )
        .withColumn(
            "lefts", F.expr(f"filter(lefts, member -> {partition_expr} = home)")
        )
        .withColumn("rarest", F.explode(F.array(F.array_min("lefts"))))
        .withColumn(
            "rights",
            F.explode(F.array(F.expr("filter(rights, member -> member > rarest)"))),
        )
        .filter("size(rights) > 0")
    )
    # Arrays of primitives are much smaller in a shuffle than arrays of structs.
    columns = (
        f"{side}s.{field} AS {side}_{field}s"
        for side in ("left", "right")
        for field in ("n", "name")
    )
    return (
        pruned.selectExpr("home", "size", *columns)
        .repartitionById(n_partitions, F.col("home"))
        .selectExpr("*", "inline(arrays_zip(left_ns, left_names)) AS (left_n, left)")
        .selectExpr(
            "*", "inline(arrays_zip(right_ns, right_names)) AS (right_n, right)"
        )
        .filter("left_n < right_n OR (left_n = right_n AND left < right)")
    )
