"""Distributed generation of pairwise combinations.

A list of ``n`` items has ``n * (n - 1) / 2`` pairs, and Spark cannot split the output of one row. The
triangular pair matrix is therefore split into tiles, which are repartitioned across all tasks before
being exploded. Tiles have a side length of ``n ** (2 / 3)``, so tiling a list costs no more than
exploding one of its tiles. Every pair is generated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.settings import TILE_ITEMS, task_count

_TILE_COLUMNS = ("_lefts", "_rights", "_diagonal")


def canonical_pairs(
    df: DataFrame, col_a: str, col_b: str, output_cols: Sequence[str]
) -> DataFrame:
    """Normalize unordered pairs by replacing two columns with their greater and smaller values."""
    greater_col, smaller_col = output_cols
    other_cols = [name for name in df.columns if name not in (col_a, col_b)]
    return df.select(
        F.greatest(col_a, col_b).alias(greater_col),
        F.least(col_a, col_b).alias(smaller_col),
        *other_cols,
    )


def list_pairs(
    df: DataFrame, array_col: str, leading: Column | None = None
) -> DataFrame:
    """Explode an array column into one row per element pair: the earlier as ``left``, the later as ``right``.

    If ``leading`` is set, only generate pairs that include one of the first ``leading`` elements.
    """
    other_cols = [name for name in df.columns if name != array_col]
    length = F.size(array_col)
    tile_size = F.col("_side")
    n_left = F.col("_n_left")
    row_start = F.col("_top")
    col_start = F.col("_start")
    sizes = {
        "_side": _tile_size(df, length),
        "_n_left": length if leading is None else leading,
    }
    tiles_df = (
        df.withColumns(sizes)
        .filter((length > 1) & (n_left > 0))
        .withColumn("_top", F.explode(F.sequence(F.lit(1), n_left, tile_size)))
        .withColumn("_start", F.explode(F.sequence(row_start, length, tile_size)))
    )
    height = F.least(tile_size, n_left - row_start + 1)
    overlap = F.when(col_start == row_start, height).otherwise(0)
    return _explode_tiles(
        tiles_df.select(
            *other_cols,
            F.slice(array_col, row_start, height).alias("_lefts"),
            F.slice(array_col, col_start + overlap, tile_size - overlap).alias(
                "_rights"
            ),
            (col_start == row_start).alias("_diagonal"),
        )
    )


def group_pairs(
    members_df: DataFrame, group_col: str, item_col: str, size_col: str
) -> DataFrame:
    """Return one row per pair of group members, as ``left`` and ``right``, with the group key and size.

    ``members_df`` has one row per member, with the group size in ``size_col``. Members are hashed
    directly into tiles, so a large group is never collected in a single task.
    """
    n_blocks = F.ceil(F.col(size_col) / _tile_size(members_df, F.col(size_col))).cast(
        "int"
    )
    replicated_df = replicate_to_tiles(
        members_df.filter(F.col(size_col) > 1), item_col, n_blocks
    )
    tiles_df = replicated_df.groupBy(
        group_col, size_col, "tile_row", "tile_column"
    ).agg(
        F.collect_list(F.when(F.col("on_left"), F.col(item_col))).alias("_lefts"),
        F.collect_list(F.when(~F.col("on_left"), F.col(item_col))).alias("_rights"),
    )
    is_diagonal = F.col("tile_row") == F.col("tile_column")
    return _explode_tiles(
        tiles_df.select(
            group_col, size_col, "_lefts", "_rights", is_diagonal.alias("_diagonal")
        )
    )


def replicate_to_tiles(df: DataFrame, item_col: str, n_blocks: Column) -> DataFrame:
    """Hash items into blocks and replicate each row to every tile (pair of blocks) that includes its block.

    Adds ``tile_row``, ``tile_column`` and ``on_left``. In a diagonal tile, all rows are on the left
    and pair with each other; in other tiles, left rows pair with right rows.
    """
    block = F.col("_block")
    other_block = F.col("_other")
    replicated_df = df.withColumn(
        "_block", F.pmod(F.xxhash64(item_col), n_blocks).cast("int")
    ).withColumn("_other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    return replicated_df.select(
        *df.columns,
        F.least(block, other_block).alias("tile_row"),
        F.greatest(block, other_block).alias("tile_column"),
        (block <= other_block).alias("on_left"),
    )


def _tile_size(df: DataFrame, length: Column) -> Column:
    return F.greatest(
        F.lit(TILE_ITEMS.of(df.sparkSession)), F.ceil(F.pow(length, 2 / 3)).cast("int")
    )


def _explode_tiles(tiles_df: DataFrame) -> DataFrame:
    other_cols = [name for name in tiles_df.columns if name not in _TILE_COLUMNS]
    # Use a fixed partition count, since AQE would size partitions by the tiles rather than the exploded pairs.
    repartitioned_df = tiles_df.repartition(task_count(tiles_df.sparkSession))
    left_df = repartitioned_df.select(
        "*", F.posexplode("_lefts").alias("_index", "left")
    )
    remaining_left = F.slice("_lefts", F.col("_index") + 2, F.size("_lefts"))
    right_items = F.when(
        F.col("_diagonal"), F.concat(remaining_left, "_rights")
    ).otherwise(F.col("_rights"))
    return left_df.select(*other_cols, "left", F.explode(right_items).alias("right"))
