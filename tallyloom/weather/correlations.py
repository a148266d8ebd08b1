"""Pairwise correlation of temperature anomalies between cities.

A self-join on date would produce one row per city pair and day. Instead, cities are split into blocks,
and each pair of blocks forms a tile whose pairwise sums are computed with a few matrix products.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.pairs import canonical_pairs, replicate_to_tiles
from tallyloom.settings import task_count
from tallyloom.workspace import checkpoint_and_measure

# Pickle the tile function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TILE_KEYS = ("tile_row", "tile_column")
_SCHEMA = "left string, right string, n_days bigint, correlation double"
_DAYS_PER_CHUNK = 2048
# The one-pass formula loses precision below this ratio of squared deviations to the raw sum of squares.
_CONDITIONING_THRESHOLD = 1e-3


def city_correlations(
    peaks: DataFrame, min_days: int = 10, cities_per_block: int = 48
) -> DataFrame:
    """Compute the Pearson correlation of daily anomalies for city pairs sharing at least ``min_days`` days.

    An anomaly is a peak minus the city's mean peak for that calendar month. The correlation is null
    if either city's anomalies are constant over the shared days.
    """
    series, n_cities = checkpoint_and_measure(_anomaly_series(peaks), F.count("*"))
    n_blocks = max(1, math.ceil(n_cities / cities_per_block))
    replicated = replicate_to_tiles(series, "city_code", F.lit(n_blocks))
    tiles = replicated.repartition(task_count(peaks.sparkSession), *_TILE_KEYS).groupBy(
        *_TILE_KEYS
    )
    pairs = tiles.applyInPandas(lambda tile: _correlate_tile(tile, min_days), _SCHEMA)
    return canonical_pairs(pairs, "left", "right", ["city_a", "city_b"])


def _anomaly_series(peaks: DataFrame) -> DataFrame:
    """Collect ``days`` and ``anomalies`` arrays into one row per city. Row size is bounded by the date range."""
    season_window = Window.partitionBy("city_code", F.month("observed_on"))
    n_days = F.count("*").over(season_window)
    total = F.sum("peak").over(season_window)
    # Use a single division of exact integers so that equal anomalies in different months are equal doubles.
    anomaly = (F.col("peak") * n_days - total) / n_days
    return (
        peaks.repartition("city_code")
        .select(
            "city_code",
            F.unix_date("observed_on").alias("day"),
            anomaly.alias("anomaly"),
        )
        .groupBy("city_code")
        .agg(F.collect_list(F.struct("day", "anomaly")).alias("series"))
        .selectExpr("city_code", "series.day AS days", "series.anomaly AS anomalies")
    )


def _correlate_tile(tile: pd.DataFrame, min_days: int) -> pd.DataFrame:
    # Entry (i, j) of each matrix sums over the days that city i shares with city j.
    counts, sums, sum_squares, sum_products = sum(
        np.stack(
            [
                present @ present.T,
                values @ present.T,
                values**2 @ present.T,
                values @ values.T,
            ]
        )
        for values, present in _iter_day_chunks(tile)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_deviations = sum_squares - sums * sums / counts
        correlations = (sum_products - sums * sums.T / counts) / np.sqrt(
            sq_deviations * sq_deviations.T
        )

    on_left = tile["on_left"].to_numpy()
    is_diagonal = tile["tile_row"].iat[0] == tile["tile_column"].iat[0]
    pair_mask = (
        np.tri(len(tile), k=-1, dtype=bool)
        if is_diagonal
        else np.outer(on_left, ~on_left)
    )
    pair_mask &= counts >= max(min_days, 1)
    well_conditioned = sq_deviations > _CONDITIONING_THRESHOLD * sum_squares
    for i, j in np.argwhere(pair_mask & ~(well_conditioned & well_conditioned.T)):
        correlations[i, j] = _two_pass_correlation(tile.iloc[i], tile.iloc[j])

    left, right = (
        tile["city_code"].to_numpy()[indices] for indices in np.nonzero(pair_mask)
    )
    measures = {
        "n_days": counts[pair_mask].astype(np.int64),
        "correlation": correlations[pair_mask].clip(-1, 1),
    }
    return pd.DataFrame({"left": left, "right": right} | measures)


def _iter_day_chunks(tile: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield two city-by-day matrices per chunk of days: the zero-filled anomalies and a 0/1 presence mask."""
    days, columns = np.unique(
        np.concatenate(tile["days"].tolist()), return_inverse=True
    )
    rows = np.repeat(np.arange(len(tile)), tile["days"].map(len))
    anomalies = np.concatenate(tile["anomalies"].tolist())
    for start in range(0, len(days), _DAYS_PER_CHUNK):
        in_chunk = (start <= columns) & (columns < start + _DAYS_PER_CHUNK)
        indices = rows[in_chunk], columns[in_chunk] - start
        values, present = np.zeros((2, len(tile), _DAYS_PER_CHUNK))
        values[indices], present[indices] = anomalies[in_chunk], 1
        yield values, present


def _two_pass_correlation(left: pd.Series, right: pd.Series) -> float:
    _, left_indices, right_indices = np.intersect1d(
        left["days"], right["days"], return_indices=True
    )
    x = left["anomalies"][left_indices]
    y = right["anomalies"][right_indices]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan
