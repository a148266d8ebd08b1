"""Next-day forecasting of each city's peak temperature."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.broadcasts import never_broadcast
from tallyloom.weather.seasons import expected_peak, fit_seasonal_curves
from tallyloom.weather.series import calendar_day_window
from tallyloom.workspace import checkpoint

# Each feature is the mean residual from the seasonal curve over this many preceding days.
_LOOKBACKS = {"last_day": 1, "last_week": 7, "last_month": 30}
# Shrink towards these weights. The prior acts as pseudo-observations, so the fit works for any history length.
_PRIOR_WEIGHTS = (0.5, 0.3, 0.2)
_PRIOR_STRENGTH = 50.0
# Peaks are clipped to within this many typical day-to-day changes of the rolling median.
_SPIKE_CHANGES = 5
_SPIKE_DAYS = 5


def next_day_peak_forecast(peaks: DataFrame, test_from: str) -> DataFrame:
    """Train on the days before ``test_from`` and forecast each remaining day that follows an observed day.

    A forecast is the city's seasonal curve plus a fitted linear combination of its recent residuals.
    Cities with too little history for a curve fall back to the mean of the last 30 days. Spikes are
    clipped to city-specific bounds rather than dropped from training. Each forecast uses only data
    from earlier days.
    """
    is_train = F.col("observed_on") < F.lit(test_from).cast("date")
    clipped = checkpoint(_with_damped_peak(peaks))
    curves = fit_seasonal_curves(
        clipped.filter(is_train).withColumn("peak", F.col("damped"))
    )
    features = checkpoint(
        _with_features(clipped.join(never_broadcast(curves), "city_code", "left"))
    )
    forecast = (F.col("level") + _fit_correction(features.filter(is_train))).alias(
        "forecast"
    )
    return features.filter(~is_train).select(
        "city_code", "observed_on", "peak", "previous_peak", forecast
    )


def _with_damped_peak(peaks: DataFrame) -> DataFrame:
    """Add ``damped``, the peak clipped around its rolling median. Level shifts move the median and are preserved."""
    city_window = Window.partitionBy("city_code").orderBy("observed_on")
    peak = F.col("peak").cast("double")
    changes = peaks.withColumn("change", F.abs(peak - F.lag(peak).over(city_window)))
    # Use a geometric mean because it is robust to the spikes themselves.
    typical_change = F.exp(
        F.avg(F.log1p("change")).over(
            city_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    recent_peaks = F.sort_array(
        F.collect_list(peak).over(city_window.rowsBetween(1 - _SPIKE_DAYS, 0))
    )
    with_margin = changes.withColumns(
        {"margin": _SPIKE_CHANGES * typical_change, "recent": recent_peaks}
    )
    median = F.expr("recent[size(recent) DIV 2]")
    clipped = F.least(
        F.greatest(peak, median - F.col("margin")), median + F.col("margin")
    )
    return with_margin.select(*peaks.columns, clipped.alias("damped"))


def _with_features(peaks: DataFrame) -> DataFrame:
    with_curve = peaks.withColumn("curve", expected_peak())
    with_lags = with_curve.withColumn(
        "departure", F.col("damped") - F.coalesce("curve", F.lit(0))
    ).withColumns(
        {"previous_peak": F.max("peak").over(calendar_day_window(-1, -1))}
        | {
            name: F.avg("departure").over(calendar_day_window(-n_days, -1))
            for name, n_days in _LOOKBACKS.items()
        }
    )
    fallback_level = F.when(F.col("curve").isNull(), F.col("last_month")).otherwise(0)
    return with_lags.filter(F.col("previous_peak").isNotNull()).select(
        "city_code",
        "observed_on",
        "peak",
        "damped",
        "previous_peak",
        F.coalesce("curve", "last_month").alias("level"),
        *((F.col(name) - fallback_level).alias(name) for name in _LOOKBACKS),
    )


def _fit_correction(history: DataFrame) -> Column:
    """Fit a ridge regression and return its prediction column. One aggregation builds the normal equations."""
    terms = [*_LOOKBACKS, "(damped - level)"]
    sums = history.selectExpr(
        *(f"coalesce(sum({x} * {y}), 0)" for x in _LOOKBACKS for y in terms)
    ).first()
    moments = np.reshape(sums, (len(_LOOKBACKS), -1))
    penalty = _PRIOR_STRENGTH * np.eye(len(_LOOKBACKS))
    weights = np.linalg.lstsq(
        moments[:, :-1] + penalty, moments[:, -1] + penalty @ _PRIOR_WEIGHTS, rcond=None
    )[0]
    return sum(
        F.col(name) * weight
        for name, weight in zip(_LOOKBACKS, weights.tolist(), strict=True)
    )
