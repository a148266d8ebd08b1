"""Harmonic regression of each city's annual temperature cycle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.workspace import checkpoint

_DAYS_PER_YEAR = 365.25


def fit_seasonal_curves(peaks: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit ``base_level + cos_weight * cos(x) + sin_weight * sin(x)`` for each city by least squares.

    ``x`` is the day of year in radians. One aggregation computes the covariances for all cities' normal
    equations. Cities with data in fewer than ``min_months`` calendar months are excluded.
    """
    features = peaks.withColumns({"c": F.cos(_year_angle()), "s": F.sin(_year_angle())})
    covariance_pairs = [
        ("c", "c"),
        ("s", "s"),
        ("c", "s"),
        ("c", "peak"),
        ("s", "peak"),
    ]
    moments = features.groupBy("city_code").agg(
        F.count("*").alias("n_days"),
        F.expr("bit_count(bit_or(shiftleft(1, month(observed_on)))) AS n_months"),
        *(F.avg(name).alias(f"mean_{name}") for name in ("c", "s", "peak")),
        *(F.covar_pop(x, y).alias(f"{x}_{y}") for x, y in covariance_pairs),
    )
    coefficients = moments.filter(F.col("n_months") >= max(min_months, 3)).selectExpr(
        "*",
        "(c_peak * s_s - s_peak * c_s) / (c_c * s_s - c_s * c_s) AS cos_weight",
        "(s_peak * c_c - c_peak * c_s) / (c_c * s_s - c_s * c_s) AS sin_weight",
    )
    base_level = F.expr(
        "mean_peak - cos_weight * mean_c - sin_weight * mean_s AS base_level"
    )
    return coefficients.select(
        "city_code", "n_days", base_level, "cos_weight", "sin_weight"
    )


def expected_peak() -> Column:
    """Evaluate the seasonal curve at ``observed_on``. Rows must include their city's curve coefficients."""
    angle = _year_angle()
    return (
        F.col("base_level")
        + F.col("cos_weight") * F.cos(angle)
        + F.col("sin_weight") * F.sin(angle)
    )


def city_seasonal_model(peaks: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit each city's seasonal curve and compute its root mean squared error."""
    peaks = checkpoint(peaks)
    curves = fit_seasonal_curves(peaks, min_months)
    # Compute residuals directly, because subtracting moments loses precision when the fit is close.
    rmse = F.sqrt(F.avg(F.pow(F.col("peak") - expected_peak(), 2)))
    return (
        peaks.join(curves, "city_code").groupBy(*curves.columns).agg(rmse.alias("rmse"))
    )


def _year_angle() -> Column:
    return F.dayofyear("observed_on") * (2 * math.pi) / _DAYS_PER_YEAR
