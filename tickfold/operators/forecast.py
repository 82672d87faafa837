"""Forecasts of each security's traded volume for its next trading day.

Volumes are forecast on a logarithmic scale, where they differ by factors.
The features of a day are taken from the security's earlier trading days
alone: its last volume, means over shorter and longer stretches, and the day
of the week.  A linear model weighs them; it is fitted by least squares on
the days before a given date, so later volumes change no forecast but those
of the days after them.

The fit needs one sum for each pair of features.  Spark adds them up as
decimal numbers, whose sums don't depend on the order of rows, and the
driver solves a system of a few equations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.operators.daily import daily_ohlcv
from tickfold.sources.tables import read_bars

STRETCHES = (1, 3, 10, 40, 250)  # trading days of the means
HELD_OUT_FROM = "2025-07-01"
RIDGE = 1.0  # keeps features that say the same from taking huge opposite weights


def volume_features(daily: DataFrame) -> DataFrame:
    """Each daily row that has an earlier one, with features from earlier days.

    Adds ``target``, ln(1 + volume), and ``features``, an array of numbers.
    """
    by_security = Window.partitionBy("ISIN").orderBy("Date")
    size = F.log1p(F.greatest(F.col("volume"), F.lit(0)).cast("double"))
    logs = daily.select("ISIN", "Date", "volume", size.alias("target"))
    means = [F.avg("target").over(by_security.rowsBetween(-days, -1)) for days in STRETCHES]
    weekdays = [(F.dayofweek("Date") == day).cast("double") for day in range(3, 7)]
    features = F.array(F.lit(1.0), *means, *weekdays)
    return logs.select("*", F.lag("target").over(by_security).alias("_last"), features.alias("features")).where("_last is not null").drop("_last")


def fit_weights(rows: DataFrame, ridge: float = RIDGE) -> list[float]:
    """Least-squares weights of ``features`` for ``target``; the last volume alone if there are no rows."""
    n = 1 + len(STRETCHES) + 4
    part: list[Column] = [F.get("features", F.lit(i)) for i in range(n)] + [F.col("target")]
    pairs = [(i, j) for i in range(n) for j in range(i, n + 1)]
    found = rows.agg(*[F.sum((part[i] * part[j]).cast("decimal(28,10)")) for i, j in pairs]).first()
    if found[0] is None:
        return [float(i == 1) for i in range(n)]
    products = np.zeros((n, n + 1))
    for (i, j), value in zip(pairs, found):
        products[i, j] = float(value)
        if j < n:
            products[j, i] = float(value)
    return np.linalg.solve(products[:, :n] + ridge * np.eye(n), products[:, n]).tolist()


def volume_forecasts(daily: DataFrame, held_out_from: str = HELD_OUT_FROM) -> DataFrame:
    """Forecasts for all daily rows from a date on, by a model of the days before it.

    A security's first trading day has no forecast.  ``predicted_volume`` is
    never null or negative.
    """
    rows = volume_features(daily)
    day = F.lit(held_out_from).cast("date")
    weights = fit_weights(rows.where(F.col("Date") < day))
    forecast = sum((F.get("features", F.lit(i)) * weight for i, weight in enumerate(weights)), F.lit(0.0))
    return rows.where(F.col("Date") >= day).select(
        "ISIN",
        "Date",
        F.col("volume").alias("daily_traded_volume"),
        F.expm1(F.greatest(forecast, F.lit(0.0))).alias("predicted_volume"),
    )


def volume_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Volume forecasts for every security's trading days from July 2025 on."""
    return volume_forecasts(daily_ohlcv(read_bars(spark, root)))
