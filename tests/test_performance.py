"""Drawdowns, the market index and volume forecasts against plain loops over made-up days."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tickfold.operators.daily import daily_ohlcv
from tickfold.operators.forecast import volume_forecasts
from tickfold.operators.performance import drawdowns, market_index
from tickfold.sources.tables import read_bars

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=3 * i) for i in range(40)]
DAILY = "ISIN string, Date date, close double, volume long"


def made_up_series(seed):
    """Securities with gaps, ties and closes of 0 or less."""
    rng = random.Random(seed)
    out = {}
    for i in range(12):
        days = sorted(rng.sample(range(len(DAYS)), rng.randint(1, len(DAYS))))
        out[f"S{i}"] = {d: rng.choice([5.0, 6.0, 7.5, 10.0, 11.0, 0.0, -1.0] if i % 3 else [4.0, 4.0, 5.0]) for d in days}
    return out


def table(spark, series):
    return spark.createDataFrame([(s, DAYS[d], c, 10) for s, days in series.items() for d, c in days.items()], DAILY).repartition(4)


@pytest.mark.parametrize("seed", range(4))
def test_drawdowns_match_a_plain_loop(spark, seed):
    series = made_up_series(seed)
    expected = {}
    for name, days in series.items():
        closes = [(d, c) for d, c in sorted(days.items()) if c > 0]
        peak = peak_day = worst = None
        for d, c in closes:
            if peak is None or c >= peak:
                peak, peak_day = c, d
            if worst is None or c / peak - 1 < worst[0]:
                worst = (c / peak - 1, peak_day, peak, d, c)
        if worst:
            later = [d for d, c in closes if d > worst[3] and c >= worst[2] and worst[0] < 0]
            expected[name] = (worst[0] * 100, DAYS[worst[1]], worst[2], DAYS[worst[3]], worst[4], DAYS[later[0]] if later else None)
    got = {r[0]: tuple(r)[1:] for r in drawdowns(table(spark, series)).collect()}
    assert got == expected


@pytest.mark.parametrize("seed", range(4))
def test_market_index_matches_a_plain_loop(spark, seed):
    series = made_up_series(seed)
    market = sorted({d for days in series.values() for d in days})
    level, expected, before = 100.0, [], None
    for day in market:
        moves = []
        for days in series.values():
            if before is not None and min(days) <= before and day <= max(days):
                old = days[max(d for d in days if d <= before)]
                new = days[max(d for d in days if d <= day)]
                if old > 0:
                    moves.append((new / old - 1, new > old, new < old))
        level *= 1 + sum(m[0] for m in moves) / len(moves) if moves else 1
        expected.append((DAYS[day], len(moves), sum(m[1] for m in moves), sum(m[2] for m in moves), level))
        before = day
    got = sorted(map(tuple, market_index(table(spark, series)).collect()))
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    assert all(math.isclose(a[4], b[4], rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(got, expected))


def test_index_ignores_the_scale_of_prices(spark):
    series = made_up_series(9)
    doubled = series | {"S1": {d: 2 * c for d, c in series["S1"].items()}}
    assert sorted(market_index(table(spark, series)).collect()) == sorted(market_index(table(spark, doubled)).collect())


def test_forecasts_beat_the_last_volume_and_ignore_what_comes_later(spark, mid_root):
    daily = daily_ohlcv(read_bars(spark, mid_root)).select("ISIN", "Date", "volume").toPandas().sort_values(["ISIN", "Date"])
    daily["last"] = daily.groupby("ISIN")["volume"].shift()
    frame = spark.createDataFrame(daily[["ISIN", "Date", "volume"]])
    got = volume_forecasts(frame).toPandas()
    assert got.predicted_volume.notna().all() and (got.predicted_volume >= 0).all()
    both = daily.merge(got, on=["ISIN", "Date"])
    held_out = daily[(daily.Date >= dt.date(2025, 7, 1)) & daily["last"].notna()]
    assert len(both) == len(got) == len(held_out) >= 500
    log = lambda values: values.astype(float).map(math.log1p)
    error, naive = (log(both.predicted_volume) - log(both.volume)).abs().mean(), (log(both["last"]) - log(both.volume)).abs().mean()
    assert error <= 0.8 * naive
    cut = dt.date(2025, 9, 15)
    changed = frame.withColumn("volume", F.when(F.col("Date") >= F.lit(cut), F.col("volume") * 7 + 1).otherwise(F.col("volume")))
    other = volume_forecasts(changed).toPandas().merge(got, on=["ISIN", "Date"])
    other = other[other.Date <= cut]
    assert len(other) and (other.predicted_volume_x == other.predicted_volume_y).all()


def test_empty_and_single_days(spark):
    none = table(spark, {"A": {1: 1.0}}).limit(0)
    assert [f(none).count() for f in (drawdowns, market_index, volume_forecasts)] == [0, 0, 0]
    late = spark.createDataFrame([("A", dt.date(2025, 8, d), 1.0, 10 * d) for d in (1, 2)], DAILY)
    assert [(r.Date.day, round(r.predicted_volume, 6)) for r in volume_forecasts(late).collect()] == [(2, 10.0)]
