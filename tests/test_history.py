"""Past states of the report and the momentum rule against plain loops over made-up rows."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tickfold.operators.daily import daily_ohlcv
from tickfold.operators.history import known_figures, momentum_returns
from tickfold.sources.tables import read_bar_files, read_bars


def test_past_states_match_the_report_of_that_moment(spark, small_root):
    bars, files = read_bars(spark, small_root), read_bar_files(spark, small_root)
    known = known_figures(bars, files).collect()
    moments = sorted(r.landed_at for r in files.select("landed_at").distinct().collect())
    for moment in [moments[len(moments) // 3], moments[-1]]:
        landed = files.where(F.col("landed_at") <= F.lit(moment)).select(F.col("file_key").alias("source_key"))
        then = daily_ohlcv(bars.join(landed, "source_key", "left_semi")).drop("bars")
        valid = [r for r in known if r.known_from <= moment and (r.known_to is None or moment < r.known_to)]
        got = {(r.ISIN, r.Date, r.open, r.close, r.low, r.high, r.volume) for r in valid}
        assert got == {tuple(r) for r in then.collect()} and len(got) == len(valid) > 0


def plain_backtest(closes):
    """``closes``: month number to close, for each security."""
    last = max(m for months in closes.values() for m, c in months.items() if c > 0)
    good = {s: {m: c for m, c in months.items() if c > 0} for s, months in closes.items()}
    rows, before, levels = {}, (None, set()), [100.0, 100.0]
    for m in range(last + 1):
        ranked = sorted((-c[m - 1] / c[m - 4], s) for s, c in good.items() if m - 1 in c and m - 4 in c)
        if not ranked:
            continue
        held = {s for _, s in ranked[: math.ceil(len(ranked) / 10)]}
        gains = {s: good[s][m] / good[s][m - 1] - 1 if m in good[s] else 0.0 for _, s in ranked}
        means = [sum(gains[s] for s in group) / len(group) for group in (held, gains)]
        levels = [level * (1 + mean) for level, mean in zip(levels, means)]
        bought = held - before[1] if before[0] == m - 1 else held
        rows[m] = (len(ranked), len(held), len(bought), *means, *levels)
        before = (m, held)
    return rows


def test_momentum_matches_a_plain_loop(spark):
    rng = random.Random(3)
    start = lambda m: dt.date(2022 + m // 12, m % 12 + 1, 1)
    closes = {f"S{i:02}": {m: rng.choice([0.0, 4.0, 5.0, 5.0, 8.0, 9.5]) for m in range(20) if m not in (9, 10) and rng.random() < 0.8} for i in range(35)}

    def run(until):
        rows = [(s, start(m), c) for s, months in closes.items() for m, c in months.items() if m < until]
        return {r[0]: tuple(r)[1:] for r in momentum_returns(spark.createDataFrame(rows, "ISIN string, month_start date, close double")).collect()}

    got, expected = run(20), {start(m): row for m, row in plain_backtest(closes).items()}
    assert got.keys() == expected.keys() and len(got) > 8
    for month, row in expected.items():
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[month], row, strict=True)), month
    # Later months change nothing before them.
    assert all(got[month] == row for month, row in run(15).items())
    assert run(0) == {}
