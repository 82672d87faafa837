"""Randomized bars against a plain-Python reading of the report rules."""

import csv
import datetime as dt
import math
import random

import pytest
from pyspark.sql import types as T

from tickfold.functions.cleaning import MISSING_TOKENS
from tickfold.functions.timecols import minute_of_day, parse_date
from tickfold.operators.daily import daily_ohlcv
from tickfold.operators.quality import quarantine_outcomes

SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("ISIN", "Mnemonic", "Date", "Time")]
    + [T.StructField(c, T.DoubleType()) for c in ("StartPrice", "EndPrice", "MinPrice", "MaxPrice")]
    + [T.StructField("TradedVolume", T.LongType())]
)


def _random_bars(rng: random.Random, n: int):
    rows = []
    for _ in range(n):
        isin = rng.choice(["A", "B", "C"])
        mnemonic = rng.choice(["M", "M", "M", "NA", "", None, "N/A"])
        date = rng.choice(["2024-01-02", "2024-01-03", "2024-01-06"])
        hour, minute = rng.choice([8, 9, 10, 16]), rng.choice([0, 5, 59])
        time = rng.choice([f"{hour:02d}:{minute:02d}", f"{hour}:{minute:02d}"])
        prices = [rng.choice([1.0, 1.5, 2.25, 3.0, float("nan")]) if rng.random() < 0.05 else rng.choice([1.0, 1.5, 2.25, 3.0]) for _ in range(4)]
        volume = rng.choice([0, 1, 7, None]) if rng.random() < 0.05 else rng.choice([1, 7, 100])
        rows.append((isin, mnemonic, date, time, *prices, volume))
    return rows


def _minute(t: str) -> int:
    h, m = t.split(":")
    return int(h) * 60 + int(m)


def _brute_force(rows):
    groups = {}
    for r in rows:
        isin, mnemonic, date, time, start, end, low, high, volume = r
        if mnemonic is None or mnemonic in MISSING_TOKENS:
            continue
        if any(math.isnan(x) for x in (start, end, low, high)) or volume is None:
            continue
        groups.setdefault((isin, dt.date.fromisoformat(date)), []).append((_minute(time), start, end, low, high, volume))
    out = {}
    for key, bars in groups.items():
        first = min(bars, key=lambda b: (b[0], b[1]))
        last = max(bars, key=lambda b: (b[0], b[2]))
        out[key] = (first[1], last[2], min(b[3] for b in bars), max(b[4] for b in bars), sum(b[5] for b in bars), len(bars))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_daily_ohlcv_matches_brute_force(spark, seed):
    rows = _random_bars(random.Random(seed), 400)
    got = {
        (r["ISIN"], r["Date"]): (r["open"], r["close"], r["low"], r["high"], r["volume"], r["bars"])
        for r in daily_ohlcv(spark.createDataFrame(rows, SCHEMA)).collect()
    }
    assert got == _brute_force(rows)


def test_parsers_match_python(spark):
    times = ["09:05", "9:05", "23:59", "0:00", "24:00", "9:75", "9:5", "09-05", "", "12:3a", "123:45"]
    dates = ["2024-01-02", "2024-02-30", "2024-1-02", "24-01-02", "2024/01/02", "", "2024-13-01"]
    df = spark.createDataFrame([(t, d) for t in times for d in dates], "t string, d string")
    got = {(r["t"], r["d"]): (r["m"], r["day"]) for r in df.select("t", "d", minute_of_day("t").alias("m"), parse_date("d").alias("day")).collect()}

    def minute(t):
        parts = t.split(":")
        if len(parts) != 2 or not (1 <= len(parts[0]) <= 2) or len(parts[1]) != 2:
            return None
        if not (parts[0].isdigit() and parts[1].isdigit()):
            return None
        hour, minute = int(parts[0]), int(parts[1])
        return hour * 60 + minute if hour < 24 and minute < 60 else None

    def day(d):
        if len(d) != 10 or d[4] != "-" or d[7] != "-":
            return None
        try:
            return dt.date.fromisoformat(d)
        except ValueError:
            return None

    assert got == {(t, d): (minute(t), day(d)) for t in times for d in dates}


def _plan_rules(recorded: set, first: dt.date, as_of: dt.date):
    days = [first + dt.timedelta(days=i) for i in range((as_of - first).days + 1)]
    missing = [d for d in days if d not in recorded]
    if not missing:
        return []
    resume = missing[0]
    scan_from = resume - dt.timedelta(days=1)
    return [
        (scan_from + dt.timedelta(days=i), i == 0, i != 0, resume)
        for i in range((as_of - scan_from).days + 1)
    ]


FULL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("source_key", "ISIN", "Mnemonic", "SecurityDesc", "SecurityType", "Currency")]
    + [T.StructField("SecurityID", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("Date", "Time")]
    + [T.StructField(c, T.DoubleType()) for c in ("StartPrice", "MaxPrice", "MinPrice", "EndPrice")]
    + [T.StructField(c, T.LongType()) for c in ("TradedVolume", "NumberOfTrades")]
)


def _random_lines(rng: random.Random, n: int):
    rows = []
    for _ in range(n):
        date = rng.choice(["2024-01-05", "2024-01-06", "2024-01-08"])
        prefix = rng.choice([date, date, "2024-01-09"])
        lo, hi = sorted(rng.sample([1.0, 2.0, 3.0, 4.0], 2))
        start, end = rng.choice([lo, hi, 0.0, 5.0]), rng.choice([lo, hi])
        if rng.random() < 0.1:
            lo, hi = hi, lo
        row = (
            f"{prefix}/{prefix}_BINS_XMKT09_000.csv", rng.choice(["A", "B"]), rng.choice(["M", "NA", None]),
            "X", "ETF", "EUR", 1, date, rng.choice(["09:00", "9:30"]), start, hi, lo,
            rng.choice([end, float("nan")]), rng.choice([5, None]), 1,
        )
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)
    return rows


def _reason(row) -> str | None:
    key, isin, mnem, _, _, _, _, date, time, start, hi, lo, end, vol, _ = row
    if mnem is None or mnem in MISSING_TOKENS or math.isnan(end) or vol is None:
        return "incomplete"
    if min(start, end, lo, hi) <= 0 or lo > hi or not (lo <= start <= hi) or not (lo <= end <= hi):
        return "bad_price"
    if dt.date.fromisoformat(date).weekday() >= 5:
        return "weekend"
    if key[:10] != date:
        return "late_file"
    return None


@pytest.mark.parametrize("seed", [21, 22])
def test_quarantine_reasons_match_rules(spark, seed):
    rows = _random_lines(random.Random(seed), 300)
    expected = {}
    seen = set()
    for r in rows:
        k = repr(r)
        reason = _reason(r)
        if reason != "incomplete" and k in seen:
            reason = "repeat"
        seen.add(k)
        expected[reason] = expected.get(reason, 0) + 1
    got = {}
    for r in quarantine_outcomes(spark.createDataFrame(rows, FULL_SCHEMA)).collect():
        got[r["reason"]] = got.get(r["reason"], 0) + 1
    assert got == expected
