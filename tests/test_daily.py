import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import assert_same, duckdb_rows
from tickfold.operators import daily
from tickfold.schema import BarColumns


@pytest.mark.parametrize("root_name", ["mid_root", "odd_root"])
def test_daily_ohlcv_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(daily.daily_ohlcv_job(spark, root), duckdb_rows(daily.DAILY_OHLCV_SQL, root))


@pytest.mark.parametrize("root_name", ["mid_root", "odd_root"])
def test_daily_report_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same(daily.daily_report_job(spark, root), duckdb_rows(daily.DAILY_REPORT_SQL, root))


BAR_FIELDS = "ISIN Mnemonic Date Time StartPrice EndPrice MinPrice MaxPrice TradedVolume".split()
BAR_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BAR_FIELDS[:4]]
    + [T.StructField(c, T.DoubleType()) for c in BAR_FIELDS[4:8]]
    + [T.StructField("TradedVolume", T.LongType())]
)

# One security over four days; prices and volumes are made up for the test.
FIXTURE_BARS = [
    ("XS0000000017", "TICK", "2023-06-05", "09:00", 40.0, 41.0, 39.5, 41.2, 100),
    ("XS0000000017", "TICK", "2023-06-06", "10:30", 42.0, 40.0, 40.0, 42.5, 200),
    ("XS0000000017", "TICK", "2023-06-07", "09:15", 50.0, 51.5, 49.0, 52.0, 300),
    ("XS0000000017", "TICK", "2023-06-07", "16:45", 51.0, 48.0, 47.5, 51.25, 50),
    ("XS0000000017", "TICK", "2023-06-08", "08:00", 45.0, 46.0, 44.0, 46.5, 70),
    ("XS0000000017", "TICK", "2023-06-08", "12:00", 46.1, 47.3, 45.9, 47.3, 30),
    ("XS0000000017", "TICK", "2023-06-08", "15:59", 47.0, 44.4, 44.4, 47.2, 25),
]


def _report_rows(spark, bars, cutoff, cols=BarColumns()):
    out = daily.daily_report(spark.createDataFrame(bars, BAR_SCHEMA), cutoff, cols).orderBy("Date")
    return [
        (
            str(r["Date"]),
            r["opening_price_eur"],
            r["closing_price_eur"],
            r["minimum_price_eur"],
            r["maximum_price_eur"],
            r["daily_traded_volume"],
            r["change_prev_closing_pct"],
        )
        for r in out.collect()
    ]


def test_fixture_report_closes_on_last_end_price(spark):
    # Opens of 42, 50 and 45: up by 8 / 42, then down by 5 / 50.
    rows = _report_rows(spark, FIXTURE_BARS[1:], "2023-06-07")
    assert rows == [
        ("2023-06-07", 50.0, 48.0, 47.5, 52.0, 350, 19.05),
        ("2023-06-08", 45.0, 44.4, 44.0, 47.3, 125, -10.0),
    ]


def test_fixture_report_with_start_price_as_close_role(spark):
    cols = BarColumns(end="StartPrice")
    rows = _report_rows(spark, FIXTURE_BARS[1:], "2023-06-07", cols)
    assert [r[2] for r in rows] == [51.0, 47.0]


def test_rounding_is_half_even_on_binary_value(spark):
    bars = [
        ("X", "M", "2024-01-02", "09:00", 0.125, 1.015, 0.545, 2.0, 1),
    ]
    rows = _report_rows(spark, bars, None)
    assert rows[0][1:4] == (0.12, 1.01, 0.55)


def test_zero_previous_open_gives_null_change(spark):
    bars = [
        ("X", "M", "2024-01-02", "09:00", 0.0, 1.0, 0.0, 1.0, 1),
        ("X", "M", "2024-01-03", "09:00", 1.0, 1.0, 1.0, 1.0, 1),
    ]
    rows = _report_rows(spark, bars, None)
    assert rows[1][6] is None


def test_ties_on_time_and_unpadded_time(spark):
    bars = [
        ("X", "M", "2024-01-02", "9:05", 5.0, 6.0, 1.0, 9.0, 1),
        ("X", "M", "2024-01-02", "9:05", 4.0, 7.0, 1.0, 9.0, 1),
        ("X", "M", "2024-01-02", "10:00", 3.0, 8.0, 1.0, 9.0, 1),
        ("X", "M", "2024-01-02", "10:00", 3.5, 8.5, 1.0, 9.0, 1),
    ]
    rows = _report_rows(spark, bars, None)
    assert rows[0][1] == 4.0 and rows[0][2] == 8.5


def test_missing_tokens_drop_bars_and_unprojected_nulls_do_not(spark):
    bars = [
        ("X", "NA", "2024-01-02", "09:00", 100.0, 100.0, 100.0, 100.0, 1),
        ("X", "", "2024-01-02", "09:01", 100.0, 100.0, 100.0, 100.0, 1),
        ("X", None, "2024-01-02", "09:02", 100.0, 100.0, 100.0, 100.0, 1),
        ("X", "M", "2024-01-02", "09:03", float("nan"), 100.0, 100.0, 100.0, 1),
        ("X", "M", "2024-01-02", "09:04", 1.0, 2.0, 1.0, 2.0, 5),
    ]
    rows = _report_rows(spark, bars, None)
    assert rows == [("2024-01-02", 1.0, 2.0, 1.0, 2.0, 5, None)]


def test_input_order_and_partitioning_do_not_change_report(spark, small_root):
    bars = spark.read.parquet(f"{small_root}/bars.parquet")
    a = daily.daily_ohlcv(bars).collect()
    b = daily.daily_ohlcv(bars.repartition(7).sortWithinPartitions("Time", ascending=False)).collect()
    assert sorted(a) == sorted(b)


def test_empty_input_keeps_schema(spark):
    out = daily.daily_report(spark.createDataFrame([], BAR_SCHEMA))
    assert out.count() == 0
    assert out.columns[-1] == "change_prev_closing_pct"


def test_two_securities_do_not_mix(spark):
    bars = [
        ("A", "M", "2024-01-02", "09:00", 10.0, 10.0, 10.0, 10.0, 1),
        ("B", "M", "2024-01-03", "09:00", 20.0, 20.0, 20.0, 20.0, 1),
        ("A", "M", "2024-01-04", "09:00", 11.0, 11.0, 11.0, 11.0, 1),
    ]
    rows = daily.daily_report(spark.createDataFrame(bars, BAR_SCHEMA), None).collect()
    by = {(r["ISIN"], str(r["Date"])): r["change_prev_closing_pct"] for r in rows}
    assert by == {("A", "2024-01-02"): None, ("B", "2024-01-03"): None, ("A", "2024-01-04"): 10.0}



def test_volume_is_conserved(spark, mid_root):
    bars = spark.read.parquet(f"{mid_root}/bars.parquet")
    total = daily.complete_bars(bars).agg(F.sum("TradedVolume")).first()[0]
    assert daily.daily_ohlcv(bars).agg(F.sum("volume")).first()[0] == total


def test_renamed_date_column_gives_the_same_report(spark):
    bars = spark.createDataFrame(FIXTURE_BARS, BAR_SCHEMA)
    renamed = bars.withColumnRenamed("Date", "TradeDate")
    cols = BarColumns(date="TradeDate")
    a = sorted(tuple(r) for r in daily.daily_report(bars, "2023-06-07").collect())
    b = sorted(tuple(r) for r in daily.daily_report(renamed, "2023-06-07", cols).collect())
    assert a == b and len(a) == 2
    assert daily.daily_report(renamed, "2023-06-07", cols).columns[1] == "TradeDate"
