import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from tickfold.operators.quality import write_quarantine
from tickfold.sinks.writers import UnsupportedFormatError, publish_snapshot, write_table
from tickfold.sources.landing import extract_dates, list_files


def _write(root, key, text):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


STD = "ISIN,Mnemonic,SecurityDesc,SecurityType,Currency,SecurityID,Date,Time,StartPrice,MaxPrice,MinPrice,EndPrice,TradedVolume,NumberOfTrades"
SWAPPED = "ISIN,Mnemonic,SecurityDesc,SecurityType,Currency,SecurityID,Date,Time,EndPrice,MaxPrice,MinPrice,StartPrice,TradedVolume,NumberOfTrades"
NO_TRADES = "ISIN,Mnemonic,SecurityDesc,SecurityType,Currency,SecurityID,Date,Time,StartPrice,MaxPrice,MinPrice,EndPrice,TradedVolume"


# Bar files with made-up securities and prices; headers reordered and cut on purpose.
@pytest.fixture()
def landing(tmp_path):
    root = str(tmp_path / "landing")
    _write(root, "2024-01-02/2024-01-02_BINS_XMKT09_000.csv",
           STD + "\nDE0001,ABC,\"ACME, INC\",Common stock,EUR,1,2024-01-02,09:00,10.0,11.0,9.5,10.5,100,3\n")
    _write(root, "2024-01-02/2024-01-02_BINS_XMKT10_000.csv",
           SWAPPED + "\nDE0001,\"\",X,Common stock,EUR,1,2024-01-02,10:00,20.5,21.0,19.0,20.0,50,\n")
    _write(root, "2024-01-03/2024-01-03_BINS_XMKT09_000.csv",
           NO_TRADES + "\nDE0001,NA,X,ETF,,1,2024-01-03,9:05,30.0,31.0,29.0,30.5,7\n")
    _write(root, "2024-01-04/2024-01-04_BINS_XMKT09_000.csv", STD + "\n")
    return root


def test_listing_by_plain_prefix(spark, landing):
    keys = sorted(r["file_key"] for r in list_files(spark, landing, "2024-01-02").collect())
    assert keys == ["2024-01-02/2024-01-02_BINS_XMKT09_000.csv", "2024-01-02/2024-01-02_BINS_XMKT10_000.csv"]
    assert list_files(spark, landing, "1999").count() == 0
    assert list_files(spark, landing, "2024-01-0[2]").count() == 0
    assert list_files(spark, landing, "2024-01-0*").count() == 0
    assert list_files(spark, landing + "/nowhere", "").count() == 0


def test_extract_reads_only_planned_dates(spark, landing):
    got = extract_dates(spark, landing, ["2024-01-03", "2024-01-05"])
    assert [r["Date"] for r in got.collect()] == ["2024-01-03"]
    assert extract_dates(spark, landing, ["2030-01-01"]).count() == 0
    empty = extract_dates(spark, landing, [])
    assert empty.count() == 0 and "NumberOfTrades" in empty.columns
    assert extract_dates(spark, landing, ["2024-01-04"]).count() == 0


def test_write_table_guards(spark, tmp_path):
    df = spark.createDataFrame([("A", "B"), ("C", "D")], "col1 string, col2 string")
    for fmt in ("csv", "parquet"):
        path = str(tmp_path / f"out_{fmt}")
        assert write_table(df, path, fmt)
        reader = spark.read.option("header", "true").csv if fmt == "csv" else spark.read.parquet
        assert sorted(tuple(r) for r in reader(path).collect()) == [("A", "B"), ("C", "D")]
    empty_path = str(tmp_path / "empty")
    assert write_table(df.where(F.lit(False)), empty_path, "parquet") is False
    assert not os.path.exists(empty_path)
    kept = str(tmp_path / "out_parquet")
    assert write_table(df.where(F.lit(False)), kept, "parquet", mode="overwrite") is False
    assert spark.read.parquet(kept).count() == 2
    assert write_table(df.limit(1), kept, "parquet", mode="overwrite")
    assert spark.read.parquet(kept).count() == 1
    nulls = spark.createDataFrame([(None,), (None,)], "only string")
    assert write_table(nulls, str(tmp_path / "nulls"), "csv") and os.path.exists(tmp_path / "nulls")
    with pytest.raises(UnsupportedFormatError):
        write_table(df, str(tmp_path / "bad"), "wrong_format")


def test_snapshots_keep_earlier_runs(spark, tmp_path):
    df = spark.createDataFrame([("A", 1)], "ISIN string, v int")
    root = str(tmp_path / "reports")
    a = publish_snapshot(df, root, dt.datetime(2024, 1, 2, 6, 0, 0))
    b = publish_snapshot(df, root, dt.datetime(2024, 1, 3, 6, 0, 0))
    assert a.endswith("run=20240102_060000") and b.endswith("run=20240103_060000")
    assert os.path.exists(os.path.join(a, "_SUCCESS")) and os.path.exists(os.path.join(b, "_SUCCESS"))




def test_clean_lines_give_an_empty_quarantine(spark, landing, tmp_path):
    bars = extract_dates(spark, landing, ["2024-01-02"]).where("Time = '09:00'")
    clean, quarantined = write_quarantine(bars, str(tmp_path / "tables"))
    assert clean.count() == 1 and quarantined.count() == 0 and quarantined.columns[-1] == "reason"
