import datetime as dt
import os

import pytest
from tickfold.plans.incremental_etl import main, run_incremental_report

D = dt.date(2024, 3, 20)


def _ledger(spark, dates, run_time="2024-03-01 06:00:00"):
    rows = [(str(d), run_time) for d in dates]
    return spark.createDataFrame(rows, "source_date string, datetime_of_processing string")


def _days(a, b):
    return [str(a + dt.timedelta(days=i)) for i in range((b - a).days + 1)]


HEADER = "ISIN,Mnemonic,SecurityDesc,SecurityType,Currency,SecurityID,Date,Time,StartPrice,MaxPrice,MinPrice,EndPrice,TradedVolume,NumberOfTrades"

# One security over four days, each bar in its own file; prices and volumes are made up for the test.
FIXTURE = [
    ("2023-06-05", "09:00", 40.0, 41.0, 39.5, 41.2, 100, "09"),
    ("2023-06-06", "10:30", 42.0, 40.0, 40.0, 42.5, 200, "10"),
    ("2023-06-07", "09:15", 50.0, 51.5, 49.0, 52.0, 300, "09"),
    ("2023-06-07", "16:45", 51.0, 48.0, 47.5, 51.25, 50, "16"),
    ("2023-06-08", "08:00", 45.0, 46.0, 44.0, 46.5, 70, "08"),
    ("2023-06-08", "15:59", 47.0, 44.4, 44.4, 47.2, 25, "15"),
]


@pytest.fixture()
def fixture_landing(tmp_path):
    root = tmp_path / "src"
    for date, time, start, end, low, high, vol, nn in FIXTURE:
        folder = root / date
        folder.mkdir(parents=True, exist_ok=True)
        line = f"XS0000000017,TICK,X,Common stock,EUR,1,{date},{time},{start},{high},{low},{end},{vol},1"
        (folder / f"{date}_BINS_XMKT{nn}.csv").write_text(HEADER + "\n" + line + "\n")
    return str(root)


def _bar_file(root, date, time, start):
    folder = root / date
    folder.mkdir(parents=True, exist_ok=True)
    line = f"DE0001,ABC,X,Common stock,EUR,1,{date},{time},{start},{start},{start},{start},10,1"
    (folder / f"{date}_BINS_XMKT09_000.csv").write_text(HEADER + "\n" + line + "\n")


def test_look_back_is_one_calendar_day(spark, tmp_path):
    src = tmp_path / "src"
    _bar_file(src, "2024-01-05", "09:00", 10.0)
    _bar_file(src, "2024-01-08", "09:00", 11.0)
    monday_run = tmp_path / "monday"
    _ledger(spark, [dt.date(2024, 1, d) for d in range(2, 8)]).coalesce(1).write.option("header", "true").csv(
        str(monday_run / "ledger")
    )
    resumed = run_incremental_report(
        spark, str(src), str(monday_run / "reports"), str(monday_run / "ledger"), "2024-01-02", "2024-01-08",
        dt.datetime(2024, 1, 9, 6, 0, 0),
    )
    rows = spark.read.parquet(resumed.snapshot).collect()
    assert resumed.scan_dates == ["2024-01-07", "2024-01-08"]
    assert [(str(r["Date"]), r["change_prev_closing_pct"]) for r in rows] == [("2024-01-08", None)]
    backfill = tmp_path / "backfill"
    backfilled = run_incremental_report(
        spark, str(src), str(backfill / "reports"), str(backfill / "ledger"), "2024-01-05", "2024-01-08",
        dt.datetime(2024, 1, 9, 6, 0, 0),
    )
    rows = {str(r["Date"]): r["change_prev_closing_pct"] for r in spark.read.parquet(backfilled.snapshot).collect()}
    assert rows == {"2024-01-05": None, "2024-01-08": 10.0}


def test_failure_between_writes_is_repeated_by_the_next_run(spark, tmp_path, fixture_landing, monkeypatch):
    from tickfold.plans import incremental_etl

    target, ledger_path = str(tmp_path / "reports"), str(tmp_path / "meta")

    def broken_append(*args, **kwargs):
        raise RuntimeError("store unavailable")

    monkeypatch.setattr(incremental_etl, "append_to_ledger", broken_append)
    with pytest.raises(RuntimeError):
        run_incremental_report(
            spark, fixture_landing, target, ledger_path, "2023-06-07", "2023-06-08", dt.datetime(2023, 6, 9, 6)
        )
    assert len(os.listdir(target)) == 1 and not os.path.exists(ledger_path)
    monkeypatch.undo()
    retry = run_incremental_report(
        spark, fixture_landing, target, ledger_path, "2023-06-07", "2023-06-08", dt.datetime(2023, 6, 9, 7)
    )
    assert retry.resume_date == "2023-06-07" and retry.snapshot is not None
    assert len(os.listdir(target)) == 2


def test_command_line_entry(spark, tmp_path, fixture_landing, capsys):
    args = ["--source", fixture_landing, "--target", str(tmp_path / "r"), "--ledger", str(tmp_path / "l"),
            "--first-date", "2023-06-07", "--as-of", "2023-06-08", "--format", "csv"]
    summary = main(args)
    assert summary.recorded_dates == ["2023-06-07", "2023-06-08"]
    assert '"resume_date": "2023-06-07"' in capsys.readouterr().out
    assert any(name.endswith(".csv") for name in os.listdir(summary.snapshot))
