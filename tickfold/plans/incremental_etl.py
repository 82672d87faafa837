"""The incremental daily report job: plan, extract, report, publish, record.

1. Plan: read and validate the ledger, find the earliest date from the
   first report date to ``as_of`` it lacks, and fix the scan dates (from the
   day before that date to ``as_of``).  The bounds are collected to the
   driver before anything is written, so the later ledger append cannot
   change them.
2. Extract: read only the delivered files under the scan dates.
3. Report: the daily report, keeping rows from the resume date on.
4. Publish: write the report as a new time-stamped snapshot.
5. Record: append the scanned dates (without the look-back day) to the
   ledger, also when the report was empty; and the files read, if a ledger
   of files is kept.

The snapshot is written before the ledger, so a failure between the two
leaves a snapshot that the next run repeats (at-least-once), never a
recorded date without a report.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
from dataclasses import asdict, dataclass, fields

from pyspark.sql import SparkSession

from tickfold.operators.daily import daily_report
from tickfold.operators.file_ledger import (
    listed_versions,
    read_file_ledger,
    record_files,
    unprocessed_files,
    without_due_dates,
)
from tickfold.operators.ledger import (
    LEDGER_DATE,
    append_to_ledger,
    incremental_plan,
    plan_bounds,
    read_ledger,
)
from tickfold.schema import (
    DEFAULT_BARS,
    DEFAULT_REPORT,
    FIRST_REPORT_DATE,
    BarColumns,
    ReportNames,
    bar_file_schema,
)
from tickfold.session import build_session, checkpointed
from tickfold.sinks.writers import publish_snapshot
from tickfold.sources.csv_files import path_exists
from tickfold.sources.landing import extract_dates


@dataclass(frozen=True)
class RunSummary:
    resume_date: str | None
    scan_dates: list[str]
    recorded_dates: list[str]
    snapshot: str | None


@dataclass(frozen=True)
class ReportSettings:
    """Everything that distinguishes one venue's report job from another's.

    ``source``, ``target`` and ``ledger`` are folders: the landing area of
    the bar files, the snapshots and the processed dates.  ``columns`` gives
    each column role its name in the files; ``other_columns`` lists columns
    that files may have besides.  ``sep`` and ``encoding`` are those of the
    files, ``names`` the report's measures.  ``stamp_format`` (as in
    ``strftime``) names a run's snapshot by its time, ``format`` is csv or
    parquet.  ``as_of`` is the last date planned, today if not given.

    ``file_ledger`` is a further folder, for a row of each file processed.
    With it a run also resumes at dates whose files came or changed after
    they were recorded; without it such files are never read.
    """

    source: str
    target: str
    ledger: str
    first_date: str = FIRST_REPORT_DATE
    as_of: str | None = None
    columns: BarColumns = DEFAULT_BARS
    other_columns: tuple[str, ...] | None = None
    sep: str = ","
    encoding: str = "utf-8"
    names: ReportNames = DEFAULT_REPORT
    stamp_format: str = "%Y%m%d_%H%M%S"
    format: str = "parquet"
    file_ledger: str | None = None

    @classmethod
    def from_dict(cls, values: dict) -> ReportSettings:
        """Settings from plain values, as read from a file; unknown names are an error."""
        values = dict(values)
        for name, kind in (("columns", BarColumns), ("names", ReportNames)):
            if name in values:
                values[name] = _made(kind, values[name], f"{name}.")
        if values.get("other_columns") is not None:
            values["other_columns"] = tuple(values["other_columns"])
        return _made(cls, values)


def _made(kind: type, values: dict, prefix: str = ""):
    known = {field.name for field in fields(kind)}
    if unknown := sorted(set(values) - known):
        raise ValueError(f"unknown settings: {', '.join(prefix + name for name in unknown)}")
    return kind(**values)


def run_report(spark: SparkSession, settings: ReportSettings, run_time: dt.datetime | None = None) -> RunSummary:
    """Run the job once as its settings say; returns what was planned, published and recorded.

    ``run_time`` (default: now) stamps the snapshot and the ledger rows.
    With nothing left to do nothing is written.
    """
    as_of = str(settings.as_of or dt.date.today())
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    ledger = read_ledger(spark, settings.ledger) if path_exists(spark, settings.ledger) else None
    new_files = None
    if settings.file_ledger:
        # Listed before anything is read: a file that comes meanwhile is due next time.
        recorded = read_file_ledger(spark, settings.file_ledger)
        listing = listed_versions(spark, settings.source)
        new_files = checkpointed(unprocessed_files(listing, recorded, settings.first_date, as_of))
        if ledger is not None:
            ledger = without_due_dates(ledger, new_files)
    resume, scan, record = plan_bounds(incremental_plan(spark, ledger, settings.first_date, as_of))
    if not scan:
        return RunSummary(None, [], [], None)
    cols = settings.columns
    schema = bar_file_schema(cols, settings.other_columns)
    bars = extract_dates(spark, settings.source, scan, schema, settings.sep, settings.encoding)
    snapshot = publish_snapshot(
        daily_report(bars, resume, cols, settings.names),
        settings.target,
        run_time,
        settings.format,
        settings.stamp_format,
        sort_by=[cols.isin, cols.date],
    )
    dates = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in record], f"{LEDGER_DATE} date")
    append_to_ledger(spark, settings.ledger, dates, run_time)
    if new_files is not None:
        record_files(new_files, settings.file_ledger, run_time)
    return RunSummary(resume, scan, record, snapshot)


def run_incremental_report(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    ledger_path: str,
    first_date: str = FIRST_REPORT_DATE,
    as_of: dt.date | str | None = None,
    run_time: dt.datetime | None = None,
    fmt: str = "parquet",
    cols: BarColumns = DEFAULT_BARS,
    names: ReportNames = DEFAULT_REPORT,
) -> RunSummary:
    """Run the job once on standard bar files (``run_report`` takes all settings)."""
    settings = ReportSettings(
        source_root, target_root, ledger_path, first_date, as_of and str(as_of), cols, names=names, format=fmt
    )
    return run_report(spark, settings, run_time)


def main(argv: list[str] | None = None) -> RunSummary:
    """Command-line entry, e.g. ``spark-submit tickfold/plans/incremental_etl.py --settings venue.json``.

    The settings file is JSON with the fields of ``ReportSettings``.  Options
    given besides take the place of what it says.
    """
    parser = argparse.ArgumentParser(description="Run the incremental daily report once.")
    parser.add_argument("--settings", default=None, help="JSON file with the job's settings")
    parser.add_argument("--source", default=None, help="landing folder of the delivered bar files")
    parser.add_argument("--target", default=None, help="folder of the report snapshots")
    parser.add_argument("--ledger", default=None, help="folder of the ledger of processed dates")
    parser.add_argument("--first-date", default=None, help=f"first date ever reported (default: {FIRST_REPORT_DATE})")
    parser.add_argument("--as-of", default=None, help="last date to plan (default: today)")
    parser.add_argument("--format", default=None, choices=["parquet", "csv"], help="snapshot format (default: parquet)")
    args = vars(parser.parse_args(argv))
    values = {}
    if path := args.pop("settings"):
        with open(path, encoding="utf-8") as file:
            values = json.load(file)
    values |= {name: value for name, value in args.items() if value is not None}
    if missing := [name for name in ("source", "target", "ledger") if name not in values]:
        parser.error(f"missing settings: {', '.join(missing)}")
    settings = ReportSettings.from_dict(values)
    summary = run_report(build_session("tickfold-daily-report"), settings)
    print(json.dumps(asdict(summary)))
    return summary


if __name__ == "__main__":
    main()
