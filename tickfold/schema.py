"""Column names, roles and schemas of the bar, ledger and report tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Columns of a delivered bar file, in the order of the standard CSV header.
STANDARD_BAR_COLUMNS = (
    "ISIN",
    "Mnemonic",
    "SecurityDesc",
    "SecurityType",
    "Currency",
    "SecurityID",
    "Date",
    "Time",
    "StartPrice",
    "MaxPrice",
    "MinPrice",
    "EndPrice",
    "TradedVolume",
    "NumberOfTrades",
)

STANDARD_HEADER = ",".join(STANDARD_BAR_COLUMNS)

_BAR_TYPES = {
    "SecurityID": T.LongType(),
    "StartPrice": T.DoubleType(),
    "MaxPrice": T.DoubleType(),
    "MinPrice": T.DoubleType(),
    "EndPrice": T.DoubleType(),
    "TradedVolume": T.LongType(),
    "NumberOfTrades": T.LongType(),
}

# A bar file's columns as declared for reading: text is kept as delivered.
BAR_FILE_SCHEMA = T.StructType(
    [T.StructField(c, _BAR_TYPES.get(c, T.StringType()), True) for c in STANDARD_BAR_COLUMNS]
)

# The bars table: every line of every delivered file plus the key of its file.
BARS_SCHEMA = T.StructType([T.StructField("source_key", T.StringType(), True)] + BAR_FILE_SCHEMA.fields)

BARS_COLUMNS = tuple(f.name for f in BARS_SCHEMA.fields)

LEDGER_DATE = "source_date"
LEDGER_RUN_TIME = "datetime_of_processing"
LEDGER_COLUMNS = (LEDGER_DATE, LEDGER_RUN_TIME)
LEDGER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LEDGER_COLUMNS])

# The date the first report covered and the date returned when nothing is left to do.
FIRST_REPORT_DATE = "2024-01-02"
NOTHING_TO_DO_DATE = "2200-01-01"


@dataclass(frozen=True)
class BarColumns:
    """Roles of the bar columns the daily report reads.

    All nine are the projected columns: a bar missing any of them is not
    complete and takes no part in a report.
    """

    isin: str = "ISIN"
    mnemonic: str = "Mnemonic"
    date: str = "Date"
    time: str = "Time"
    start: str = "StartPrice"
    end: str = "EndPrice"
    low: str = "MinPrice"
    high: str = "MaxPrice"
    volume: str = "TradedVolume"

    @property
    def projected(self) -> tuple[str, ...]:
        return (
            self.isin,
            self.mnemonic,
            self.date,
            self.time,
            self.start,
            self.end,
            self.low,
            self.high,
            self.volume,
        )

    @property
    def text(self) -> tuple[str, ...]:
        return (self.isin, self.mnemonic, self.date, self.time)

    @property
    def numeric(self) -> tuple[str, ...]:
        return (self.start, self.end, self.low, self.high, self.volume)


@dataclass(frozen=True)
class ReportNames:
    """Output names of the daily report's measures."""

    open: str = "opening_price_eur"
    close: str = "closing_price_eur"
    low: str = "minimum_price_eur"
    high: str = "maximum_price_eur"
    volume: str = "daily_traded_volume"
    change: str = "change_prev_closing_pct"


DEFAULT_BARS = BarColumns()
DEFAULT_REPORT = ReportNames()


def bar_file_schema(cols: BarColumns = DEFAULT_BARS, other_columns: tuple[str, ...] | None = None) -> T.StructType:
    """The columns that bar files may have: those with a role and others, read as text.

    Without ``other_columns`` files with the standard names have the
    standard columns, and files with names of their own only those with a role.
    """
    if other_columns is None and cols == DEFAULT_BARS:
        return BAR_FILE_SCHEMA
    types = {c: T.StringType() for c in cols.text} | {c: T.DoubleType() for c in cols.numeric} | {cols.volume: T.LongType()}
    others = {c: T.StringType() for c in other_columns or () if c not in types}
    return T.StructType([T.StructField(name, kind) for name, kind in (types | others).items()])
