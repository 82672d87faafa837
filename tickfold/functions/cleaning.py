"""Missing-value handling of delivered bar text.

Bar files are CSV text, and the spreadsheet tools that feed the report read
a set of tokens as "no value".  A bar carrying one of them in a projected
column is incomplete, exactly like a bar with an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickfold.functions.timecols import DATE_SQL, MINUTE_SQL, minute_of_day, parse_date
from tickfold.schema import DEFAULT_BARS, BarColumns

# Text read as a missing value: the empty string and the usual spreadsheet
# and dataframe spellings of "not available".  Matched exactly, untrimmed.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
)

MISSING_TOKENS_SQL = "(" + ", ".join("'" + t + "'" for t in MISSING_TOKENS) + ")"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_present(c: str | Column) -> Column:
    """True when a text value is neither null nor a missing-value token."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*MISSING_TOKENS)


def null_if_missing(c: str | Column) -> Column:
    """The text value, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(text_present(c), c)


def number_present(c: str | Column) -> Column:
    """True when a number is neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    """The number, or null when it is NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def values_present(cols: BarColumns = DEFAULT_BARS) -> Column:
    """True when every projected column holds a value (no null, NaN or missing-value token)."""
    cond = F.lit(True)
    for c in cols.text:
        cond = cond & text_present(c)
    for c in cols.numeric:
        cond = cond & F.col(c).isNotNull()
        if c != cols.volume:
            cond = cond & ~F.isnan(F.col(c))
    return cond


def is_complete(cols: BarColumns = DEFAULT_BARS) -> Column:
    """True for a bar that can enter a report.

    Every projected column must hold a value (no null, NaN or missing-value
    token) and the date and time must be readable.
    """
    return values_present(cols) & parse_date(cols.date).isNotNull() & minute_of_day(cols.time).isNotNull()


def _sql_text_present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN {MISSING_TOKENS_SQL})"


# The same completeness rule for DuckDB, over the standard column names.
COMPLETE_BAR_SQL = " AND ".join(
    [_sql_text_present(c) for c in DEFAULT_BARS.text]
    + [f"({c} IS NOT NULL AND NOT isnan({c}))" for c in DEFAULT_BARS.numeric if c != DEFAULT_BARS.volume]
    + [
        f"{DEFAULT_BARS.volume} IS NOT NULL",
        DATE_SQL.format(d=DEFAULT_BARS.date) + " IS NOT NULL",
        MINUTE_SQL.format(t=DEFAULT_BARS.time) + " IS NOT NULL",
    ]
)

TEXT_PRESENT_SQL = _sql_text_present
