"""Dates and minutes of bar text.

``Date`` arrives as ``YYYY-MM-DD`` text and ``Time`` as ``HH:MM`` text, a few
without the leading zero (``9:05``).  Ordering bars by the text would put
``9:05`` after ``16:59``, so every time comparison goes through the minute
of the day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text as a date; null when it is not a valid date.

    A shape check on length and separators plus a cast: several times
    cheaper per row than a regular expression and a pattern parser.
    """
    c = _col(c)
    shaped = (F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    return F.when(shaped, c.try_cast("date"))


def minute_of_day(c: str | Column) -> Column:
    """Minute of the day (0 to 1439) of ``H:MM`` or ``HH:MM`` text; null otherwise."""
    c = _col(c)
    n = F.length(c)
    shaped = n.isin(4, 5) & (F.substring(c, -3, 1) == ":")
    hours = F.when(n == 5, F.substring(c, 1, 2)).otherwise(F.substring(c, 1, 1)).try_cast("int")
    minutes = F.substring(c, -2, 2).try_cast("int")
    return F.when(shaped & hours.between(0, 23) & minutes.between(0, 59), hours * 60 + minutes)


def hour_of_day(c: str | Column) -> Column:
    """Hour of ``H:MM`` or ``HH:MM`` text (``9:05`` is hour 9)."""
    return F.floor(minute_of_day(c) / 60).cast("int")


def event_time(date_col: str | Column, minute_col: str | Column) -> Column:
    """Date plus minute of day as a timestamp without time zone."""
    d = _col(date_col)
    m = _col(minute_col)
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), F.floor(m / 60).cast("int"), (m % 60).cast("int"), F.lit(0)
    )


def event_instant(date_col: str | Column, minute_col: str | Column) -> Column:
    """Date plus minute of day read as a UTC wall clock, as a time-zone-aware timestamp.

    Structured Streaming watermarks need this type; ``utc_wall_clock`` turns
    such instants back into timestamps without time zone.
    """
    d = _col(date_col)
    m = _col(minute_col)
    return F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.floor(m / 60).cast("int"), (m % 60).cast("int"), F.lit(0),
        F.lit("UTC"),
    )


def utc_wall_clock(instant: str | Column) -> Column:
    """The UTC wall clock of a time-zone-aware timestamp, whatever the session time zone."""
    seconds = (F.unix_micros(_col(instant)) / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def key_date(c: str | Column) -> Column:
    """The date prefix of an object key (its first ten characters) as a date."""
    return parse_date(F.substring(_col(c), 1, 10))


def trimmed_date(c: str | Column) -> Column:
    """Text with surrounding white space removed, read as a date."""
    return parse_date(F.trim(_col(c)))


def run_timestamp(c: str | Column) -> Column:
    """A ledger run time as a timestamp without time zone.

    The text is trimmed; ``YYYY-MM-DD HH:MM:SS`` is read as is and a bare
    date means midnight.  Anything else is null.
    """
    t = F.trim(_col(c))
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"),
        t.try_cast("timestamp_ntz"),
    )


# DuckDB spellings of the same readings, used by the reference queries.
MINUTE_SQL = (
    "CASE WHEN length({t}) IN (4, 5) AND substr({t}, length({t}) - 2, 1) = ':' THEN "
    "try_cast(substr({t}, 1, length({t}) - 3) AS INTEGER) * 60 + try_cast(substr({t}, length({t}) - 1, 2) AS INTEGER) END"
)
DATE_SQL = (
    "CASE WHEN length({d}) = 10 AND substr({d}, 5, 1) = '-' AND substr({d}, 8, 1) = '-' "
    "THEN try_cast({d} AS DATE) END"
)
RUN_TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match(trim({t}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
    "THEN try_cast(trim({t}) AS TIMESTAMP) END"
)
