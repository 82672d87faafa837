"""Column expressions shared by the operators: cleaning, time, numbers, order keys."""

from tickfold.functions.cleaning import (
    MISSING_TOKENS,
    is_complete,
    nan_to_null,
    null_if_missing,
    number_present,
    text_present,
)
from tickfold.functions.numeric import percent_change, round_half_even
from tickfold.functions.ordering import minute_price_key
from tickfold.functions.timecols import (
    event_time,
    hour_of_day,
    key_date,
    minute_of_day,
    parse_date,
    run_timestamp,
    trimmed_date,
)

__all__ = [
    "MISSING_TOKENS",
    "event_time",
    "hour_of_day",
    "is_complete",
    "key_date",
    "minute_of_day",
    "minute_price_key",
    "nan_to_null",
    "null_if_missing",
    "number_present",
    "parse_date",
    "percent_change",
    "round_half_even",
    "run_timestamp",
    "text_present",
    "trimmed_date",
]
