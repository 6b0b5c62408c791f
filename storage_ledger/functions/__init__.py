"""Column helpers: built-in Spark expressions only, so they stay in codegen."""

from storage_ledger.functions.text import is_blank, is_blank_text, label_or_unknown
from storage_ledger.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    bytes_to_gib,
    epoch_micros,
    floor_div,
    point_time,
    utc_date,
    utc_text,
    whole_seconds_micros,
)

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_SECOND",
    "bytes_to_gib",
    "epoch_micros",
    "floor_div",
    "is_blank",
    "is_blank_text",
    "label_or_unknown",
    "point_time",
    "utc_date",
    "utc_text",
    "whole_seconds_micros",
]
