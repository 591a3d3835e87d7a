"""Column expressions shared by every job; all are native Spark expressions (no Python UDFs)."""

from ledgerlake.functions.dates import (
    date_key,
    end_of_day,
    month_end,
    month_name,
    month_start,
    ntz,
    weekday_name,
)
from ledgerlake.functions.numbers import (
    is_whole_number_text,
    line_total_after_tax,
    line_total_before_tax,
    percentage,
    whole_number,
)
from ledgerlake.functions.text import (
    clean_phone,
    contains_ignore_case,
    format_phone,
    has_letter,
    is_valid_phone,
    text_key,
    trimmed_length,
)

__all__ = [
    "clean_phone",
    "contains_ignore_case",
    "date_key",
    "end_of_day",
    "format_phone",
    "has_letter",
    "is_valid_phone",
    "is_whole_number_text",
    "line_total_after_tax",
    "line_total_before_tax",
    "month_end",
    "month_name",
    "month_start",
    "ntz",
    "percentage",
    "text_key",
    "trimmed_length",
    "weekday_name",
    "whole_number",
]
