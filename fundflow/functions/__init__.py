"""Column expressions shared by the jobs: dates, raw text fields and money."""

from fundflow.functions.dates import (
    calendar_parts,
    compact_date,
    compact_date_prefilter,
    format_compact,
    month_start,
)
from fundflow.functions.money import sum_or_zero
from fundflow.functions.text import field, is_integer_text, strip_cr

__all__ = [
    "calendar_parts",
    "compact_date",
    "compact_date_prefilter",
    "format_compact",
    "month_start",
    "sum_or_zero",
    "field",
    "is_integer_text",
    "strip_cr",
]
