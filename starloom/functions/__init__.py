"""Column -> Column functions; all are built-in Spark expressions."""

from starloom.functions.dates import (
    date_key, elapsed_days, elapsed_hours, format_by_year, normalize_mixed_date,
    parse_export_time, try_parse_export_time,
)
from starloom.functions.flags import hash_fraction_below, late_flag, segment_gate
from starloom.functions.streets import split_street
from starloom.functions.text import name_key, name_token, strip

__all__ = [
    "date_key", "elapsed_days", "elapsed_hours", "format_by_year", "hash_fraction_below",
    "late_flag", "name_key", "name_token", "normalize_mixed_date", "parse_export_time",
    "segment_gate", "split_street", "strip", "try_parse_export_time",
]
