"""Column expressions used by the operators; all are native Spark expressions (no Python UDFs)."""

from reelroute.functions.lists import count_elements, first_element, last_element, list_sum
from reelroute.functions.parse import (
    days_between,
    decade,
    decimal_to_double,
    digits_to_int,
    duration_seconds,
    nan_to_null,
    to_bool,
    to_date_ntz,
    to_number,
    votes_to_int,
)
from reelroute.functions.text import (
    format_record,
    normalize_id,
    split_fields,
    trim_space,
    unquote_csv,
    year_prefix,
)

__all__ = [
    "count_elements",
    "days_between",
    "decade",
    "decimal_to_double",
    "digits_to_int",
    "duration_seconds",
    "first_element",
    "format_record",
    "last_element",
    "list_sum",
    "nan_to_null",
    "normalize_id",
    "split_fields",
    "to_bool",
    "to_date_ntz",
    "to_number",
    "trim_space",
    "unquote_csv",
    "votes_to_int",
    "year_prefix",
]
