"""Column expressions: lenient parsing, safe casts and safe arithmetic."""

from quotelake.functions.columns import (
    batch_file_name,
    finite,
    hours_between,
    is_valid_row,
    iso_utc,
    lenient_double,
    lenient_long,
    nan_to_null,
    not_null_guard,
    safe_date,
    safe_divide,
    safe_timestamp,
    utc_day,
    validity_flag,
)

__all__ = [
    "batch_file_name",
    "finite",
    "hours_between",
    "is_valid_row",
    "iso_utc",
    "lenient_double",
    "lenient_long",
    "nan_to_null",
    "not_null_guard",
    "safe_date",
    "safe_divide",
    "safe_timestamp",
    "utc_day",
    "validity_flag",
]
