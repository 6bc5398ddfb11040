"""Column expressions shared by the operators; all evaluate inside the JVM."""

from tidewatch.functions.dates import lenient_date, utc_date
from tidewatch.functions.numbers import (
    clamp,
    format_fixed,
    lenient_double,
    numeric_status,
    round_half_even,
)
from tidewatch.functions.text import is_blank_id, null_token, path_key

__all__ = [
    "clamp",
    "format_fixed",
    "is_blank_id",
    "lenient_date",
    "lenient_double",
    "null_token",
    "numeric_status",
    "path_key",
    "round_half_even",
    "utc_date",
]
