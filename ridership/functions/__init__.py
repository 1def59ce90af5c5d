"""Column expressions: payload decoding, report keys, shares and message text.

Every function here returns a native Spark ``Column``; nothing runs in Python per row.
"""

from ridership.functions.payload import (
    INTEGER_PATTERN,
    decoded_fields,
    field_reason,
    payload_reason,
    payload_tokens,
    positional_count,
)
from ridership.functions.shares import rounded_share, zero_safe_share
from ridership.functions.text import report_json
from ridership.functions.timekeys import (
    day_key,
    floor_div,
    format_time,
    hour_bounds,
    hour_key,
    hour_number,
    hour_start,
    utc_timestamp,
)

__all__ = [
    "INTEGER_PATTERN",
    "day_key",
    "decoded_fields",
    "field_reason",
    "floor_div",
    "format_time",
    "hour_bounds",
    "hour_key",
    "hour_number",
    "hour_start",
    "payload_reason",
    "payload_tokens",
    "positional_count",
    "report_json",
    "rounded_share",
    "utc_timestamp",
    "zero_safe_share",
]
