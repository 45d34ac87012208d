"""Column functions shared by every table and report (all JVM-side expressions)."""

from snapwright.functions.columns import (
    CANCELED,
    VERSION_PATTERN,
    canonical_text,
    is_cancelled,
    line_value,
    list_size,
    normalize_status,
    parse_instant,
    snapshot_rank,
    utc_date,
    utc_hour,
)

__all__ = [
    "CANCELED",
    "VERSION_PATTERN",
    "canonical_text",
    "is_cancelled",
    "line_value",
    "list_size",
    "normalize_status",
    "parse_instant",
    "snapshot_rank",
    "utc_date",
    "utc_hour",
]
