"""Generic DataFrame operators: top-1 per key, unnesting, date stamping."""

from snapwright.operators.latest import latest_per_key
from snapwright.operators.nested import (
    explode_with_position,
    flatten_items,
    flatten_sellers,
    flatten_shipped_items,
)
from snapwright.operators.stamp import processing_date, stamp_processing_date

__all__ = [
    "explode_with_position",
    "flatten_items",
    "flatten_sellers",
    "flatten_shipped_items",
    "latest_per_key",
    "processing_date",
    "stamp_processing_date",
]
