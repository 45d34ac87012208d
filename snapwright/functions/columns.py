"""Scalar column expressions: versions, statuses, canonical text, list sizes.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapwright.sources.schema import SNAPSHOT_COLUMNS

# A version is UTC text: date, 'T', time, optionally '.' and 1 to 6 fraction
# digits, then 'Z'. Anything else (blanks included) is not a valid version.
VERSION_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"
# Spark datetime pattern for the same text; the optional section accepts 1 to 6
# fraction digits and 'X' reads the trailing 'Z' as UTC, so the result does not
# depend on the session time zone.
_VERSION_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"

CANCELED = "CANCELED"


def parse_instant(text: Column | str) -> Column:
    """UTC instant named by a version text, or null when the text is not valid.

    '...:33Z' and '...:33.000Z' give the same instant and '...:33.5Z' a later
    one. Impossible dates and times (Feb 30, hour 24) give null.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(
        c.rlike(VERSION_PATTERN), F.try_to_timestamp(c, F.lit(_VERSION_FORMAT))
    ).cast("timestamp")


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(instant: Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(instant) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def normalize_status(status: Column | str) -> Column:
    """Status compared without surrounding blanks and case; null stays null."""
    c = F.col(status) if isinstance(status, str) else status
    return F.upper(F.trim(c))


def is_cancelled(status: Column | str = "order_status") -> Column:
    """True when the normalised status is CANCELED (false for a null status)."""
    return F.coalesce(normalize_status(status) == F.lit(CANCELED), F.lit(False))


def list_size(arr: Column | str) -> Column:
    """Number of elements of a list, 0 for a null list."""
    c = F.col(arr) if isinstance(arr, str) else arr
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def canonical_text(columns: list[str] | None = None) -> Column:
    """Compact JSON of a snapshot's fields in their declared order.

    Null fields are omitted at every level (Spark's JSON writer default), and
    strings compare as UTF-8 bytes, which makes this a total, deterministic
    tie-break between different snapshots that share a version.
    """
    cols = columns or SNAPSHOT_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def snapshot_rank(version: str = "version", columns: list[str] | None = None) -> list[Column]:
    """Sort order under which the first row is the winning snapshot.

    Greatest valid version first (invalid versions last), then the snapshot
    with more shipment entries, then the greatest canonical text.
    """
    return [
        F.col(version).desc_nulls_last(),
        list_size("shipments").desc(),
        canonical_text(columns).desc(),
    ]


def line_value(price: Column, quantity: Column) -> Column:
    """price * quantity, a null factor contributing 0."""
    return F.coalesce(price * quantity.cast("double"), F.lit(0.0))


# ---------------------------------------------------------------------------
# The same rules as SQL text for DuckDB, used by the reference SQL that tests
# compare the Spark queries with.


def duckdb_instant(column: str) -> str:
    """DuckDB expression for :func:`parse_instant` of ``column`` (null when invalid)."""
    return (
        f"(CASE WHEN regexp_full_match({column}, "
        r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z') "
        f"THEN try_strptime(substr({column}, 1, 19), '%Y-%m-%dT%H:%M:%S') + to_microseconds(CAST(rpad(coalesce("
        f"nullif(regexp_extract({column}, " r"'\.([0-9]+)Z'" ", 1), ''), '0'), 6, '0') AS BIGINT)) END)"
    )


def duckdb_status(column: str) -> str:
    """DuckDB expression for :func:`normalize_status`."""
    return f"upper(trim({column}))"


# Today's UTC date in DuckDB, the default processing date.
DUCKDB_TODAY = "CAST(timezone('UTC', current_timestamp) AS DATE)"


def duckdb_canonical(fields: str) -> str:
    """DuckDB text of :func:`canonical_text`: compact JSON with null fields left out."""
    return (
        f"regexp_replace(regexp_replace(to_json(struct_pack({fields})), "
        "'\"[A-Za-z_]+\":null,?', '', 'g'), ',([}\\]])', '\\1', 'g')"
    )
