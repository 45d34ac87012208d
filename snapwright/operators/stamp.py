"""Processing-date stamp: every row of one run carries the same date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def processing_date(date: dt.date | str | None = None) -> dt.date:
    """The run's processing date: the one given, else today's UTC date.

    Resolved once on the Spark driver when the run starts, so a run that
    crosses midnight still stamps a single date.
    """
    if date is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(date, str):
        return dt.date.fromisoformat(date)
    return date


def stamp_processing_date(df: DataFrame, date: dt.date | str | None = None, name: str = "processing_date") -> DataFrame:
    """Add the processing date as a constant ``date`` column."""
    return df.withColumn(name, F.lit(processing_date(date)).cast("date"))
