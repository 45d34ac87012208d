"""Top-1 per key: keep the winning row of every group under a total order.

Written as ``rank() = 1`` and ``row_number() = 1`` over windows so that Spark plans a
partial ``WindowGroupLimit`` before the shuffle and a final one after it: every map
task forwards only its best rows of a key, so a hot key (one order holding a large
share of all snapshots) is reduced on the map side instead of landing whole in one
reduce task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows of ``df`` that sort first within their key under ``order``.

    ``order`` must be total (end with a tie-break that separates any two
    different rows) for the result to be deterministic. The tie-break is computed
    only for rows that tie in all before it: it may be a text as long as the row,
    which would otherwise be sorted and shuffled with every row.
    """
    *first, tie_break = order
    by_key = Window.partitionBy(*keys)
    if first:
        df = df.withColumn(_RANK, F.rank().over(by_key.orderBy(*first))).where(F.col(_RANK) == 1)
    return df.withColumn(_RANK, F.row_number().over(by_key.orderBy(tie_break))).where(F.col(_RANK) == 1).drop(_RANK)
