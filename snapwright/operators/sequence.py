"""Neighbours and suffix minima along each key's time-ordered sequence, without
putting a whole key in one task.

A window partitioned by the key alone sends all of a key's rows to one task;
one hot order can hold a large share of all snapshots. These operators split
each key's sequence into time buckets (one hour of versions by default):

1. windows partitioned by (key, bucket) give the answer inside each bucket;
2. one summary row per (key, bucket) (its first and last entries, or its
   minimum) is linked to the neighbouring buckets by a window over the key's
   buckets, which holds at most one row per bucket;
3. the bucket links are joined back on (key, bucket) to fix up the rows at a
   bucket's edge.

Rows with equal time stay in one bucket, so the bucket order agrees with the
row order and the result equals that of a single window per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"


def _bucket(ts: str, width: str) -> Column:
    return F.date_trunc(width, F.col(ts))


def neighbours(df: DataFrame, key: str, ts: str, tie: str, values: Sequence[str], width: str = "hour") -> DataFrame:
    """Add ``prev`` and ``next``: structs of ``values`` of the previous and next row
    of the same key under the order (ts, tie ascending, nulls first); null at
    the ends. ``df`` must not hold two rows with equal (key, ts, tie).
    """
    order = [F.col(ts).asc(), F.col(tie).asc_nulls_first()]
    entry = F.struct(F.col(ts).alias("t"), F.col(tie).alias("k"), *[F.col(v) for v in values])
    vals = F.struct(*[F.col(v) for v in values])
    staged = df.withColumn(_B, _bucket(ts, width))
    w = Window.partitionBy(key, _B).orderBy(*order)
    inner = staged.select("*", F.lag(vals).over(w).alias("__p"), F.lead(vals).over(w).alias("__n"))
    ends = staged.groupBy(key, _B).agg(F.min(entry).alias("__first"), F.max(entry).alias("__last"))
    wb = Window.partitionBy(key).orderBy(_B)
    links = ends.select(
        key, _B, F.lag("__last").over(wb).alias("__pb"), F.lead("__first").over(wb).alias("__nb")
    )

    def pick(inside: str, edge: str) -> Column:
        return F.when(F.col(inside).isNotNull(), F.col(inside)).otherwise(
            F.when(F.col(edge).isNotNull(), F.struct(*[F.col(edge)[v].alias(v) for v in values]))
        )

    joined = _join_on_bucket(inner, links, key)
    return joined.select(*[inner[c] for c in df.columns], pick("__p", "__pb").alias("prev"), pick("__n", "__nb").alias("next"))


def min_after(df: DataFrame, key: str, ts: str, value: str, out: str, width: str = "hour") -> DataFrame:
    """Add ``out``: the minimum of ``value`` over the rows of the same key with a
    strictly greater ``ts`` (null when there is none). ``df`` must hold one row
    per (key, ts).
    """
    staged = df.withColumn(_B, _bucket(ts, width))
    w = Window.partitionBy(key, _B).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, -1)
    inner = staged.select("*", F.min(value).over(w).alias("__in"))
    per_bucket = staged.groupBy(key, _B).agg(F.min(value).alias("__bm"))
    wb = Window.partitionBy(key).orderBy(F.col(_B).desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = per_bucket.select(key, _B, F.min("__bm").over(wb).alias("__later"))
    joined = _join_on_bucket(inner, later, key)
    return joined.select(*[inner[c] for c in df.columns], F.least("__in", "__later").alias(out))


def _join_on_bucket(rows: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Join bucket links back to rows on (key, bucket); a null key matches a null key."""
    links = links.withColumnRenamed(key, "__lk").withColumnRenamed(_B, "__lb")
    cond = rows[key].eqNullSafe(links["__lk"]) & (rows[_B] == links["__lb"])
    return rows.join(links, cond)
