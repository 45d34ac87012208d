"""Exact top-k search by inner product, with a three-phase uniform threshold.

The dimensions are dealt into slices, and each slice ranks the candidates by
its share of the score:

1. Each task lists its best candidates by every slice. The k-th best full
   score among those listed is a cutoff that the true top k reach.
2. The cutoffs go to all tasks. A score that reaches the cutoff has a slice that
   reaches an equal share of it, so only such entries are collected.
3. Full scores resolve the collected entries.

Queries go out in blocks of bounded size, each against all candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bound of what is broadcast for a block of queries.
BLOCK_BYTES = 32 << 20
#: Candidates and queries whose scores are held at once: 32 MB for each slice.
_ROWS, _QUERIES = 2048, 2048
_SCORES = "query long, id long, score long"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros, components past ``width`` don't matter."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    for i, size in enumerate(sizes):
        out[i, : min(size, width)] = values[first[i] : first[i] + min(size, width)]
    return out


def _products(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where that is exact, as it is faster."""
    if not len(candidates) or not candidates.shape[1]:
        return np.zeros((len(candidates), len(queries)), dtype=np.int64)
    most = float(np.abs(candidates).max()) * float(np.abs(queries).max(initial=0)) * candidates.shape[1]
    if most < 2**53:
        return (candidates.astype(np.float64) @ queries.T.astype(np.float64)).astype(np.int64)
    return candidates @ queries.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int, keep: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Per query (column), the rows of its k best kept scores, smaller ids first among ties."""
    for query in np.flatnonzero(keep.any(axis=0)):
        rows = np.flatnonzero(keep[:, query])
        yield query, rows[np.lexsort((ids[rows], -scores[rows, query]))[:k]]


def _search(block, k: int, slices: int, cutoffs) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = block.value
        width = queries.shape[1]
        parts = [range(width)[i::slices] for i in range(min(slices, width))] or [range(0)]
        least = cutoffs.value if cutoffs else None
        found = [np.zeros(0, dtype=np.int64)] * 3
        for batch in batches:
            for begin in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(begin, _ROWS)
                ids, vectors = rows.column("id").to_numpy(), _matrix(rows.column("vector"), width)
                picked = []
                for first in range(0, len(queries), _QUERIES):
                    some = slice(first, first + _QUERIES)
                    shares = [_products(vectors[:, part], queries[some, part]) for part in parts]
                    scores, other = np.sum(shares, axis=0), ids[:, None] != query_ids[None, some]
                    if least is None:  # the k best by each slice
                        keep = np.zeros(scores.shape, dtype=bool)
                        for share in shares:
                            share = np.where(other, share, np.iinfo(np.int64).min)
                            top = np.argpartition(-share, min(k, len(ids)) - 1, axis=0)[:k]
                            np.put_along_axis(keep, top, True, axis=0)
                        keep &= other
                    else:
                        keep = np.any([share * len(parts) >= least[some] for share in shares], axis=0) & other & (scores >= least[some])
                    picked += [(np.full(len(own), first + query), ids[own], scores[own, query]) for query, own in _best(scores, ids, k, keep)]
                found = [np.concatenate([old, *new]) for old, new in zip(found, zip(*picked, strict=True), strict=True)] if picked else found
                # Of all rows so far, this task needs k for each query.
                order = np.lexsort((found[1], -found[2], found[0]))
                found = [values[order] for values in found]
                rank = np.arange(len(order)) - np.searchsorted(found[0], found[0])
                found = [values[rank < k] for values in found]
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[found[0]]), pa.array(found[1]), pa.array(found[2])], ["query", "id", "score"])

    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, slices: int = 4) -> DataFrame:
    """The k candidates with the highest integer inner product for each query.

    Both tables have ``id long`` (unique) and ``vector array<long>`` without
    nulls. A query is not its own candidate. Returns (query, rank, id, score), rank
    from 1, ties to the smaller id; fewer rows where there are fewer candidates.
    Vectors of unequal length are compared as if filled up with zeros. Scores
    must fit in 64 bits.
    """
    spark = queries.sparkSession
    size = queries.agg(F.count("id").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    blocks = max(1, -(-size.rows * max(size.width or 0, 1) * 8 // BLOCK_BYTES))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    out = spark.createDataFrame([], "query long, rank int, id long, score long")
    for number in range(blocks if size.rows else 0):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).select("id", "vector").toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids = own.column("id").to_numpy()
        vectors = _matrix(own.column("vector").combine_chunks(), size.width)
        block = spark.sparkContext.broadcast((ids, vectors))
        listed = candidates.select("id", "vector").mapInArrow(_search(block, k, slices, None), _SCORES)
        reached = listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("query", "score")
        known = dict(reached.toPandas().itertuples(index=False))
        # With fewer than k candidates listed there are no others: everything is collected.
        least = np.array([known.get(i, np.iinfo(np.int64).min) for i in ids.tolist()], dtype=np.int64)
        cutoffs = spark.sparkContext.broadcast(least)
        collected = candidates.select("id", "vector").mapInArrow(_search(block, k, slices, cutoffs), _SCORES)
        ranked = collected.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        out = out.unionByName(ranked.select("query", "rank", "id", "score"))
    return out


def scaled(vector: Column, factor: int = 1024) -> Column:
    """floor(factor * x) of each component; null where the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of every hundredth vector of ``embeddings``, in whole units of 1/1024.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("vector")).where("vector is not null")
    found = top_k(vectors.where(F.col("id") % 100 == 0), vectors, k)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
