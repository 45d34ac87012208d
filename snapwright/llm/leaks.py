"""Test items that leaked into documents, by size-partitioned MinHash containment.

A short item inside a long text is a small part of it, so their similarity is
near zero and a MinHash of the whole text would miss it. Items are therefore partitioned by size, and the
texts of each partition are cut into overlapping windows of about twice the items' size, in which a contained item
is a large part. Windows that share a minimum with an item are candidates; then the share of
the item's shingles that the document holds decides.

The items go out in blocks of bounded size, each against all documents; documents are not shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.llm.words import blocks, shingles, words_of

#: Hashes are dealt into this many bins; the minimum of each is one MinHash value.
BINS = 64
#: Bound of the text of the items in one block.
BLOCK_BYTES = 8 << 20
_MASK_BITS = 20


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin that has any."""
    ordered = np.sort(hashes)
    bins = ordered >> np.uint64(64 - BINS.bit_length() + 1)
    return ordered[np.concatenate([[True], bins[1:] != bins[:-1]])] if len(ordered) else ordered


class Items:
    """Items by size partition, with an index from their minima."""

    def __init__(self, rows: list[tuple[int, str]]) -> None:
        self.shingles: dict[int, np.ndarray] = {}
        self.index: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        hashes, text = shingles(words_of([t for _, t in rows]))
        long = np.diff(words_of([t for _, t in rows]).first) >= 5
        for i, (key, _) in enumerate(rows):
            own = np.unique(hashes[text == i]) if long[i] else []
            if len(own):
                self.shingles[key] = own
                for value in minima(own).tolist():
                    self.index[1 << (len(own) - 1).bit_length()][value].append(key)
        self.index = {size: dict(values) for size, values in self.index.items()}
        self.known = {size: np.array(sorted(values), dtype=np.uint64) for size, values in self.index.items()}
        self.mask = np.zeros(1 << _MASK_BITS, dtype=bool)
        for values in self.known.values():
            self.mask[(values >> np.uint64(64 - _MASK_BITS)).astype(np.int64)] = True

    def inside(self, hashes: np.ndarray, near: np.ndarray, least: float) -> Iterator[tuple[int, float]]:
        """(item, containment) of the items in one text; ``near`` are the places of hashes that may be an item's minimum."""
        candidates = set()
        for size, values in self.index.items():
            hits = near[np.isin(hashes[near], self.known[size])]
            for window in {place // size - back for place in hits.tolist() for back in (0, 1)}:
                begin = max(window, 0) * size
                for value in minima(hashes[begin : begin + 2 * size]).tolist():
                    candidates.update(values.get(value, ()))
        whole = np.unique(hashes) if candidates else hashes
        for key in sorted(candidates):
            share = np.isin(self.shingles[key], whole, assume_unique=True).mean()
            if share >= least:
                yield key, float(share)


def _search(block, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(block.value)
        for rows, texts in blocks(batches):
            hashes, text = shingles(words_of(texts))
            near = np.flatnonzero(items.mask[(hashes >> np.uint64(64 - _MASK_BITS)).astype(np.int64)])
            first = np.searchsorted(text, np.arange(len(texts) + 1))
            ids, found = rows.column("id").to_pylist(), []
            at = np.searchsorted(near, first)
            for i in np.flatnonzero(np.diff(at)).tolist():
                own = near[at[i] : at[i + 1]] - first[i]
                found += [(ids[i], *hit) for hit in items.inside(hashes[first[i] : first[i + 1]], own, least)]
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["id", "item_id", "containment"])

    return run


def leaked_items(documents: DataFrame, items: DataFrame, least: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``least`` of the five-word shingles.

    ``documents`` has the id column and ``text``, ``items`` has ``item_id`` and ``text``. Returns (id
    column, item_id, containment). Null texts and items of fewer than five words, which ordinary
    text may contain, match nothing; of items that share an id, repeated rows count once.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), "text")
    items = items.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    out = spark.createDataFrame([], "id long, item_id long, containment double")
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        block = spark.sparkContext.broadcast([tuple(row) for row in own])
        out = out.unionByName(texts.mapInArrow(_search(block, least), out.schema))
    return out.withColumnRenamed("id", id_column)


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item."""
    return documents.join(leaked_items(documents, items).select("doc_id").distinct(), "doc_id", "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return leaked_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
