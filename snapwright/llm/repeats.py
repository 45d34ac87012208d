"""Passages that repeat word for word, by a sparse suffix array.

Only suffixes at selected positions are kept: where a hash of the next few
words is the smallest within a stretch of ``_STRETCH`` positions. The choice depends on the words alone, so
every passage of 50 words keeps a suffix that has another 25 words of the passage after it. Suffixes are
brought in order by those words, and only ones with an equal neighbour go on. From
there, matches are extended to the right by comparing 50 words, and to the left
by comparing each 50-word window that holds such a suffix.

No pairs of texts are formed, so a passage in a million texts costs a million rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwright.llm.words import Words, blocks, windows, words_of
from snapwright.session import run_dir

LENGTH = 50
_NEAR = 25
_STRETCH = LENGTH - _NEAR + 1
_GRAM = 8
_RUN = 16
_SUFFIXES = "id long, near long, far long, place int"
_WINDOWS = "id long, far long, begin int, end int"


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (minimum or maximum) of each ``width`` neighbouring values, by doubling."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def selected(words: Words) -> np.ndarray:
    """Indexes of the words at which a suffix is kept, in order."""
    grams, begin = windows(words, _GRAM)
    if len(words.hashes) < LENGTH:
        return np.zeros(0, dtype=np.int64)
    ranks = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    ranks[begin] = grams >> np.uint64(1)
    least = sliding(ranks, _STRETCH, np.minimum)
    last = np.repeat(words.first[1:], np.diff(words.first))[: len(least)]
    # Only stretches at which a passage of full length can begin select a word.
    least = np.where(np.arange(len(least)) + LENGTH <= last, least, 0)
    edge = np.zeros(_STRETCH - 1, dtype=np.uint64)
    chosen = sliding(np.concatenate([edge, least, edge]), _STRETCH, np.maximum) == ranks
    # In a run of one repeated word every position ties; a few of them are enough.
    same = np.concatenate([[False], ranks[1:] == ranks[:-1]])
    at = np.arange(len(ranks))
    start = np.maximum.accumulate(np.where(same, 0, at))
    return np.flatnonzero(chosen & ((at - start) % _RUN == 0))


def _far(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the 50 words from each word on, and whether its text has that many."""
    hashes, begin = windows(words, LENGTH)
    far, whole = np.zeros(len(words.hashes), dtype=np.uint64), np.zeros(len(words.hashes), dtype=bool)
    far[begin], whole[begin] = hashes, True
    return far, whole


def _keep_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts in blocks(batches):
        words = words_of(texts)
        at = selected(words)
        near = np.zeros(len(words.hashes), dtype=np.uint64)
        hashes, begin = windows(words, _NEAR)
        near[begin] = hashes
        far, whole = _far(words)
        yield pa.RecordBatch.from_arrays(
            [
                block.column("id").take(pa.array(words.text_of()[at])),
                pa.array(near[at].view(np.int64)),
                pa.array(far[at].view(np.int64), mask=~whole[at]),
                pa.array((at - words.first[words.text_of()[at]]).astype(np.int32)),
            ],
            ["id", "near", "far", "place"],
        )


def _open_windows(words: Words, hits: list[list[dict]]) -> np.ndarray:
    """First words of the windows that can repeat and are not known to.

    A window can repeat if a selected word near its beginning has an equal neighbour. Between two
    selected words whose next 50 words both stand in one earlier text, at the same distance,
    everything stands there too; the earlier text answers for those windows.
    """
    count = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    known = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    for first, own in zip(words.first, hits, strict=False):
        places = np.array([hit["place"] for hit in own])
        np.add.at(count, first + np.maximum(places - _STRETCH + 1, 0), 1)
        np.add.at(count, first + places + 1, -1)
        earlier = sorted((hit["place"], hit["first"]["id"], hit["first"]["place"]) for hit in own if hit["earlier"])
        for (a, a_id, a_place), (b, b_id, b_place) in zip(earlier, earlier[1:], strict=False):
            if a_id == b_id and b - a == b_place - a_place <= LENGTH:
                known[first + a + 1] += 1
                known[first + b] -= 1
    return np.flatnonzero((np.cumsum(count) > 0) & (np.cumsum(known) == 0))


def _edge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts in blocks(batches):
        words = words_of(texts)
        far, whole = _far(words)
        start = _open_windows(words, block.column("hits").to_pylist())
        start = start[whole[start]]
        yield pa.RecordBatch.from_arrays(
            [
                block.column("id").take(pa.array(words.text_of()[start])),
                pa.array(far[start].view(np.int64)),
                pa.array(words.start[start].astype(np.int32)),
                pa.array(words.end[start + LENGTH - 1].astype(np.int32)),
            ],
            ["id", "far", "begin", "end"],
        )


def _repeated(rows: DataFrame, key: str, place: str) -> DataFrame:
    """The rows whose key occurs more than once, with its ``first`` (id, place) and whether that is an ``earlier`` one."""
    first = F.min(F.struct("id", place)).alias("first")
    shared = rows.groupBy(key).agg(F.count("*").alias("n"), first).where("n > 1").select(key, "first")
    return rows.join(shared, key).withColumn("earlier", F.struct("id", place) != F.col("first"))


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Stretches of text of which every word lies in a run of 50 words that occurs elsewhere, too.

    Returns (id column, begin, end, earlier): character offsets, end excluded. ``earlier`` is true
    where the words occur before, in a text with a smaller id or earlier in the same one, so that
    dropping those stretches keeps one copy of each passage. Case and punctuation are ignored; null
    and short texts have no passages.
    """
    spark = documents.sparkSession

    def stored(frame: DataFrame, purpose: str) -> DataFrame:
        folder = run_dir(spark, purpose)
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    suffixes = stored(texts.mapInArrow(_keep_suffixes, _SUFFIXES), "suffixes")
    near = stored(_repeated(suffixes, "near", "place").select("id", "far", "place"), "near-suffixes")
    far = _repeated(near.where("far is not null"), "far", "place").where("earlier").select("id", "place", "earlier", "first")
    marks = near.select("id", "place", F.lit(False).alias("earlier"), F.lit(None).cast(far.schema["first"].dataType).alias("first")).union(far)
    hits = marks.groupBy("id").agg(F.collect_list(F.struct("place", "earlier", "first")).alias("hits"))
    edges = stored(texts.join(hits, "id").mapInArrow(_edge_windows, _WINDOWS), "edge-windows")
    found = _repeated(edges, "far", "begin").select("id", "begin", "end", "earlier")

    order = Window.partitionBy("id", "earlier").orderBy("begin", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = found.withColumn("new", F.coalesce(F.col("begin") > reach, F.lit(True)).cast("int")).withColumn("part", F.sum("new").over(order))
    merged = parts.groupBy("id", "earlier", "part").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    return merged.select(F.col("id").alias(id_column), "begin", "end", "earlier")


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents without passages that occur before; ``n_chars``, if there, is counted anew."""
    cuts = repeated_passages(documents).where("earlier").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("cuts"))
    starts = F.concat(F.array(F.lit(0)), F.transform("cuts", lambda cut: cut["end"]))
    stops = F.concat(F.transform("cuts", lambda cut: cut["begin"]), F.array(F.length("text")))
    rest = F.array_join(F.zip_with(starts, stops, lambda a, b: F.substring("text", a + 1, b - a)), "")
    out = documents.join(cuts, "doc_id", "left").withColumn("text", F.when(F.col("cuts").isNull(), F.col("text")).otherwise(rest))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("cuts").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(documents.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``documents`` that occur more than once."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
