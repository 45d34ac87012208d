"""Drawing documents that resemble a target text collection.

A text is a bag of hashed word runs. Each hash bucket has a gain: how much more
often the target uses it than the corpus. A document's weight is the sum of its
gains; Gumbel noise on the weights turns taking the highest scores into drawing
without replacement, with chances that follow the weights.

Texts are read a batch at a time as one string, with a separator between texts:
one regular expression finds all words, and a search in the texts' offsets tells
which text each word belongs to, and which runs would cross into the next text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwright.llm.words import blocks
from snapwright.session import run_dir

#: Ends a text. UTF-8 never uses this byte.
_END = b"\xff"
#: Digits, letters a to z and all characters outside ASCII; or the end of a text.
_WORD = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
_WEIGHTS = "id long, n_words long, n_features long, weight long"


def features(texts: list[str], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index of each word, text index of each feature, bucket of each feature).

    Features are all runs of 1 to ``longest`` words of one text, joined by one space. Only A-Z are lower-cased.
    """
    words = _WORD.findall(_END.join([*(text.encode() for text in texts), b""]).lower())
    checksums = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    alike = np.flatnonzero(checksums == zlib.crc32(_END))
    ends = np.array([i for i in alike.tolist() if words[i] == _END], np.int64)
    text = np.searchsorted(ends, np.arange(len(words)))
    is_word = np.ones(len(words), bool)
    is_word[ends] = False
    owners, hashed = [text[is_word]], [checksums[is_word] % buckets]
    for length in range(2, longest + 1):
        # A checksum goes on from that of the run that is one word shorter.
        checksums = np.fromiter((zlib.crc32(b" " + word, before) for word, before in zip(words[length - 1 :], checksums.tolist())), np.int64)
        # A run that holds the end of a text crosses into the next one, or stops at the end itself.
        inside = (text[length - 1 :] == text[: len(checksums)]) & is_word[length - 1 :]
        owners.append(text[: len(checksums)][inside])
        hashed.append(checksums[inside] % buckets)
    return owners[0], np.concatenate(owners), np.concatenate(hashed)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features by bucket over all texts (column ``text``, null: empty); the driver gets one row a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, block in blocks(batches):
            total += np.bincount(features(block, longest, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target and in the corpus, one added to every count, in whole thousandths."""
    buckets = len(corpus)
    above, below = (target + 1.0) * (corpus.sum() + buckets), (corpus + 1.0) * (target.sum() + buckets)
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def _weigh(gains, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in blocks(batches):
            text, owner, bucket = features(texts, longest, len(gains.value))
            counts = [np.bincount(own, minlength=len(texts)) for own in (text, owner)]
            weight = np.bincount(owner, weights=gains.value[bucket], minlength=len(texts))
            columns = [pc.cast(pa.array(values), pa.int64()) for values in (*counts, weight)]
            yield pa.RecordBatch.from_arrays([block.column("id"), *columns], ["id", "n_words", "n_features", "weight"])

    return run


def _ranked(rows: DataFrame, *order) -> DataFrame:
    """Add ``place``, the 1-based place of each row in the whole order, without bringing the rows to one task."""
    folder = run_dir(rows.sparkSession, "ranked")
    # The id holds the partition in its upper bits and the place within the partition in the lower 33.
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("at", 33))
    sizes = stored.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("before"))
    place = F.col("before") + F.col("at").bitwiseAND(2**33 - 1) + 1
    return stored.join(F.broadcast(starts), "part").withColumn("place", place).drop("part", "at", "before")


def resample(
    documents: DataFrame,
    target: DataFrame,
    share: float = 0.1,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_column: str = "doc_id",
) -> DataFrame:
    """Draw ``share`` of the documents that have ``least_words`` words, by their likeness to ``target``.

    Both tables have a column ``text``; ids are unique integers, other columns are ignored. Returns
    (id column, n_features, weight, score, rank) for every document; rank is null for those not drawn. A null or
    empty text has no feature and weight 0. Equal scores go to the smaller id. The same seed draws the same documents.
    """
    context = documents.sparkSession.sparkContext
    gains = context.broadcast(bucket_gains(*(bucket_counts(texts, longest, buckets) for texts in (documents, target))))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(_weigh(gains, longest), _WEIGHTS)
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 2.0**32)))
    rows = rows.withColumn("score", F.col("weight") + noise.cast("long"))
    enough = F.col("n_words") >= least_words
    ranked = _ranked(rows.withColumn("enough", enough), F.desc("enough"), F.desc("score"), F.asc("id"))
    # Whole thousandths keep the number to draw free of rounding.
    draws = ranked.where("enough").count() * round(share * 1000) // 1000
    rank = F.when(F.col("enough") & (F.col("place") <= draws), F.col("place"))
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score", rank.cast("long").alias("rank"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents by their likeness to the benchmark's texts."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(documents, benchmark)
