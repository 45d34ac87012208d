"""Labelled texts to fit a classifier on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure accuracy on: one in five, by a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(text, label) of up to ``per_class`` training documents of each class, chosen by a hash of their ids.

    Only the chosen ids, a bounded number, are sent to the executors; texts are not shuffled.
    """
    rows = labels.where(~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = [rows.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(reduce(DataFrame.union, chosen)), "doc_id").select("text", "label")
