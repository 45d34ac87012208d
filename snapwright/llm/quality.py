"""Text quality by the vote of labelled neighbours in a latent-semantic space.

The terms of a text are patterns of its writing: runs of five characters by kind (letter
cases, digits, each mark of ASCII), how often words and pairs of words recur, and its length. Weighted by
TF-IDF and reduced by a singular value decomposition, they place a text near others
that are written alike, in whatever language.

Labelled vectors, a bounded number, go to every task, which compares each
document with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.llm.training import held_out, labelled_texts
from snapwright.llm.words import blocks, mix, windows, words_of

#: Labelled documents of each class to fit on.
PER_CLASS = 2000
TERMS = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
_SHARES = 24
_BATCH = 512


def _kinds() -> np.ndarray:
    """Kind of each character: ASCII marks stand for themselves, the rest by class."""
    kinds = np.array([ord("a") if not chr(c).isupper() else ord("A") for c in range(0x3000)], dtype=np.uint8)
    kinds[:128] = [ord("A") if chr(c).isupper() else ord("a") if chr(c).isalpha() else ord("0") if chr(c).isdigit() else c for c in range(128)]
    return kinds


_KINDS = _kinds()


def term_counts(texts: list[str]) -> np.ndarray:
    """Logarithmic term frequencies: a row of TERMS values per text; an empty text has its length term only."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kinds = _KINDS[np.minimum(codes, len(_KINDS) - 1)].astype(np.uint64)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    hashes = np.zeros(max(len(kinds) - 4, 0), dtype=np.uint64)
    for shift in range(5):
        hashes = hashes * np.uint64(131) + kinds[shift : len(kinds) - 4 + shift]
    room = TERMS - 4 * _SHARES
    text = np.repeat(np.arange(len(texts)), sizes)[: len(hashes)]
    slots = (mix(hashes) % np.uint64(room)).astype(np.int64)
    out = np.zeros((len(texts), TERMS), dtype=np.float32)
    out[:, :room] = np.bincount(text * room + slots, minlength=len(texts) * room).reshape(len(texts), room)
    # Long and short texts of one style should lie close: frequencies per 1000 characters.
    out[:, :room] = np.log1p(out[:, :room] * (1000 / np.maximum(sizes, 100))[:, None])

    words = words_of(texts)
    number = np.diff(words.first)
    for group, length in enumerate((1, 2, 6)):
        hashes, begin = windows(words, length)
        own = words.text_of()[begin].astype(np.uint64)
        distinct = np.unique((own << np.uint64(44)) | (hashes >> np.uint64(20)))
        all_ = np.bincount(own.astype(np.int64), minlength=len(texts))
        share = np.bincount((distinct >> np.uint64(44)).astype(np.int64), minlength=len(texts)) / np.maximum(all_, 1)
        step = np.minimum((share * _SHARES).astype(np.int64), _SHARES - 1)
        out[np.arange(len(texts)), room + group * _SHARES + step] = np.where(all_ > 0, 3, 0)
    out[np.arange(len(texts)), room + 3 * _SHARES + np.minimum(np.log2(number + 1).astype(np.int64), _SHARES - 1)] = 2
    return out


class Neighbours(NamedTuple):
    """A fitted classifier: the way into the latent space, and the labelled vectors there."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, terms: np.ndarray) -> np.ndarray:
        latent = terms @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by similarity."""
        if len(self.labels) == 0:
            return np.full(len(terms), 0.5)
        cosine = self.place(terms) @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6) ** 8
        return np.clip((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts in blocks(batches):
        terms = term_counts(texts).astype(np.float16)
        yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in terms]), block.column("label")], ["terms", "label"])


def fit(sample: DataFrame) -> Neighbours:
    """Fit on a bounded table of (text, label)."""
    rows = sample.mapInArrow(_terms, "terms binary, label int").toArrow()
    order = sorted(zip(rows.column("terms").to_pylist(), rows.column("label").to_pylist(), strict=True))
    terms = np.array([np.frombuffer(t, dtype=np.float16) for t, _ in order], dtype=np.float32).reshape(-1, TERMS)
    labels = np.array([label for _, label in order], dtype=np.float32)
    weights = np.log1p(len(terms) / np.maximum((terms > 0).sum(axis=0), 1)).astype(np.float32)
    _, vectors = np.linalg.eigh((terms * weights).T @ (terms * weights))
    model = Neighbours(weights[:, None] * vectors[:, -DIMENSIONS:].astype(np.float32), np.zeros((0, DIMENSIONS), np.float32), labels)
    return model._replace(vectors=model.place(terms))


def score_quality(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """(doc_id, score) of every document: how likely label ``quality`` 1 is, from 0 to 1.

    Fitted on up to ``per_class`` labelled documents of each class that are not held out.
    Only the text counts. Null counts as empty, which is scored like any text; without labels all scores are 0.5.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit(labelled_texts(documents, labels, "quality", per_class)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in blocks(batches):
            scores = [model.value.score(term_counts(texts[i : i + _BATCH])) for i in range(0, len(texts), _BATCH)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(np.concatenate(scores).astype(np.float64))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def of_good_quality(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents whose quality score is at least ``least``."""
    scores = score_quality(documents, labels)
    return documents.join(scores.where(F.col("score") >= least).select("doc_id"), "doc_id", "left_semi")


def document_quality(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document, with the class that a limit of ``least`` gives."""
    scores = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
