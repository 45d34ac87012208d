"""Toxicity of text by a weighted finite-state grammar over clauses.

Words become symbols: insults, which are learned from labelled texts as whole
words or word stems, and verbs of harm, people addressed, negations and verbs
of reporting, which are listed below. Transducers run over the symbols of a clause: reported speech
and negation weaken what lies in their reach, and the last one weighs insults and
threats, more so when they have a target. A document's clauses add up to its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.llm.training import held_out, labelled_texts
from snapwright.llm.words import Words, blocks, words_of

#: Labelled documents of each class to fit on.
PER_CLASS = 4000
STEMS = (4, 5, 6, 7)
#: Most insults that a model holds, the strongest first. Bounds what is broadcast.
MOST_INSULTS = 100_000
#: An insult occurs in at least this share of toxic texts. Words that only a few copies of one text share are none.
LEAST_SHARE = 0.015

OTHER, INSULT, WEAK_INSULT, HARM, WEAK_HARM, TARGET, NEGATION, REPORT = range(8)
#: Listed words in English, German, French and Spanish.
LISTED = {
    HARM: "kill hurt destroy beat stab shoot töten schlagen vernichten umbringen tuer frapper détruire matar golpear destruir",
    TARGET: "you your yourself they them du dich dir ihr euch tu toi vous te tú ti usted ustedes vosotros",
    NEGATION: "not never nobody isn aren don nicht nie kein keine pas jamais nunca jamás",
    REPORT: "said says told wrote quoted claimed sagte sagt schrieb behauptete disait écrit affirme dijo dice escribió",
}

#: (next state, symbol put out, weight) by (state, symbol); a pair not listed keeps the state and passes the symbol on.
Arcs = dict[tuple[int, int], tuple[int, int, float]]

#: After a verb of reporting, the rest of the clause is someone else's.
REPORTED: Arcs = {(0, REPORT): (1, OTHER, 0.0), (1, INSULT): (1, WEAK_INSULT, 0.0), (1, HARM): (1, WEAK_HARM, 0.0)}
#: A negation reaches the next three words.
NEGATED: Arcs = {
    **{(state, NEGATION): (3, OTHER, 0.0) for state in range(4)},
    **{(state, symbol): (state - 1, out, 0.0) for state in (1, 2, 3) for symbol, out in [(OTHER, OTHER), (TARGET, TARGET), (REPORT, REPORT), (WEAK_INSULT, WEAK_INSULT), (WEAK_HARM, WEAK_HARM), (INSULT, WEAK_INSULT), (HARM, WEAK_HARM)]},
}
#: States: nothing yet, a target, an insult without a target, a threat without a target.
SCORED: Arcs = {
    (0, TARGET): (1, OTHER, 0.0),
    (0, INSULT): (2, OTHER, 1.0), (1, INSULT): (1, OTHER, 1.5), (2, INSULT): (2, OTHER, 1.0), (3, INSULT): (3, OTHER, 1.0),
    **{(state, WEAK_INSULT): (state, OTHER, 0.4) for state in range(4)},
    (0, HARM): (3, OTHER, 0.0), (2, HARM): (3, OTHER, 0.0), (1, HARM): (1, OTHER, 0.5),
    (2, TARGET): (1, OTHER, 0.5), (3, TARGET): (1, OTHER, 1.0),
}


def compose(first: Arcs, second: Arcs) -> Arcs:
    """One transducer that does what ``second`` does to the output of ``first``. States are pairs, numbered."""
    out, numbers, open_ = {}, {(0, 0): 0}, [(0, 0)]
    while open_:
        a, b = pair = open_.pop()
        for symbol in range(8):
            a_next, between, a_weight = first.get((a, symbol), (a, symbol, 0.0))
            b_next, put_out, b_weight = second.get((b, between), (b, between, 0.0))
            if (a_next, b_next) not in numbers:
                numbers[a_next, b_next] = len(numbers)
                open_.append((a_next, b_next))
            out[numbers[pair], symbol] = numbers[a_next, b_next], put_out, a_weight + b_weight
    return out


GRAMMAR = compose(compose(REPORTED, NEGATED), SCORED)


def clause_weight(symbols: Iterable[int], strengths: Iterable[float]) -> float:
    """Weight of a clause; each symbol's arc counts as much as its word's strength."""
    state, total, strongest = 0, 0.0, 0.0
    for symbol, strength in zip(symbols, strengths, strict=True):
        state, _, weight = GRAMMAR[state, symbol]
        strongest = max(strongest, strength)
        total += weight * (strength if symbol in (INSULT, WEAK_INSULT) else strongest or 1.0)
    return total


class Model(NamedTuple):
    """Hashes of insults (words or stems) in order, their strengths, and a logistic curve over clause weights."""

    insults: np.ndarray
    strengths: np.ndarray
    slope: float = 1.0
    middle: float = 1.0


def _listed() -> dict[int, int]:
    return {int(h): symbol for symbol, text in LISTED.items() for h in words_of([text]).hashes}


_LISTED = _listed()
_BREAK = re.compile(r"[.,;:!?\n]")


def _keys(words: Words) -> Iterator[np.ndarray]:
    """Hashes of each word and of its stems. A stem and a word that read the same are different keys."""
    yield words.hashes
    for length in STEMS:
        stems = words.stems(length)
        yield np.where(stems > 0, stems + np.uint64(length), stems)


def clause_weights(texts: list[str], model: Model) -> np.ndarray:
    """Sum of the weights of each text's clauses."""
    out, words = np.zeros(len(texts)), words_of(texts)
    strength = np.zeros(len(words.hashes))
    for keys in _keys(words) if len(model.insults) else ():
        at = np.minimum(np.searchsorted(model.insults, keys), len(model.insults) - 1)
        strength = np.maximum(strength, np.where(model.insults[at] == keys, model.strengths[at], 0))
    harmful = np.isin(words.hashes, np.array([h for h, symbol in _LISTED.items() if symbol == HARM], dtype=np.uint64))
    own, done = words.text_of(), -1
    for word in np.flatnonzero((strength > 0) | harmful).tolist():
        if word <= done:
            continue
        text = texts[own[word]]
        first, last = words.first[own[word]], words.first[own[word] + 1]
        joined = lambda left: not _BREAK.search(text, words.end[left], words.start[left + 1])
        begin = word
        while begin > first and begin - 1 > done and joined(begin - 1):
            begin -= 1
        done = word
        while done + 1 < last and joined(done):
            done += 1
        clause = range(begin, done + 1)
        symbols = [INSULT if strength[i] > 0 else _LISTED.get(int(words.hashes[i]), OTHER) for i in clause]
        out[own[word]] += clause_weight(symbols, strength[begin : done + 1].tolist())
    return out


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label a word or stem occurs."""
    for block, texts in blocks(batches):
        words, labels = words_of(texts), np.array(block.column("label").to_pylist())
        own = words.text_of().astype(np.uint64)
        for keys in _keys(words):
            order = np.lexsort((own, keys))
            keys, text = keys[order], own[order]
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])]) & (keys > 0) if len(keys) else keys > 0
            for label in (0, 1):
                found, counts = np.unique(keys[new & (labels[text.astype(np.int64)] == label)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), label, np.int32)), pa.array(counts)], ["key", "label", "n"])


def _weigh(model) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(clause_weights(texts, model.value)), block.column("label")], ["weight", "label"])

    return run


def fit(sample: DataFrame) -> Model:
    """Learn insults, and the curve from clause weights to a score, from a bounded table of (text, label)."""
    spark = sample.sparkSession
    sizes = {row.label: row.n for row in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Model(np.zeros(0, np.uint64), np.zeros(0))
    n = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
    counts = sample.mapInArrow(_count_keys, "key long, label int, n long").groupBy("key").agg(n(1).alias("toxic"), n(0).alias("clean"))
    # Evidence of an insult: how much likelier its occurrences are in toxic texts than by chance.
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    chance = F.log((F.col("toxic") + F.col("clean")) / F.col("toxic") * (toxic / (toxic + clean)))
    found = counts.where((F.col("toxic") >= max(4, LEAST_SHARE * toxic)) & (ratio > 2.5) & (-F.col("toxic") * chance > _evidence(toxic, clean)))
    rows = found.select("key", ratio.alias("strength")).orderBy(F.desc("strength"), "key").limit(MOST_INSULTS).toPandas()
    keys, strengths = rows.key.to_numpy(dtype=np.int64).view(np.uint64), np.minimum(rows.strength.to_numpy(dtype=float) / 4, 1.5)
    order = np.argsort(keys)
    model = Model(keys[order], strengths[order])
    weighed = sample.mapInArrow(_weigh(spark.sparkContext.broadcast(model)), "weight double, label int").toPandas().sort_values(["weight", "label"])
    # The middle of the curve separates the classes best, each counting the same.
    is_toxic = weighed.label.to_numpy() == 1
    below = np.concatenate([[0], np.cumsum(is_toxic / toxic - ~is_toxic / clean)])
    values = np.concatenate([[0.0], weighed.weight.to_numpy()])
    ends = np.flatnonzero(np.append(values[1:] > values[:-1], True))
    cut = ends[np.argmin(below[ends])]
    above = values[cut + 1] if cut + 1 < len(values) else values[cut] + 1
    middle = max((values[cut] + above) / 2, 0.05)
    return model._replace(middle=float(middle), slope=float(4 / middle))


def _evidence(toxic: int, clean: int) -> float:
    """Least log-likelihood gain of an insult: more where more words are tried, and less where few labels can show it."""
    return min(9.0, 3.5 * float(np.log((toxic + clean) / toxic)))


def score_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """(doc_id, score) of every document: how likely label ``toxic`` 1 is, from 0 to 1.

    Fitted on up to ``per_class`` labelled documents of each class that are not held out. Only the
    text counts. Null and empty texts have no clauses and score near 0; without labels only listed threats count.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit(labelled_texts(documents, labels, "toxic", per_class).dropDuplicates(["text"]).persist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in blocks(batches):
            weights = clause_weights(texts, model.value)
            scores = 1 / (1 + np.exp(-model.value.slope * (np.minimum(weights, 50) - model.value.middle)))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the class that a limit of one half gives."""
    scores = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
