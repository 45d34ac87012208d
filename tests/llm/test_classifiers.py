"""Quality and toxicity on texts that the tests make up, and on held-out labels of the data folder."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapwright.llm import quality, toxicity
from snapwright.llm.toxicity import GRAMMAR, HARM, INSULT, NEGATION, OTHER, REPORT, TARGET, clause_weight
from snapwright.llm.words import words_of


def weight(*symbols):
    return clause_weight(symbols, [1.0] * len(symbols))


def test_grammar_weighs_clauses():
    assert weight(TARGET, OTHER, INSULT) > weight(INSULT) > weight(REPORT, OTHER, INSULT) > 0
    assert weight(NEGATION, OTHER, INSULT) < weight(INSULT)
    assert weight(NEGATION, OTHER, OTHER, OTHER, INSULT) == weight(INSULT)
    assert weight(HARM, TARGET) > weight(HARM) == weight(TARGET) == 0
    assert all((state, symbol) in GRAMMAR for state, _, _ in GRAMMAR.values() for symbol in range(8))


def test_reported_speech_reaches_to_the_end_of_its_clause():
    insult = words_of(["scoundrel"]).hashes
    model = toxicity.Model(insult, np.ones(1))
    texts = ["he said " + "so " * gap + "scoundrel" for gap in (0, 10, 12, 5000)] + ["he said. " + "so " * 12 + "scoundrel"]
    assert toxicity.clause_weights(texts, model).tolist() == [0.4] * 4 + [1.0]


@pytest.mark.parametrize("score, label, least", [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, score, label, least):
    folder = f"{data_root}/sf0.1"
    scores = score(spark, folder)
    rows = scores.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    by_class = {r[label]: r.right for r in rows.groupBy(label).agg(F.avg((F.col(label) == F.col("predicted")).cast("int")).alias("right")).collect()}
    assert sum(by_class.values()) / 2 > least - 0.02


@pytest.mark.parametrize("score, label", [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_odd_rows_and_missing_labels(spark, score, label):
    draw = random.Random(2)
    docs = [(i, " ".join(draw.choices(["one", "two", "three", "bad"], k=20)), 0.5) for i in range(40)] + [(90, None, 1.0), (91, "", 1.0), (92, "?!", 1.0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(30)] + [(90, None, None), (91, 1, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.where("doc_id < 0")):
        rows = score(docs, known).collect()
        assert len(rows) == 43 and all(0 <= r.score <= 1 for r in rows)
    assert score(docs.where("doc_id < 0"), labels).collect() == []
