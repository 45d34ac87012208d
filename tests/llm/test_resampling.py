"""Resampling against a plain reading of its definition, on texts that the test makes up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from snapwright.llm.resampling import resample


def plain(docs, target, share, least, longest, buckets, seed):
    def found(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    corpus = Counter(b for _, text in docs for b in found(text)[1])
    wanted = Counter(b for text in target for b in found(text)[1])
    total, aimed = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (total + buckets) / ((corpus[b] + 1) * (aimed + buckets))))
    out, scores = {}, []
    for key, text in docs:
        words, own = found(text)
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = [len(own), weight, score, None]
        if words >= least:
            scores.append((-score, key))
    for rank, (_, key) in enumerate(sorted(scores)[: int(len(scores) * share)], 1):
        out[key][3] = rank
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_the_plain_definition(spark, longest):
    draw = random.Random(13)
    bits = ["apple", "Pear", "zürich", "ÄB", "x1", "日本", "the", "THE", "-", "\n", "\x00", "'", "é"]
    docs = [(i, " ".join(draw.choices(bits, k=draw.randint(0, 40)))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "apple " * 50_000), (1003, docs[5][1]), (1004, docs[5][1]), (-7, docs[5][1])]
    target = ["apple pear", None, "", "The the apple"]
    frame = spark.createDataFrame([(k, t, "extra") for k, t in docs], "doc_id long, text string, weight string").repartition(7)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in resample(frame, aim, 0.25, 10, longest, 97, 5).collect()}
    assert got == plain(docs, target, 0.25, 10, longest, 97, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resample(docs, docs).collect() == []
    assert [(r.doc_id, r.n_features, r["rank"]) for r in resample(some, docs).collect()] == [(1, 2, None)]
