"""Near copies against comparing every pair, on texts that the tests make up."""

import random
from collections import Counter

import numpy as np
import pytest

from snapwright.llm import near_copies as module
from snapwright.llm.components import components
from snapwright.llm.near_copies import counted_shingles, near_copies, samples, weighted_jaccard


def shingle_counts(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def jaccard(a, b):
    return sum((a & b).values()) / sum((a | b).values()) if a and b else 0.0


def smallest_of_group(texts, similarity):
    counts, root = {i: shingle_counts(t or "") for i, t in texts}, {i: i for i, _ in texts}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in counts:
        for j in counts:
            if i < j and jaccard(counts[i], counts[j]) >= similarity and find(i) != find(j):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in counts}


@pytest.mark.parametrize("side", [256, 2])
def test_groups_equal_all_pairs(spark, monkeypatch, side):
    monkeypatch.setattr(module, "_SIDE", side)
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    texts = []
    for _ in range(40):
        base = [word() for _ in range(draw.choice([30, 120, 400]))]
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 40]) * len(base) // 120):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += ["one two three", "One  two three", "one two", None, "", "", "..."]
    rows = [(i * 3, t, 0) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int").repartition(4)
    got = {r.doc_id: r.class_id for r in near_copies(docs).collect()}
    assert got == smallest_of_group([r[:2] for r in rows], 0.8)


def test_samples_agree_as_often_as_texts_are_similar():
    draw, shared = np.random.default_rng(1), []
    for _ in range(150):
        ids = np.unique(draw.integers(0, 2**44, 90, dtype=np.uint64))
        a, b = (ids[:60], draw.uniform(0.5, 4, 60)), (ids[20:], draw.uniform(0.5, 4, len(ids) - 20))
        drawn = [samples(np.zeros(len(x[0]), dtype=np.int64), *x)[1][0] for x in (a, b)]
        shared.append((np.mean(drawn[0] == drawn[1]), weighted_jaccard(a, b)))
    rate, similarity = np.mean(shared, axis=0)
    assert rate == pytest.approx(similarity, abs=0.03)


def test_counted_shingles():
    text, ids, counts = counted_shingles(["a b c d e " * 3, "", "one"])
    assert text.tolist() == [0] * 5 + [2] and sorted(counts.tolist()) == [1, 2, 2, 2, 2, 3] and len(set(ids.tolist())) == 6


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)] + [(200, 200), (301, 300)]
    got = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 150)}, 300: 300, 301: 300}


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
