"""Source mixing: targets against step-by-step sharing, and copies against their bounds."""

import random
from collections import defaultdict

import pytest

from snapwright.llm.mixture import mix, source_targets


def shared_out(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by handing the excess back until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while open_ and left > 1e-9:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def test_targets_equal_repeated_sharing(spark):
    for seed in range(4):
        draw = random.Random(seed)
        sizes = {s: draw.choice([0, 3, 50, 1000, 20000]) + 1 for s in [None, "", "B", "a", "é", "z", "zz"]}
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(frame).collect()}
        assert got == pytest.approx(shared_out(sizes))


def test_sources_come_near_their_targets(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice(["a", "a", "a", "a", "b", "c", None]), "w " * draw.choice([1, 5, 5, 30, 200]), "x") for i in range(2000)]
    rows += [(5000 + i, "a", "same text here", "x") for i in range(1500)] + [(9000, "b", None, "x"), (9001, "empty", "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    got = {r.doc_id: r for r in mix(docs).collect()}
    assert {r.doc_id: r for r in mix(docs.repartition(7)).collect()} == got
    assert len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for i, source, text, _ in rows:
        assert got[i].size == len((text or "").split()) and 0 <= got[i].copies <= 2
        taken[source] += got[i].size * got[i].copies
        target[source] = got[i].target
    for source in target:
        assert abs(taken[source] - target[source]) <= 200


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
