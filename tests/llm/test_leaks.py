"""Leaked test items against checking every document for every item; all texts are made up."""

import random
import re

import pytest

from snapwright.llm import leaks


def shingle_set(text):
    words = [w.lower() for w in re.findall(r"\w+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("block", [8 << 20, 600])
def test_equals_every_item_in_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(leaks, "BLOCK_BYTES", block)
    draw = random.Random(8)
    prose = lambda n: [draw.choice(["ka", "lo", "mi", "nu", "re"]) + str(draw.randint(0, 99)) for _ in range(n)]
    items = [(i, " ".join(prose(draw.choice([5, 9, 14, 30, 59, 200])))) for i in range(40)]
    docs = []
    for i in range(120):
        words, (_, item) = prose(draw.choice([0, 20, 500, 6000])), draw.choice(items)
        inside = item.upper().split()
        for _ in range(draw.choice([0, 0, 1, 3])):
            inside[draw.randrange(len(inside))] = "edited"
        at = draw.randint(0, len(words))
        docs.append((i, " ".join([*words[:at], *inside[: draw.choice([None, None, 8])], *words[at:]]) + "."))
    docs += [(900, None), (901, ""), (902, "too few")]
    odd = [(90, None), (91, ""), (92, "too few"), items[0], (None, "an item without an id is left out")]
    got = leaks.leaked_items(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int").repartition(3),
        spark.createDataFrame([(*t, 0) for t in [*items, *odd]], "item_id long, text string, doc_id int"),
    )
    want = {}
    for i, text in docs:
        own = shingle_set(text)
        for key, item in items:
            parts = shingle_set(item)
            if len(parts & own) / len(parts) >= 0.8:
                want[i, key] = len(parts & own) / len(parts)
    assert {(r.doc_id, r.item_id): r.containment for r in got.collect()} == pytest.approx(want)
    assert len(want) > 50


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, item_id long, text string"), spark.createDataFrame([(1, 1, "a b c d e f")], "doc_id long, item_id long, text string")
    assert leaks.leaked_items(none, some).collect() == leaks.leaked_items(some, none).collect() == []
    assert leaks.without_leaks(some, none).count() == 1
