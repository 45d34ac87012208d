"""Phrases against a plain count of every run of words, on texts that the test makes up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from snapwright.llm.phrases import PhraseIndex, collocations


def plain(rows, least, longest, absorbed, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {phrase: n for phrase, n in counts.items() if len(phrase) > 2 and n >= least}
    out = {}
    for (lang, *words), a in frequent.items():
        inside = lambda long: any(list(long[i : i + len(words)]) == words for i in range(1, len(long) - len(words) + 1))
        if any(long[0] == lang and len(long) > len(words) + 1 and 100 * n >= absorbed * a and inside(long) for long, n in frequent.items()):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k], total[lang]))
    return {(lang, i + 1, p.decode(), -a, left, right, n, -score) for lang, own in out.items() for i, (score, a, p, left, right, n) in enumerate(sorted(own)[:top])}


def made_up_rows():
    draw = random.Random(21)
    bits = ["New", "york", "city", "the", "The", "a", "a", "ÉCOLE", "école", "x\x00y", "日本", ".", ",", "\t", "\n", " ", "?!", "\x0b"]
    sets = ["New York City hall", "a a a a a a", "école normale, supérieure", "one two three four five six"]
    rows = [(" ".join(draw.choices(bits, k=30) + draw.choices(sets, k=3)), draw.choice(["en", "fr", None])) for _ in range(300)]
    return [*rows, (None, "en"), ("", None), (" \t", "de"), ("...", "de"), ("the city " * 20_000, "en"), ("lone", "xx"), *[("same text here", "und")] * 50]


@pytest.mark.parametrize("absorbed,top,shard", [(100, 2000, 2_000_000), (70, 5, 300)])
def test_equals_plain_counts(spark, absorbed, top, shard):
    rows = made_up_rows()
    frame = spark.createDataFrame([(text, lang, 1) for text, lang in rows], "text string, lang string, phrase int").repartition(5)
    got = {tuple(row)[:8] for row in collocations(frame, 20, 5, absorbed, top, shard).collect()}
    assert got == plain(rows, 20, 5, absorbed, top)


def test_the_score_compares_with_chance(spark):
    rows = [("north pole", "en")] * 3_000
    row = collocations(spark.createDataFrame(rows, "text string, lang string")).first()
    assert (row.phrase, row.a, row.n, row.score) == ("north pole", 3_000, 6_000, 2_000)


def test_neighbours_are_the_most_frequent_ones(spark):
    rows = [("in new york city", "en")] * 30 + [("in new york today", "en")] * 25 + [("new york", "en")] * 30
    found = {row.phrase: (row.before, row.after) for row in collocations(spark.createDataFrame(rows, "text string, lang string"), 20).collect()}
    assert found["new york"] == ("in", "city")


def test_an_index_grows_to_either_side():
    draw = np.random.default_rng(3)
    ids = np.concatenate([[0], draw.integers(0, 5, 3_000), [0]]).astype(np.int32)
    want = Counter(tuple(run) for run in np.lib.stride_tricks.sliding_window_view(ids, 4).tolist() if 0 not in run)
    index = PhraseIndex(ids, 4)
    for sides in ((0, 0, 0), (1, 1, 1), (0, 1, 0), (1, 0, 0)):
        found = index.single
        for side in sides:
            found = index.grow(found, side)
        assert dict(zip(map(tuple, found.words.tolist()), found.count.tolist(), strict=True)) == want


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
