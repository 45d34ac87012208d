"""Repeated passages against marking every 50-word window, on texts that the tests make up."""

import random
import re
from collections import defaultdict

from snapwright.llm.repeats import repeated_passages, without_repeats


def marked_words(texts, length=50):
    """Per (id, earlier): character offsets of the words in windows that occur elsewhere."""
    seen, words = defaultdict(list), {}
    for i, text in sorted(texts):
        words[i] = [(m.start(), m.end(), m[0].lower()) for m in re.finditer(r"\w+", text or "")]
        for at in range(len(words[i]) - length + 1):
            seen[tuple(w[2] for w in words[i][at : at + length])].append((i, at))
    out = defaultdict(set)
    for places in seen.values():
        for place in places if len(places) > 1 else []:
            i, at = place
            out[i, place != places[0]] |= {w[:2] for w in words[i][at : at + length]}
    return out, words


def made_up_texts():
    draw = random.Random(4)
    prose = lambda n: "".join(draw.choices(["ab", "cde", "f", "gh", "ij", "k"], k=draw.randint(1, 4))[0] + str(draw.randint(0, 400)) + draw.choice([" ", ", ", ".\n"]) for _ in range(n))
    passages = [prose(n) for n in (49, 50, 51, 60, 75, 130)]
    texts = [prose(draw.randint(0, 90)) + draw.choice(passages) + prose(draw.randint(0, 90)) + draw.choice([*passages, ""]) for _ in range(60)]
    texts += [None, "", "short", "be " * 200, "x " + "BE " * 120, texts[3], texts[3], "one two " * 80, "two one " * 60]
    return list(enumerate(texts))


def test_equals_marking_every_window(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in reversed(texts)], "doc_id long, text string, id int").repartition(3)
    want, words = marked_words(texts)
    got = defaultdict(set)
    for r in repeated_passages(docs).collect():
        got[r.doc_id, r.earlier] |= {w[:2] for w in words[r.doc_id] if r.begin <= w[0] and w[1] <= r.end}
    both = lambda marks, i: marks.get((i, True), set()) | marks.get((i, False), set())
    for i, _ in texts:
        assert both(got, i) == both(want, i), i
        assert got.get((i, True), set()) <= want.get((i, True), set()), i


def test_each_passage_keeps_a_copy(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in texts], "doc_id long, text string, lang string, n_chars long")
    kept = without_repeats(docs)
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert len(rows) == len(texts)
    left = [(i, r.text) for i, r in rows.items()]
    assert sum(len(re.findall(r"\w+", t or "")) for _, t in left) < 0.75 * sum(len(re.findall(r"\w+", t or "")) for _, t in texts)
    vocabulary = lambda rows: {w.lower() for _, t in rows for w in re.findall(r"\w+", t or "")}
    assert vocabulary(left) == vocabulary(texts)
    assert all(r.n_chars == len(r.text or "") for r in rows.values())


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
