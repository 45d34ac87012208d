"""Token counts against the tokenizer library itself, on texts that the test makes up."""

import os
import random

import pytest

from snapwright.llm.tokens import count_tokens, has_stable_boundaries, token_counter

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_counts(file, texts):
    from tokenizers import Tokenizer

    return [len(e.ids) for e in Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)]


def made_up_texts():
    draw = random.Random(5)
    bits = ["word", "Zürich", "'s", "don't", "12", "...", "!?", " ", "  ", "\n", "\r\n", "\t", " ", "　", "\x1c", "​", "日本語", "👍🏽", "<|endoftext|>", "é"]
    return ["", " ", "\n\n", "a", *("".join(draw.choices(bits, k=draw.randint(1, 80))) for _ in range(300))]


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_library(name):
    texts = made_up_texts()
    assert token_counter(tokenizer_file(name))(texts) == library_counts(tokenizer_file(name), texts)


def test_stable_boundaries_need_a_byte_level_tokenizer():
    assert has_stable_boundaries(tokenizer_file(FILES[0]))
    assert not has_stable_boundaries(tokenizer_file(FILES[1]))


def test_long_texts_splice_and_widen(spark):
    draw = random.Random(6)
    texts = [
        None,
        "",
        " ".join(draw.choices(["alpha", "beta's", "12.5", "\n", "ñandú", "<|endoftext|>", "  "], k=900)),
        "x" * 700 + " tail",  # no boundary in the first overlaps
        "unbroken" * 150,
        "short one",
    ]
    rows = [(i, text, "extra") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer_file(FILES[0]), chunk_chars=100, overlap_chars=20).collect()}
    whole = [text or "" for text in texts]
    assert got == {i: (len(text.encode()), n) for i, (text, n) in enumerate(zip(whole, library_counts(tokenizer_file(FILES[0]), whole), strict=True))}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, tokenizer_file(FILES[0])).collect() == []
