"""Byte-pair encoding against the tokenizer library itself, on texts that the test makes up."""

import hashlib
import os
import random

import pytest

from snapwright.llm.subwords import SubwordCodec, encode_digests

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def made_up_texts():
    draw = random.Random(11)
    bits = ["word", "Zürich", "'s", "DON'T", "12", "...", "!?", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "​", "日本語",
            "👍🏽", "<|endoftext|>", "<|startoftext|>", "<|", "é", "é", "ΑΣ", "İ", "ﬁ", "½", "̀", "internationalization", "_", "\x00"]
    return ["", " ", "\n\n", "a", *("".join(draw.choices(bits, k=draw.randint(1, 60))) for _ in range(500))]


def test_ids_and_decoded_text_equal_the_library(library):
    codec = SubwordCodec(FILE)
    for text in made_up_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids, text
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_european_letters_equal_the_library(library):
    codec, draw = SubwordCodec(FILE), random.Random(14)
    letters = [*map(chr, range(0x530)), *map(chr, range(0x1E00, 0x2070)), *map(chr, range(0x20A0, 0x20B1))]
    for text in [*letters, *("".join(draw.choices(letters, k=9)) for _ in range(5_000))]:
        assert codec.encode(text) == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_long_words_equal_the_library(library):
    draw = random.Random(12)
    for length in (254, 255, 256, 257, 5_000):
        word = "".join(draw.choices("etaoinshr", k=length))
        assert SubwordCodec(FILE).encode(word) == library.encode(word, add_special_tokens=False).ids
    word = "a" * 20_001
    assert SubwordCodec(FILE).encode(word) == library.encode(word, add_special_tokens=False).ids


def test_files_of_another_kind_are_refused():
    with pytest.raises(ValueError):
        SubwordCodec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_digests_of_a_table(spark, library):
    texts = [None, "", "one", "one", " ".join(made_up_texts()), "long " * 30_000]
    docs = spark.createDataFrame([(i, text, "extra") for i, text in enumerate(texts)], "doc_id long, text string, id string")
    got = {row.doc_id: tuple(row)[1:] for row in encode_digests(docs, FILE).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    assert encode_digests(docs.limit(0), FILE).collect() == []
