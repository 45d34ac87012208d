"""Byte-pair encoding and decoding of whole texts with a word-based tokenizer file.

A word's parts lie side by side in an array, with the rank of each adjacent pair
in another. The pair with the lowest rank is merged: the boundary between its
parts goes, and the ranks next to it are looked up again, until no pair has a
rank. Many words of one length take each step together. Very long words keep
their pairs in a heap instead, since a scan for every merge would take too long.

Normalising and splitting follow the tokenizer file. Each distinct word is encoded
once by a worker, which remembers it.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.llm.words import blocks

#: Latin, Greek and Cyrillic letters, accents and punctuation: no new Unicode version changes these.
_EUROPEAN = re.compile("[\x00-\u052f\u1e00-\u206f\u20a0-\u20b0]*")
_PLAIN = re.compile("[!-~]*")
#: Parts of a word from which on a heap finds the next pair.
_LONG = 256
#: Parts that are merged together in one array.
_CELLS = 1 << 16
#: Entries of a worker's table of known words; it is emptied when full.
_KNOWN = 600_000
_NO_RANK = np.int32(2**31 - 1)
_ENCODED = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _with_classes(pattern: str) -> re.Pattern:
    """The pattern for European text, with its character properties spelt out, which is faster."""
    european = [letter for letter in map(chr, range(0x20B1)) if _EUROPEAN.fullmatch(letter)]
    letters = sorted({*european, *"".join(european).lower()})
    for name in (r"\s", r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(name, "".join(re.escape(letter) for letter in letters if regex.match(name, letter)))
    return re.compile(pattern)


def _byte_letters() -> list[str]:
    """The character that stands for each byte: itself if it is printable Latin-1, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(free)) for byte in range(256)]


class SubwordCodec:
    """Encodes and decodes as the ``tokenizers`` library does, for BPE files with a word-end suffix and no decoder."""

    def __init__(self, file: str) -> None:
        from tokenizers import Tokenizer

        with open(file, encoding="utf-8") as source:
            config = json.load(source)
        model, added = config["model"], config["added_tokens"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or config["decoder"] or config["post_processor"]:
            raise ValueError(f"{file} is not a word-based BPE file without decoder")
        if any(token["normalized"] or token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
            raise ValueError(f"{file} has added tokens that depend on the text around them")
        split, spelling = config["pre_tokenizer"]["pretokenizers"]
        if (split["type"], split["behavior"], split["invert"], spelling["type"]) != ("Split", "Removed", True, "ByteLevel"):
            raise ValueError(f"{file} does not split texts by a pattern of words")
        library = Tokenizer.from_file(file)
        self._normalize = library.normalizer.normalize_str
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self._pattern = regex.compile(split["pattern"]["Regex"])
        self._european_pattern = _with_classes(split["pattern"]["Regex"])
        self._added = {token["content"]: token["id"] for token in added}
        self._added_pattern = re.compile("|".join(f"({re.escape(content)})" for content in self._added) or r"(?!)")
        self.tokens = {number: token for token, number in (vocabulary | self._added).items()}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        left, right, merged = (np.array([vocabulary[text] for text in texts], np.int64) for texts in zip(*((a, b, a + b) for a, b in pairs), strict=True))
        self._width = max(self.tokens) + 1
        keys = left * self._width + right
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._byte_letters = _byte_letters()
        letters = [text for text in vocabulary if len(text) == 1]
        self._letters, self._last_letters = (np.zeros(max(map(ord, letters)) + 1, np.int32) for _ in range(2))
        for letter in letters:
            self._letters[ord(letter)], self._last_letters[ord(letter)] = vocabulary[letter], vocabulary[letter + suffix]
        self._keys, self._merged = keys[self._order], merged.astype(np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of parts; ``_NO_RANK`` where they don't merge. Parts of -1 merge with nothing."""
        keys = left.astype(np.int64) * self._width + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (right >= 0), self._order[at], _NO_RANK)

    def _merge(self, parts: np.ndarray) -> list[list[int]]:
        """Merge the parts of many words, a row each, padded with -1."""
        out: list[list[int]] = [[]] * len(parts)
        row = np.arange(len(parts))
        ranks = np.full(parts.shape, _NO_RANK)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        while len(row):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(row)), at]
            ended = lowest == _NO_RANK
            if ended.any():
                own = parts[ended]
                for i, ids, count in zip(row[ended].tolist(), own.tolist(), (own >= 0).sum(axis=1).tolist(), strict=True):
                    out[i] = ids[:count]
                row, parts, ranks, at, lowest = (values[~ended] for values in (row, parts, ranks, at, lowest))
            each, last = np.arange(len(row)), parts.shape[1] - 1
            parts[each, at] = self._merged[lowest]
            # Every word loses one boundary, so all rows stay equally long.
            kept = np.ones(parts.shape, bool)
            kept[each, at + 1] = False
            parts, ranks = (values[kept].reshape(len(row), last) for values in (parts, ranks))
            for left in (at - 1, at):
                fits = np.flatnonzero((left >= 0) & (left + 1 < last))
                ranks[fits, left[fits]] = self._ranks(parts[fits, left[fits]], parts[fits, left[fits] + 1])
            ranks[each[at + 1 == last], at[at + 1 == last]] = _NO_RANK
        return out

    def _merge_long(self, parts: list[int]) -> list[int]:
        """Merge the parts of one very long word: pairs wait in a heap, by rank and place."""
        ranks = dict(zip(self._keys.tolist(), self._order.tolist(), strict=True))
        before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        rank_at = lambda i: ranks.get(parts[i] * self._width + parts[after[i]]) if after[i] >= 0 else None
        heap = [(rank, i) for i in range(len(parts)) if (rank := rank_at(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if parts[i] < 0 or rank_at(i) != rank:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = int(self._merged[rank]), -1, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (rank := rank_at(k)) is not None:
                    heapq.heappush(heap, (rank, k))
        return [part for part in parts if part >= 0]

    def _encode_distinct(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of each distinct word, given in the characters of the vocabulary."""
        known, begin = {}, 0
        words = sorted(words, key=len)
        while begin < len(words):
            # Words of about one length share an array.
            end, width = begin + 1, len(words[begin])
            while end < len(words) and len(words[end]) <= width + 1 and (end - begin) * width < _CELLS:
                end += 1
            own = words[begin:end]
            sizes = np.fromiter(map(len, own), np.int64, len(own))
            letters = np.frombuffer("".join(own).encode("utf-32-le"), "<u4")
            parts = np.full((len(own), sizes.max()), -1, np.int32)
            parts[np.arange(parts.shape[1]) < sizes[:, None]] = self._letters[letters]
            parts[np.arange(len(own)), sizes - 1] = self._last_letters[letters[np.cumsum(sizes) - 1]]
            known.update(zip(own, self._merge(parts) if width < _LONG else [self._merge_long(row[:size]) for row, size in zip(parts.tolist(), sizes)], strict=True))
            begin = end
        return known

    def words(self, text: str) -> list[str]:
        """The normalised words of a text and its added tokens, in order."""
        found: list[str] = []
        for part in self._added_pattern.split(text) if any(map(text.__contains__, self._added)) else [text]:
            if part in self._added:
                found.append(part)
            elif part and _EUROPEAN.fullmatch(part):
                # The library lower-cases letter by letter, also a capital sigma at a word's end.
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3")
                found += self._european_pattern.findall(plain.lower())
            elif part:
                found += self._pattern.findall(self._normalize(part))
        return found

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word or added token."""
        # The vocabulary has a character for every byte; a word of printable ASCII stands for itself.
        spelt = [word if _PLAIN.fullmatch(word) else "".join(map(self._byte_letters.__getitem__, word.encode())) for word in words]
        ids = self._encode_distinct(list(set(spelt)))
        return [[self._added[word]] if word in self._added else ids[own] for word, own in zip(words, spelt, strict=True)]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without added begin or end tokens."""
        return [number for ids in self.encode_words(self.words(text)) for number in ids]

    def decode(self, ids: list[int]) -> str:
        """Tokens joined by one space, special ones included."""
        return " ".join(map(self.tokens.__getitem__, ids))


@cache
def _known(file: str) -> tuple[SubwordCodec, dict[str, str], dict[str, str]]:
    """A worker's codec, with the ids and the decoded text of the words it has met, for all its tasks."""
    return SubwordCodec(file), {}, {}


def _digests(file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in blocks(batches):
            codec, numbers, decoded = _known(file)
            if len(numbers) > _KNOWN:
                numbers.clear()
                decoded.clear()
            words = [codec.words(text) for text in texts]
            new = [word for word in set().union(*words) if word not in numbers]
            for word, ids in zip(new, codec.encode_words(new), strict=True):
                numbers[word], decoded[word] = " ".join(map(str, ids)), codec.decode(ids)
            rows = []
            for own in words:
                ids, text = (" ".join(map(known.__getitem__, own)) for known in (numbers, decoded))
                rows.append((ids.count(" ") + bool(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (ids, text))))
            counts, *hashes = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(counts, pa.int64()), *map(pa.array, hashes)], ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            )

    return run


def encode_digests(texts: DataFrame, tokenizer_file: str, id_column: str = "doc_id") -> DataFrame:
    """Encode and decode the column ``text``: (id column, n_tokens, ids_sha256, decoded_sha256).

    The digests are those of the decimal ids joined by one space, and of the decoded text. A null text
    counts as empty and has no token. Ids are integers; other columns are ignored. Every executor must be
    able to read ``tokenizer_file``.
    """
    rows = texts.select(F.col(id_column).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(_digests(tokenizer_file), _ENCODED).withColumnRenamed("id", id_column)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and decoded text, with ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_digests(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
