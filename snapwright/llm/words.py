"""Words and word shingles of many texts at once, as numpy arrays.

A word is a run of letters, marks and digits; case and everything between
words are ignored. Hashes depend on the words alone, so they agree between
processes, runs and machines.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Characters processed together. Bounds a task's memory at about 50 bytes a
#: character; a single longer text is one block of its own.
BLOCK_CHARS = 1_000_000

_PLANES = 0x20000
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


@cache
def _fold_table() -> np.ndarray:
    """Lower-case code point of each word character, 0 for every other character."""
    table = np.zeros(_PLANES, dtype=np.uint32)
    for code in range(_PLANES):
        if unicodedata.category(chr(code))[0] in "LMN":
            lower = chr(code).lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < count:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.inverse, size, 1 << 64))])
        return self.up[:count], self.down[:count]


_CHAR_POWERS = _Powers(_BASE)
_WORD_POWERS = _Powers(_WORD_BASE)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


class Words(NamedTuple):
    """Words of a block of texts, in order.

    ``first[i]:first[i + 1]`` are the words of text i; ``start`` and ``end``
    are character offsets within their own text.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    prefix: np.ndarray
    origin: np.ndarray

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def stems(self, length: int) -> np.ndarray:
        """Hash of the first ``length`` characters of each word; 0 for words not longer than that."""
        _, down = _CHAR_POWERS(len(self.prefix))
        at = self.start + self.origin[self.text_of()]
        longer = self.end - self.start > length
        stop = np.where(longer, at + length, at)
        return np.where(longer, mix((self.prefix[stop] - self.prefix[at]) * down[at]), np.uint64(0))


def words_of(texts: list[str]) -> Words:
    """The words of each text; an empty text has none."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    origin = np.concatenate([[0], np.cumsum(lengths + 1)]).astype(np.int64)
    table = _fold_table()
    folded = table[np.minimum(codes, _PLANES - 1)]
    if len(codes) and codes.max() >= _PLANES:
        folded = np.where(codes >= _PLANES, codes, folded)
    inside = np.concatenate([[False], folded > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    up, down = _CHAR_POWERS(len(codes) + 1)
    prefix = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(folded * up[:-1], out=prefix[1:])
    hashes = mix((prefix[end] - prefix[start]) * down[start])
    first = np.searchsorted(start, origin)
    shift = np.repeat(origin[:-1], np.diff(first))
    return Words(hashes, start - shift, end - shift, first, prefix, origin)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` words within one text, and the word it begins at."""
    count = len(words.hashes)
    up, down = _WORD_POWERS(count + 1)
    prefix = np.zeros(count + 1, dtype=np.uint64)
    np.cumsum(words.hashes * up[:-1], out=prefix[1:])
    last = np.repeat(words.first[1:], np.diff(words.first))
    begin = np.flatnonzero(np.arange(count) + length <= last)
    return mix((prefix[begin + length] - prefix[begin]) * down[begin]), begin


def shingles(words: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the index of the text each belongs to, in text order.

    A text with fewer than ``length`` words, but at least one, has one shingle
    of all its words, so that short texts can equal each other.
    """
    hashes, begin = windows(words, length)
    text = words.text_of()[begin]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        up, _ = _WORD_POWERS(length)
        whole = [mix(np.array([np.sum(words.hashes[words.first[i] : words.first[i + 1]] * up[: counts[i]])]))[0] for i in short]
        text = np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        hashes, text = np.concatenate([hashes, np.array(whole, dtype=np.uint64)])[order], text[order]
    return hashes, text


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches of about BLOCK_CHARS characters, with their texts (null: empty)."""
    for batch in batches:
        texts = [text or "" for text in batch.column(column).to_pylist()]
        begin = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > BLOCK_CHARS:
                yield batch.slice(begin, i - begin), texts[begin:i]
                begin, size = i, 0
            size += len(text) + 1
        if begin < len(texts):
            yield batch.slice(begin), texts[begin:]
