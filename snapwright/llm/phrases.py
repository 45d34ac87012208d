"""Set phrases: runs of words that occur together far more often than chance would have it.

Each task indexes its texts in shards of one language. A shard's word ids get a
depth-limited FM-index in both directions: a phrase is an interval in each, and
grows by a word on either side by a look at the neighbouring words of its
occurrences. That lists all phrases of a shard with their counts, which are then
added up over the shards.

A phrase can't be frequent unless all its words and pairs of neighbours are.
These are counted first, and the index gets only text that holds frequent pairs.
What is frequent is told to the tasks as a bitmap of fixed size. Where it is full
it lets more text through, which costs time but changes no count.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwright.llm.words import blocks
from snapwright.session import run_dir

#: A word, or the end of a piece of text that phrases don't cross.
_PART = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]+")
_ENDS = frozenset(b".,;:!?\n\x0b\x0c\r")
#: Words that a task holds before it counts them.
SHARD_WORDS = 1_000_000
#: Bits of the bitmap of frequent words or pairs, 16 MB; a prime spreads the keys.
_BITS = 134_217_689

_COUNTS = "lang string, phrase string, n long"


class Shard(NamedTuple):
    """Texts of one language as word ids; 0 ends a piece, word i of ``words`` has id i + 1."""

    lang: str
    words: list[bytes]
    ids: np.ndarray


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[Shard]:
    open_: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}
    held = 0
    for block, texts in blocks(batches):
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(block.column("lang").to_pylist(), texts, strict=True):
            by_lang.setdefault(lang, []).append(text.encode())
        for lang, own in by_lang.items():
            vocabulary, ids = open_.setdefault(lang, ({}, []))
            parts = _PART.findall(b"\n".join([*own, b""]).lower())
            for part in set(parts) - vocabulary.keys():
                vocabulary[part] = 0 if part[0] in _ENDS else len(vocabulary) + 1
            ids.append(np.fromiter(map(vocabulary.__getitem__, parts), np.int32, len(parts)))
            held += len(parts)
        if held >= most:
            yield from map(_closed, open_, open_.values())
            open_, held = {}, 0
    yield from map(_closed, open_, open_.values())


def _closed(lang: str, content: tuple[dict[bytes, int], list[np.ndarray]]) -> Shard:
    vocabulary, ids = content
    # The ends of pieces took numbers too; without them the words are numbered without gaps.
    words = [word for word, number in vocabulary.items() if number]
    dense = np.zeros(len(vocabulary) + 1, np.int32)
    dense[[vocabulary[word] for word in words]] = np.arange(1, len(words) + 1)
    return Shard(lang, words, dense[np.concatenate([[0], *ids])])


class Phrases(NamedTuple):
    """Phrases of one length: their words, their count, and where their interval begins in the index of each direction."""

    words: np.ndarray
    count: np.ndarray
    begin: tuple[np.ndarray, np.ndarray]


class PhraseIndex:
    """FM-index of word ids in both directions, sorted by as many words as a phrase can have.

    Side 0 sorts the places of the text by the words that follow, and knows the word before each; side 1 is the same for
    the text read backwards. The ids start and end with 0.
    """

    def __init__(self, ids: np.ndarray, longest: int) -> None:
        self._kinds = int(ids.max()) + 1
        self._sides = [self._side(text, longest) for text in (ids, ids[::-1])]
        count = np.bincount(ids, minlength=self._kinds)
        begin = np.cumsum(count) - count
        words = np.flatnonzero(count[1:]) + 1
        self.single = Phrases(words[:, None].astype(np.int32), count[words], (begin[words], begin[words]))

    @staticmethod
    def _side(ids: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """The word before each sorted place, and the sorted place that this word begins at."""
        rank, known = ids.astype(np.int64), 1
        while known < longest:
            following = np.concatenate([rank[known:], np.zeros(min(known, len(rank)), np.int64)])
            rank = np.unique(rank * (rank.max() + 1) + following, return_inverse=True)[1]
            known *= 2
        before = ids[np.argsort(rank, kind="stable") - 1]
        step = np.empty(len(ids), np.int32)
        step[np.argsort(before, kind="stable")] = np.arange(len(ids), dtype=np.int32)
        return before, step

    def grow(self, phrases: Phrases, side: int) -> Phrases:
        """All phrases that are one word longer, at the front (side 0) or at the back (side 1)."""
        neighbour, step = self._sides[side]
        owner = np.repeat(np.arange(len(phrases.count)), phrases.count)
        start = np.cumsum(phrases.count) - phrases.count
        place = phrases.begin[side][owner] + np.arange(len(owner)) - start[owner]
        key = owner * self._kinds + neighbour[place]
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        count = np.diff(np.append(first, len(key)))
        owner, word = np.divmod(key[first], self._kinds)
        # The other side sorts the same occurrences by the new word.
        begin = [step[place[order[first]]], phrases.begin[1 - side][owner] + first - start[owner]]
        kept = word > 0
        owner, word, count = owner[kept], word[kept].astype(np.int32)[:, None], count[kept]
        old = phrases.words[owner]
        words = np.hstack([old, word] if side else [word, old])
        return Phrases(words, count, (begin[side][kept], begin[1 - side][kept]))

    def phrases(self, longest: int) -> Iterator[Phrases]:
        """All phrases of 2 to ``longest`` words, by length; they grow at the back and at the front in turn."""
        found = self.single
        for length in range(2, longest + 1):
            found = self.grow(found, 1 - length % 2)
            yield found


def _checksums(shard: Shard) -> np.ndarray:
    """A checksum of each word and its language, by id."""
    start = zlib.crc32(shard.lang.encode() + b"\0")
    return np.fromiter(chain([0], (zlib.crc32(word, start) for word in shard.words)), np.int64, len(shard.words) + 1)


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys % _BITS
    return (bitmap[place >> 6] >> (place & 63)) & 1 > 0


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of the column ``key``; the driver gets at most its fixed size."""
    place = F.pmod("key", F.lit(_BITS))
    one = F.expr(f"shiftleft(1L, cast(pmod(key, {_BITS}) % 64 as int))")
    cells = keys.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(_BITS // 64 + 1, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _frequent_pairs(shard: Shard, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose word and next word are both frequent, and a key of each such pair."""
    checksums = _checksums(shard)
    frequent = _marked(words, checksums)
    frequent[0] = False
    known = frequent[shard.ids]
    place = np.flatnonzero(known[:-1] & known[1:])
    own = checksums[shard.ids]
    return place, (own[place] << 32) ^ own[place + 1]


def _count(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases, pa.array(counts, pa.int64())], ["lang", "phrase", "n"])


def _count_words(shard: Shard) -> Iterator[pa.RecordBatch]:
    yield _count(shard.lang, pa.array(shard.words, pa.string()), np.bincount(shard.ids, minlength=len(shard.words) + 1)[1:])


def _count_pairs(words) -> Callable[[Shard], Iterator[pa.RecordBatch]]:
    def run(shard: Shard) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(_frequent_pairs(shard, words.value)[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts, pa.int64())], ["key", "n"])

    return run


def _count_phrases(words, pairs, longest: int) -> Callable[[Shard], Iterator[pa.RecordBatch]]:
    def run(shard: Shard) -> Iterator[pa.RecordBatch]:
        place, keys = _frequent_pairs(shard, words.value)
        joined = np.zeros(len(shard.ids) + 1, bool)
        joined[place[_marked(pairs.value, keys)] + 1] = True  # word i belongs together with word i - 1
        kept = np.flatnonzero(joined[1:] | joined[:-1])
        # A piece ends wherever a pair is rare.
        ends = np.flatnonzero(~joined[kept])
        ids = np.append(np.insert(shard.ids[kept], ends, 0), np.int32(0))
        if len(kept):
            text = pa.array([b"", *shard.words], pa.string())
            for found in PhraseIndex(ids, longest).phrases(longest):
                yield _count(shard.lang, pc.binary_join_element_wise(*(text.take(pa.array(column)) for column in found.words.T), " "), found.count)

    return run


def _by_shard(count: Callable[[Shard], Iterator[pa.RecordBatch]], most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, most):
            yield from count(shard)

    return run


def _words_of(phrase: Column, begin: Column | int, count: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), begin, count), " ")


def phrase_counts(texts: DataFrame, least: int = 100, longest: int = 5, shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """(counts of all words, counts of the phrases of 2 to ``longest`` words that occur ``least`` times), each lang, phrase, n.

    Texts are lower-cased (A-Z only) and cut at ``.,;:!?`` and line ends; words lie between spaces and tabs.
    A null text has no words, a null language is ``und``. Overlapping occurrences all count.
    """
    spark = texts.sparkSession
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    count = lambda how, schema, *keys: texts.mapInArrow(_by_shard(how, shard_words), schema).groupBy(*keys).agg(F.sum("n").alias("n"))
    stored = []
    frequent = F.col("n") >= least

    def store(counts: DataFrame) -> DataFrame:
        stored.append(run_dir(spark, "phrase-counts"))
        counts.write.parquet(stored[-1])
        return spark.read.parquet(stored[-1])

    words = store(count(_count_words, _COUNTS, "lang", "phrase"))
    key = F.crc32(F.concat("lang", F.lit("\0"), "phrase").cast("binary"))
    word_map = spark.sparkContext.broadcast(_bitmap(words.where(frequent).select(key.alias("key"))))
    pair_map = spark.sparkContext.broadcast(_bitmap(count(_count_pairs(word_map), "key long, n long", "key").where(frequent)))
    return words, store(count(_count_phrases(word_map, pair_map, longest), _COUNTS, "lang", "phrase").where(frequent))


def collocations(texts: DataFrame, least: int = 100, longest: int = 5, absorbed: int = 100, top: int | None = 2000, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The phrases of each language that stand out most: (lang, rank, phrase, a, l, r, n, score, before, after).

    Of a phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times among ``n`` words, the score is
    the thousandfold ratio of ``a`` to what chance would give, at the cut where it is lowest. A phrase is left out if
    a longer frequent one has ``absorbed`` percent of its occurrences. ``before`` and ``after`` are the words that
    precede and follow it most often in a frequent phrase, null if there is none. ``top`` bounds the rows of each language.
    """
    words, phrases = phrase_counts(texts.select("lang", "text"), least, longest, shard_words)
    total = words.groupBy("lang").agg(F.sum("n").alias("total"))
    size = F.size(F.split("phrase", " "))
    # A phrase within a longer one lies within one that is a word longer, which is at least as frequent.
    both = F.array(
        F.struct(_words_of(F.col("phrase"), 1, size - 1).alias("phrase"), F.lit(None).cast("string").alias("before"), F.substring_index("phrase", " ", -1).alias("after")),
        F.struct(_words_of(F.col("phrase"), 2, size - 1).alias("phrase"), F.substring_index("phrase", " ", 1).alias("before"), F.lit(None).cast("string").alias("after")),
    )
    longer = phrases.where(size > 2).select("lang", "n", F.explode(both).alias("within")).select("lang", "n", "within.*")
    around = longer.groupBy("lang", "phrase").agg(
        F.max("n").alias("most"), *(F.max(F.when(F.col(side).isNotNull(), F.struct("n", side)))[side].alias(side) for side in ("before", "after"))
    )
    alone = F.col("most").isNull() | (100 * F.col("most") < absorbed * F.col("n"))
    found = phrases.join(around, ["lang", "phrase"], "left").where(alone).drop("most").withColumnRenamed("n", "a")

    parts = words.where(F.col("n") >= least).union(phrases)
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"first": _words_of(F.col("phrase"), 1, F.col("k")), "rest": _words_of(F.col("phrase"), F.col("k") + 1, size - F.col("k"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    whole = lambda *factors: " * ".join(f"cast({factor} as decimal(18, 0))" for factor in factors)
    cuts = cuts.join(F.broadcast(total), "lang").withColumn("score", F.expr(f"({whole('1000 * a', 'total')}) div ({whole('l', 'r')})"))
    lowest = cuts.groupBy("lang", "phrase", "a", "before", "after").agg(F.min(F.struct("score", "k", "l", "r", "total")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    ranked = lowest.withColumn("rank", F.row_number().over(order).cast("long"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score", "before", "after")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases that stand out most in each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
