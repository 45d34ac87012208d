"""Near-duplicate texts by improved consistent weighted sampling.

A text is its five-word shingles, each weighted by how often it occurs there and
how rare it is among all texts (TF-IDF). Samples that two texts share with a
probability equal to their weighted Jaccard similarity are banded into buckets,
and texts that meet in a bucket are compared exactly.

Equal texts count once. In a bucket, texts are first compared with a few leaders in turn;
only texts that this leaves in different groups are compared with each other. So a large group of
copies costs a comparison per copy, not per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.llm.components import components
from snapwright.llm.words import blocks, mix, shingles, words_of
from snapwright.session import run_dir

BANDS, ROWS = 8, 3
#: Document frequencies are counted by slots of shingle hashes, so that they take the same room for any corpus.
SLOTS = 1 << 14
#: Shingles in fewer than this share of all texts weigh the same, so that a
#: large group of copies does not make its own text common.
COMMON = 0.35
_ROUNDS = 2
#: Texts of one bucket that are compared side by side.
_SIDE = 256
_SPREAD = 16
#: Bits of the filter that keeps texts without a partner out of the shuffle: 8 MB for any corpus.
_FILTER_BITS = 1 << 26
_BITMAP = 1 << 15
_ID = np.uint64((1 << 44) - 1)
_SIGNED = "id long, digest long, check long, bands array<long>"


def counted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, shingle id, occurrences) of the distinct shingles of each text, in order."""
    hashes, text = shingles(words_of(texts))
    keys = (text.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20))
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    counts = np.diff(np.append(first, len(keys)))
    return (keys[first] >> np.uint64(44)).astype(np.int64), keys[first] & _ID, counts


def _slots(shingle_ids: np.ndarray) -> np.ndarray:
    return (shingle_ids & np.uint64(SLOTS - 1)).astype(np.int64)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, dtype=np.int64)
    for _, texts in blocks(batches):
        total += np.bincount(_slots(counted_shingles(texts)[1]), minlength=SLOTS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by slot, counted over all texts."""
    total = texts.count()
    weights = np.full(SLOTS, math.log1p(1 / COMMON))
    for slot, n in texts.select("text").mapInArrow(_count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        weights[slot] = math.log1p(1 / min(1, max(n / total, COMMON)))
    return weights


_LOGS = -np.log((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


def samples(text: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Consistent weighted samples: (texts with shingles, one row of BANDS * ROWS samples for each).

    ``text`` is sorted. For each sample a shingle draws r, c ~ Gamma(2, 1) and b ~ U(0, 1) from its hash
    and sets t = floor(ln(weight) / r + b); the smallest ln(c) - r (t - b + 1) wins with its t.
    """
    begin = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(begin, len(text)))
    out = np.zeros((len(begin), BANDS * ROWS), dtype=np.uint64)
    log_weight = np.log(weights).astype(np.float32)
    for k in range(BANDS * ROWS if len(begin) else 0):
        draws = mix(ids + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64))
        u = draws.view(np.uint16).reshape(-1, 4)
        r = _LOGS[u[:, 0]] + _LOGS[u[:, 1]]
        b = ((draws * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(40)).astype(np.float32) * np.float32(2**-24)
        t = np.floor(log_weight / r + b)
        rank = np.log(_LOGS[u[:, 2]] + _LOGS[u[:, 3]]) - r * (t - b + 1)
        ties = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, begin), sizes))
        won = ties[np.searchsorted(ties, begin)]
        out[:, k] = mix(ids[won] ^ (t[won].astype(np.int64).astype(np.uint64) << np.uint64(44)))
    return text[begin], out


def _sign(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_slot = weights.value
        mark = np.uint64(0xA0761D6478BD642F)
        for block, texts in blocks(batches):
            text, ids, counts = counted_shingles(texts)
            signed, drawn = samples(text, ids, counts * by_slot[_slots(ids)])
            bands = np.zeros((len(signed), BANDS), dtype=np.uint64)
            for row in range(ROWS):
                bands = mix(bands * mark + drawn[:, row::ROWS])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            # Two sums over the shingles and their counts tell equal texts.
            begin = np.searchsorted(text, signed)
            totals = [np.add.reduceat(mix(ids * odd + counts.astype(np.uint64)), begin) if len(begin) else ids for odd in (np.uint64(3), mark)]
            offsets = pa.array(np.arange(0, len(signed) * BANDS + 1, BANDS), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(signed)), *(pa.array(t.view(np.int64)) for t in totals), pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64)))],
                ["id", "digest", "check", "bands"],
            )

    return run


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two texts given as (sorted shingle ids, weights)."""
    at = np.minimum(np.searchsorted(a[0], b[0]), len(a[0]) - 1)
    both = a[0][at] == b[0]
    shared = np.minimum(a[1][at[both]], b[1][both]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def _compare(weights, similarity: float):
    """Compare each text with the leader that comes before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_slot, lead = weights.value, None
        for block, texts in blocks(batches):
            text, ids, counts = counted_shingles(texts)
            first = np.searchsorted(text, np.arange(len(texts) + 1))
            links = []
            for i, (leader, own) in enumerate(zip(block.column("leader").to_pylist(), block.column("id").to_pylist(), strict=True)):
                part = slice(first[i], first[i + 1])
                shape = ids[part], counts[part] * by_slot[_slots(ids[part])]
                if leader == own:
                    lead = shape
                elif weighted_jaccard(lead, shape) >= similarity - 1e-9:  # sums of weights are rounded
                    links.append((leader, own))
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return run


def _linked(pairs: DataFrame, texts: DataFrame, weights, similarity: float) -> DataFrame:
    """Those of the distinct pairs (leader, id) whose texts are similar enough, as (a, b)."""
    slot = F.pmod(F.xxhash64("id"), F.lit(_SPREAD)).cast("int")
    pairs = pairs.withColumn("slot", slot)
    leaders = pairs.select("leader", F.col("leader").alias("id"), "slot").distinct()
    rows = pairs.select("leader", "id", "slot").union(leaders).join(texts, "id")
    ordered = rows.repartition("leader", "slot").sortWithinPartitions("leader", "slot", F.col("id") != F.col("leader"))
    return ordered.select("leader", "id", "text").mapInArrow(_compare(weights, similarity), "a long, b long")


def _compare_all(weights, similarity: float):
    """Links between the texts of a table whose roots differ, by products of their weighted shingle tables."""

    def run(rows: pa.Table) -> pa.Table:
        parts, done = [], 0
        for block, texts in blocks(rows.to_batches()):
            text, ids, counts = counted_shingles(texts)
            text, ids, nth = np.repeat(text, counts), np.repeat(ids, counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            # The n-th occurrence of a shingle is an element of its own, so that shared elements are a common minimum.
            parts.append((text + done, ids ^ (nth.astype(np.uint64) << np.uint64(44)), weights.value[_slots(ids)]))
            done += block.num_rows
        text, elements, weight = (np.concatenate(column) for column in zip(*parts, strict=True))
        total = np.bincount(text, weight, minlength=done)
        _, column, times = np.unique(elements, return_inverse=True, return_counts=True)
        common = times[column] > 1
        number = (np.cumsum(times > 1) - 1)[column[common]]
        order = np.argsort(number, kind="stable")
        number, text, weight = number[order], text[common][order], weight[common][order]
        shared = np.zeros((done, done))
        for begin in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
            part = slice(*np.searchsorted(number, [begin, begin + 4096]))
            table = np.zeros((done, 4096))
            table[text[part], number[part] - begin] = np.sqrt(weight[part])
            shared += table @ table.T
        ids, roots = rows.column("id").to_numpy(), rows.column("root").to_numpy()
        near = shared >= (similarity - 1e-9) * (total[:, None] + total[None, :] - shared)
        a, b = np.nonzero(near & (roots[:, None] < roots[None, :]))
        return pa.table({"a": ids[a], "b": ids[b]})

    return run


def _linked_in_buckets(labelled: DataFrame, texts: DataFrame, weights, similarity: float) -> DataFrame:
    """All links (a, b) between texts of one bucket that have different roots so far.

    A large bucket is dealt into sides, and every two sides meet in a group of their own.
    """
    sizes = labelled.groupBy("band").agg(F.ceil(F.count("*") / _SIDE).cast("int").alias("sides"))
    own = F.pmod(F.xxhash64("id"), F.col("sides")).cast("int")
    dealt = labelled.join(sizes, "band").withColumn("own", own)
    dealt = dealt.select("id", "root", "band", "own", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("other"))
    rows = dealt.select("id", "root", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).join(texts, "id")
    return rows.groupBy("band", "low", "high").applyInArrow(_compare_all(weights, similarity), "a long, b long").distinct()


def _with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts with one of the distinct ids.

    A bitmap of hashed ids, of one size for any corpus, goes to every task first, so that most other texts are not shuffled.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(_FILTER_BITS))
    place = slot % _BITMAP
    part = F.floor(slot / _BITMAP).alias("part")
    bitmaps = ids.groupBy(part).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    likely = texts.select("*", part).join(F.broadcast(bitmaps), "part").where(F.getbit(byte, (place % 8).cast("int")) == 1)
    return likely.select(*texts.columns).join(ids, "id")


def near_copies(documents: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id column, class_id) of every document; near copies share the smallest id of their group.

    Groups are closed under similarity: two texts may be linked through others. A text
    without words, or null, is a group of its own. Ids are unique integers.
    """
    spark = documents.sparkSession

    def stored(frame: DataFrame, purpose: str) -> DataFrame:
        folder = run_dir(spark, purpose)
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    weights = spark.sparkContext.broadcast(shingle_weights(texts))
    signed = stored(texts.mapInArrow(_sign(weights), _SIGNED), "signatures")
    distinct = stored(signed.groupBy("digest", "check").agg(F.min("id").alias("id"), F.any_value("bands").alias("bands")), "distinct-texts")
    members = distinct.select("id", F.explode("bands").alias("band"))
    met = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(met, "band"), "buckets")
    # A text that copies were made from meets more of them than they meet of each other.
    central = members.groupBy("id").agg(F.sum("n").alias("central"))
    members = stored(members.drop("n").join(central, "id"), "ranked-buckets")
    near = stored(_with_ids(texts, members.select("id").distinct()), "near-texts")

    links = spark.createDataFrame([], "a long, b long")
    labelled = members.withColumn("root", F.col("id"))
    for turn in range(_ROUNDS):
        rank = F.xxhash64("id", F.lit(turn)) if turn % 2 else F.col("central")
        chosen = F.max(F.struct(rank, F.xxhash64("id", F.lit(turn)), F.struct("id", "root").alias("own")))
        leaders = stored(labelled.groupBy("band").agg(chosen.alias("chosen")).select("band", "chosen.own.*").toDF("band", "leader", "leader_root"), "leaders")
        pairs = labelled.join(leaders, "band").where("root <> leader_root").select("leader", "id").distinct()
        links = stored(links.union(_linked(pairs, near, weights, similarity)), "near-links")
        roots = components(links)
        # A leader has met every text of its bucket, so the bucket goes on without it.
        rest = labelled.drop("root").join(leaders.select("band", F.col("leader").alias("id")), ["band", "id"], "left_anti")
        labelled = rest.join(roots, "id", "left").select("id", "band", "central", F.coalesce("root", "id").alias("root"))
        # Buckets whose texts are all in one group are done.
        open_ = labelled.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
        labelled = stored(labelled.join(open_, "band"), "open-buckets")
    roots = components(links.union(_linked_in_buckets(labelled, near, weights, similarity)))

    classes = distinct.join(roots, "id", "left").select("digest", "check", F.coalesce("root", "id").alias("class_id"))
    own = signed.select("id", "digest", "check").join(classes, ["digest", "check"]).select("id", "class_id")
    out = texts.select("id").join(own, "id", "left")
    return out.select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"))


def without_near_copies(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents with the smallest id of each group of near copies."""
    classes = near_copies(documents, similarity)
    return documents.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
