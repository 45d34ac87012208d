"""Exact token counts of whole texts, however long.

Texts up to ``chunk_chars`` are counted where they are read. A longer text is
cut into overlapping chunks that spread over the cluster; each chunk is encoded
with offsets, and neighbours are spliced at a boundary that both encodings
share and that no context can move. Where an overlap has no such boundary, the
text is encoded again with larger chunks and overlaps.

A boundary is stable where a character that is not white space is followed by
white space: a byte-level tokenizer's split pattern has no piece across such a
place and looks at nothing before it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwright.llm.words import blocks
from snapwright.session import run_dir

#: White space of the split patterns of byte-level tokenizers.
SPACE = r" \t\n\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_STABLE = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
#: Entries of a worker's table of known units; it is emptied when full.
_KNOWN = 1_500_000

_COUNTS = "id long, n_bytes long, n_tokens long"
_CHUNKS = "id long, chunk long, begin long, last boolean, n_bytes long, text string"
_SEAMS = "id long, chunk long, n_bytes long, n_tokens long, head map<long, long>, tail map<long, long>"
_RANKS = pa.map_(pa.int64(), pa.int64())
_SEAMS_ARROW = pa.schema([("id", pa.int64()), ("chunk", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("head", _RANKS), ("tail", _RANKS)])


def _tokenizer(file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has one worker per core already
    from tokenizers import Tokenizer

    return Tokenizer.from_file(file)


def has_stable_boundaries(file: str) -> bool:
    """Whether white space after other characters always starts a new piece with this tokenizer."""
    with open(file, encoding="utf-8") as source:
        config = json.load(source)
    split = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens") or []
    return (
        config.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not any(token["lstrip"] or token["rstrip"] or token["single_word"] or re.search(r"\s", token["content"]) for token in added)
    )


def token_counter(file: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each text, as encoding the whole text does.

    With stable boundaries, each run of white space and the word after it is
    encoded once and its count is remembered.
    """
    tokenizer = _tokenizer(file)
    encode = lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    if not has_stable_boundaries(file):
        return encode
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        units = [_UNIT.findall(text) for text in texts]
        if len(known) > _KNOWN:
            known.clear()
        new = list({unit for own in units for unit in own if unit not in known})
        known.update(zip(new, encode(new), strict=True))
        return [sum(map(known.__getitem__, own)) for own in units]

    return count


def _count_short(file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = None
        for block, texts in blocks(batches):
            count = count or token_counter(file)
            sizes = pc.cast(pc.binary_length(block.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([block.column("id"), sizes, pa.array(count(texts), pa.int64())], ["id", "n_bytes", "n_tokens"])

    return run


def _cut(size: int, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for chunk, begin in enumerate(range(0, len(text), size)):
                    last = begin + size >= len(text)
                    own = len(text[begin : begin + size].encode())
                    yield pa.RecordBatch.from_pylist(
                        [{"id": key, "chunk": chunk, "begin": begin, "last": last, "n_bytes": own, "text": text[begin : begin + size + overlap * (not last)]}]
                    )

    return run


def _encode(file: str, size: int, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per chunk: its tokens, and the tokens before each stable boundary in the overlaps at either end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(file)
        for batch in batches:
            for row in batch.to_pylist():
                text, begin = row["text"], row["begin"]
                offsets = tokenizer.encode(text, add_special_tokens=False).offsets
                before = {}
                for rank, (start, _) in enumerate(offsets):
                    before.setdefault(start, rank)
                stable = [(m.start(), before[m.start()]) for m in _STABLE.finditer(text) if m.start() in before]
                head = [(begin + at, rank) for at, rank in stable if at < overlap and row["chunk"]]
                tail = [(begin + at, rank) for at, rank in stable if at >= size and not row["last"]]
                yield pa.RecordBatch.from_pylist(
                    [{"id": row["id"], "chunk": row["chunk"], "n_bytes": row["n_bytes"], "n_tokens": len(offsets), "head": head, "tail": tail}],
                    schema=_SEAMS_ARROW,
                )

    return run


def _count_long(texts: DataFrame, file: str, size: int, overlap: int) -> DataFrame:
    """Counts of long texts (id, text), by splicing overlapping chunks; widens the overlaps of those that do not align."""
    spark, done = texts.sparkSession, []
    order = Window.partitionBy("id").orderBy("chunk")
    while True:
        folder = run_dir(spark, "token-seams")
        chunks = texts.mapInArrow(_cut(size, overlap), _CHUNKS).repartition("id", "chunk")
        chunks.mapInArrow(_encode(file, size, overlap), _SEAMS).write.parquet(folder)
        seams = spark.read.parquet(folder).select(
            "*", F.lag("tail").over(order).alias("previous"), F.lag("n_tokens").over(order).alias("previous_tokens")
        )
        seams = seams.withColumn("at", F.array_min(F.array_intersect(F.map_keys("head"), F.map_keys("previous"))))
        # Tokens that both neighbours hold: after the shared boundary in the one, before it in the other.
        twice = F.col("previous_tokens") - F.element_at("previous", F.col("at")) + F.element_at("head", F.col("at"))
        counts = seams.groupBy("id").agg(
            F.sum("n_bytes").alias("n_bytes"),
            (F.sum("n_tokens") - F.coalesce(F.sum(twice), F.lit(0))).alias("n_tokens"),
            F.max((F.col("chunk") > 0) & F.col("at").isNull()).alias("open"),
        )
        done.append(counts.where(~F.col("open")).select("id", "n_bytes", "n_tokens"))
        failed = counts.where("open").select("id")
        if failed.isEmpty():
            return reduce(DataFrame.unionByName, done)
        texts, size, overlap = texts.join(failed, "id", "left_semi"), size * 4, overlap * 8


def count_tokens(texts: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", chunk_chars: int = 65_536, overlap_chars: int = 512) -> DataFrame:
    """Bytes and tokens of every text: (id column, n_bytes, n_tokens).

    Counts equal those of the ``tokenizers`` library for the whole text,
    without added begin or end tokens. A null text counts as empty. Ids must be
    unique integers; other columns are ignored. Every executor must be able to
    read ``tokenizer_file``. Texts over ``chunk_chars`` characters are encoded in chunks
    if the tokenizer has stable boundaries, else whole.
    """
    texts = texts.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    long = F.length("text") > (chunk_chars if has_stable_boundaries(tokenizer_file) else 2**31 - 1)
    counts = texts.where(~long).mapInArrow(_count_short(tokenizer_file), _COUNTS)
    if not texts.where(long).isEmpty():
        counts = counts.unionByName(_count_long(texts.where(long), tokenizer_file, chunk_chars, overlap_chars))
    return counts.select(F.col("id").alias(id_column), "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    counts = count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
