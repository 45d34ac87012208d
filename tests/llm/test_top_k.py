"""Top-k search against a full sort of all scores."""

import math
import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from snapwright.llm import top_k as module
from snapwright.llm.top_k import nearest_embeddings, top_k


def brute_force(queries, candidates, k):
    out = {}
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in candidates if i != q)
        out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("spread", [3, 10**6, 2**29])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "BLOCK_BYTES", 400)  # several blocks of queries
    monkeypatch.setattr(module, "_QUERIES", 2)
    draw = random.Random(spread)
    rows = [(i, [draw.randint(-spread, spread) for _ in range(draw.choice([8, 8, 8, 5]))]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)] + [(2000, []), (2001, [0] * 8)]
    queries = [row for row in rows if row[0] % 20 == 0]
    frame = spark.createDataFrame(rows, "id long, vector array<long>").repartition(5)
    got = top_k(frame.where("id % 20 = 0"), frame, 10).collect()
    assert {(r["query"], r["rank"]): (r["id"], r["score"]) for r in got} == brute_force(queries, rows, 10)


def test_memory_does_not_grow_with_queries():
    draw, sizes = np.random.default_rng(1), []
    rows = pa.RecordBatch.from_arrays([pa.array(np.arange(2048)), pa.array(list(draw.integers(-9, 9, (2048, 8))))], ["id", "vector"])
    for count in (4096, 16384):
        block = SimpleNamespace(value=(np.arange(count) + 10_000, draw.integers(-9, 9, (count, 8))))
        cutoffs = SimpleNamespace(value=np.full(count, 10**6))
        tracemalloc.start()
        assert [batch.num_rows for batch in module._search(block, 10, 4, cutoffs)(iter([rows]))] == [0]
        sizes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert sizes[1] < 1.1 * sizes[0] < 600 << 20


def test_few_candidates_and_empty_tables(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "id long, vector array<long>")
    assert [tuple(r) for r in top_k(frame.where("id = 0"), frame).collect()] == [(0, 1, 1, 11)]
    assert top_k(frame.where("id > 5"), frame).collect() == []


def test_odd_vectors_take_no_part(spark, tmp_path):
    rows = [(0, [1.0, 0.5], 1), (100, None, 1), (1, [math.nan, 1.0], 1), (2, [math.inf, 1.0], 1), (3, [None, 1.0], 1), (4, [-0.0001, 1.0], 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert [tuple(r) for r in nearest_embeddings(spark, str(tmp_path)).collect()] == [(0, 1, 4, -1024 + 512 * 1024)]
