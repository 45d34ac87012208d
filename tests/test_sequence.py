"""Bucketed neighbour and suffix-minimum scans against a plain sort per key."""

import datetime as dt
import random

from snapwright.operators.sequence import min_after, neighbours


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = set()
    while len(rows) < n:
        key = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        ts = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 30))
        status = rnd.choice(["A", "B", "C", None])
        rows.add((key, ts, status))
    return sorted(rows, key=repr)


def test_neighbours_match_a_sort_per_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, ts timestamp, s string")
    got = {(r.k, r.ts, r.s): (r.prev, r.next) for r in neighbours(df, "k", "ts", "s", ["s", "ts"]).collect()}
    by_key = {}
    for k, ts, s in rows:
        by_key.setdefault(k, []).append((ts, s))
    for k, seq in by_key.items():
        seq.sort(key=lambda e: (e[0], e[1] is not None, e[1] or ""))
        for i, (ts, s) in enumerate(seq):
            prev, nxt = got[(k, ts, s)]
            want_prev = seq[i - 1] if i > 0 else None
            want_next = seq[i + 1] if i + 1 < len(seq) else None
            assert (None if prev is None else (prev.ts, prev.s)) == want_prev
            assert (None if nxt is None else (nxt.ts, nxt.s)) == want_next


def test_min_after_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = {}
    for _ in range(300):
        key = rnd.choice(["hot", "hot", "x"])
        ts = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 20))
        rows[(key, ts)] = rnd.randrange(0, 1000)
    df = spark.createDataFrame([(k, t, v) for (k, t), v in rows.items()], "k string, ts timestamp, v int")
    got = {(r.k, r.ts): r.m for r in min_after(df, "k", "ts", "v", "m").collect()}
    for (k, t), _ in rows.items():
        later = [v for (k2, t2), v in rows.items() if k2 == k and t2 > t]
        assert got[(k, t)] == (min(later) if later else None)
