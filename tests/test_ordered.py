"""Skew-safe ordered scans against a direct computation, with a hot key and many small chunks."""

import random

from pyspark.sql import functions as F

from courierflow.operators.ordered import prefix_max, previous_row


def _rows():
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.05 else f"k{rng.randint(0, 30)}")
        rows.append((key, i * 7 + rng.randint(0, 3), rng.randint(0, 10_000), rng.random() < 0.5))
    return rows


def test_previous_row_matches_direct(spark):
    data = _rows()
    df = spark.createDataFrame(data, "k string, t long, v long, m boolean")
    got = {(r.k, r.t): r.prev_m for r in previous_row(df, ["k"], ["t"], ["m"], chunks=13).collect()}
    last = {}
    for k, t, v, m in sorted(data, key=lambda r: ((r[0] is not None, r[0]), r[1])):
        assert got[(k, t)] == last.get(k, None), (k, t)
        last[k] = m


def test_prefix_max_matches_direct(spark):
    data = _rows()
    df = spark.createDataFrame(data, "k string, t long, v long, m boolean")
    got = {r.t: r.pm for r in prefix_max(df, "v", ["t"], out="pm", chunks=11).collect()}
    running = None
    for k, t, v, m in sorted(data, key=lambda r: r[1]):
        assert got[t] == running
        running = v if running is None else max(running, v)
    keyed = {(r.k, r.t): r.pm for r in prefix_max(df, "v", ["t"], keys=["k"], out="pm", inclusive=True, chunks=9).collect()}
    best = {}
    for k, t, v, m in sorted(data, key=lambda r: r[1]):
        best[k] = max(best.get(k, v), v)
        assert keyed[(k, t)] == best[k]


def test_hot_key_spans_many_chunks(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, v long, m boolean")
    ranged = df.repartitionByRange(13, "k", "t").withColumn("c", F.spark_partition_id())
    assert ranged.where(F.col("k") == "hot").select("c").distinct().count() > 3
