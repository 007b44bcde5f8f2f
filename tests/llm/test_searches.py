import numpy as np
import pytest
from pyspark.sql import functions as F

from courierflow.llm import prefix_forest, voronoi
from courierflow.llm.prefix_forest import nearest
from courierflow.llm.voronoi import top_k


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    made = rng.normal(size=(600, 16)).astype(np.float32)
    made[100:160] = made[100]
    return [(i, v.tolist()) for i, v in enumerate(made)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] + [1.0] * 15), (604, [])]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, id int")


def expected(rows, k, whole):
    used = [(i, np.array(v, np.float64)) for i, v in rows if v and None not in v and np.isfinite(v).all() and (whole or any(v))]
    ids, data = np.array([i for i, _ in used]), np.stack([v for _, v in used])
    data = np.floor(64 * data) if whole else data
    out = {}
    for q, v in zip(ids, data, strict=True):
        if q % 20 == 0:
            scores = data @ v
            out[int(q)] = [int(ids[i]) for i in np.lexsort((ids, -np.round(scores, 9))) if ids[i] != q][:k]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert len(out[r.query_id]) == r["rank"]
    return out


def test_partitioned_search_is_exact(vectors, rows):
    assert found(top_k(vectors, F.col("vec_id") % 20 == 0)) == expected(rows, 20, True)


def test_forest_finds_nine_in_ten(vectors, rows):
    want, got = expected(rows, 20, False), found(nearest(vectors, F.col("vec_id") % 20 == 0))
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 20 * len(want)


def test_empty_and_single(vectors):
    for search in (nearest, top_k):
        for some in (vectors.limit(0), vectors.filter("vec_id = 20"), vectors.filter("vec_id = 600")):
            assert search(some, F.col("vec_id") % 20 == 0).collect() == []


def test_vectors_of_other_lengths_take_no_part(spark, vectors, rows):
    others = spark.createDataFrame([(700, [9.0] * 8, 1), (701, [9.0] * 17, 1), (720, [9.0], 1)], vectors.schema)
    assert found(top_k(vectors.union(others), F.col("vec_id") % 20 == 0)) == expected(rows, 20, True)
    assert found(nearest(vectors.union(others), F.col("vec_id") % 20 == 0)).keys() == expected(rows, 20, False).keys()


def test_many_tiles_and_blocks(vectors, rows, monkeypatch):
    monkeypatch.setattr(voronoi, "TILE_ROWS", 100)
    monkeypatch.setattr(voronoi, "TILE_QUERIES", 7)
    assert found(top_k(vectors, F.col("vec_id") % 20 == 0)) == expected(rows, 20, True)
    monkeypatch.setattr(prefix_forest, "BLOCK_ROWS", 100)
    want, got = expected(rows, 20, False), found(nearest(vectors, F.col("vec_id") % 20 == 0))
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 20 * len(want)
