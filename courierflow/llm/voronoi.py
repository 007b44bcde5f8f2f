"""Exact top-k search by inner product with a Voronoi partition.

Queries and rows are grouped by their nearest pivot.  From the size and radius of each
group of rows follow, for each group of queries, a score that every query's k-th best
reaches, and for each row the best score it could have with any of them.  A row is
copied only to the query groups where that is enough, and each group is solved on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.llm.storage import stash
from courierflow.llm.vectors import best, matrix, merged, of_usual_length, usable

# At most this many groups of rows and of queries, and what one task compares at once.
ROW_PIVOTS = 128
QUERY_PIVOTS = 64
TILE_ROWS = 8192
TILE_QUERIES = 2048


def top_k(rows: DataFrame, is_query: Column, scale: int = 64, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Columns (query_id, rank, id_col, score): for every row with `is_query` its k best other rows.

    Components are turned into floor(scale * x), and the score is their integer inner
    product, exact below 2**53.  Vectors that are null or have null or non-finite components take no part,
    nor do those of another length than most.
    """
    spark = rows.sparkSession
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = rows.filter(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), whole.alias("vector"), is_query.alias("is_query"))
    rows, total, asked = of_usual_length(stash(rows, "vectors"))
    if not asked:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score long")
    draw = lambda df, n: matrix(df.orderBy(F.xxhash64("id"), "id").limit(n).select("vector").toArrow()["vector"])
    pivots = draw(rows, max(1, min(ROW_PIVOTS, total // 64)))
    centres = draw(rows.filter("is_query"), max(1, min(QUERY_PIVOTS, asked // TILE_QUERIES)))

    grouped = _with_pivot(rows, pivots)
    cells = grouped.groupBy("pivot").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas()
    queries = _with_pivot(rows.filter("is_query"), centres)
    groups = queries.groupBy("pivot").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas().sort_values("pivot")

    # |q.x - c.p| <= |q-c||p| + |c||x-p| + |q-c||x-p| for centre c and pivot p.
    middle, reach = centres[groups["pivot"]], groups["radius"].to_numpy()[:, None]
    near, radius = pivots[cells["pivot"]], cells["radius"].to_numpy()[None]
    surely = middle @ near.T - reach * np.linalg.norm(near, axis=1) - np.linalg.norm(middle, axis=1)[:, None] * radius - reach * radius
    order = np.argsort(-surely, axis=1)
    enough = np.cumsum(cells["n"].to_numpy()[order], axis=1) > k
    floor = np.where(enough.any(axis=1), np.take_along_axis(surely, order, 1)[np.arange(len(order)), enough.argmax(axis=1)], -np.inf)
    parts = -(-groups["n"].to_numpy() // TILE_QUERIES)
    tiles = -(-total // TILE_ROWS)
    plan = spark.sparkContext.broadcast((groups["pivot"].to_numpy(), middle, reach[:, 0], floor))

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, middle, reach, floor = plan.value
        for batch in batches:
            vectors = matrix(pa.chunked_array([batch["vector"]]))
            could = vectors @ middle.T + np.linalg.norm(vectors, axis=1)[:, None] * reach
            row, group = np.nonzero(could >= floor - 1e-6 * np.abs(np.where(np.isfinite(floor), floor, 0)) - 1e-6)
            chosen = batch.select(["id", "vector"]).take(pa.array(row))
            yield pa.record_batch([*chosen.columns, pa.array(number[group])], ["id", "vector", "pivot"])

    split = lambda: F.broadcast(spark.createDataFrame([(int(p), int(n)) for p, n in zip(groups["pivot"], parts, strict=True)], "pivot long, parts int"))
    data = rows.select("id", "vector").mapInArrow(copies, "id long, vector array<double>, pivot long").join(split(), "pivot")
    data = data.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)))
    queries = queries.join(split(), "pivot").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    queries = queries.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))))

    def solve(data: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], id_col: [], "score": []}
        if len(data) and len(queries):
            ids, vectors = data["id"].to_numpy(), matrix(data["vector"])
            own, asked = queries["id"].to_numpy(), matrix(queries["vector"])
            for at in range(0, len(own), 256):
                for q, scores in zip(own[at : at + 256], asked[at : at + 256] @ vectors.T, strict=True):
                    scores[ids == q] = -np.inf
                    top = best(ids, scores, k)
                    top = top[np.isfinite(scores[top])]
                    found["query_id"].append(np.full(len(top), q))
                    found[id_col].append(ids[top])
                    found["score"].append(scores[top])
        return pa.table({c: np.concatenate(x or [np.zeros(0)]).astype(np.int64) for c, x in found.items()})

    keys = ["pivot", "part", "tile"]
    solved = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(solve, f"query_id long, `{id_col}` long, score long")
    return merged(solved, k, id_col)


def _with_pivot(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Columns (id, vector, pivot, distance): the nearest pivot of every row."""
    given = rows.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, pivots = matrix(pa.chunked_array([batch["vector"]])), given.value
            square = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(axis=1)
            pivot = square.argmin(axis=1)
            distance = np.linalg.norm(vectors - pivots[pivot], axis=1)
            yield pa.record_batch({"id": batch["id"], "vector": batch["vector"], "pivot": pivot, "distance": distance})

    return rows.select("id", "vector").mapInArrow(run, "id long, vector array<double>, pivot long, distance double")
