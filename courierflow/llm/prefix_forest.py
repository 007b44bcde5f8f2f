"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree gives a vector a string of 64 bits, each the side of a random plane it
lies on, and keeps the strings in a sorted array.  A query descends every tree to the
strings that share the longest prefix with its own, then all trees ascend together,
one bit at a time, until enough candidates share the prefix.  Their exact inner
products decide.

Rows are cut into blocks by a hash of their id, each with a forest of its own, and
queries visit every block, so no direction or group of copies gathers in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.llm.vectors import best, matrix, merged, of_usual_length, usable

TREES = 16
BLOCK_ROWS = 8192
# Candidates per query and block, counted once for every tree that finds them.
CANDIDATES = 10000
SEED = 11


class PrefixForest:
    """The forest of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = SEED):
        rng = np.random.default_rng(seed)
        self.planes = rng.normal(size=(trees, vectors.shape[1], 64))
        codes = self._codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.packbits(vectors @ p > 0, axis=1).view(">u8")[:, 0].astype(np.uint64) for p in self.planes])

    def candidates(self, queries: np.ndarray, least: int):
        """For every query the positions of at least `least` rows, over all trees, or all rows."""
        codes = self._codes(queries)
        low, high = (np.zeros(codes.shape, np.int64) for _ in "lh")
        going = np.arange(len(queries))
        for depth in range(64, -1, -1):
            free = np.uint64(2 ** (64 - depth) - 1)
            for t, tree in enumerate(self.sorted):
                own = codes[t, going]
                low[t, going] = np.searchsorted(tree, own & ~free)
                high[t, going] = np.searchsorted(tree, own | free, "right")
            going = going[(high - low)[:, going].sum(axis=0) < least]
            if not len(going):
                break
        for q in range(len(queries)):
            found = np.zeros(self.order.shape[1], bool)
            for t, order in enumerate(self.order):
                found[order[low[t, q] : high[t, q]]] = True
            yield np.flatnonzero(found)


def nearest(rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Columns (query_id, rank, id_col, score): for every row with `is_query` its k nearest other rows by inner product.

    Null and zero vectors, those with null or non-finite components, and those of another length than most take no part.
    """
    vector = F.col(vector_col)
    rows = rows.filter(usable(vector) & F.exists(vector, lambda x: x != 0)).select(F.col(id_col).alias("id"), vector.alias("vector"), is_query.alias("is_query"))
    rows, total, asked = of_usual_length(rows)
    blocks, parts = -(-total // BLOCK_ROWS) or 1, -(-asked // BLOCK_ROWS) or 1
    data = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    queries = rows.filter("is_query").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(data: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], id_col: [], "score": []}
        if len(data) and len(queries):
            ids, vectors = data["id"].to_numpy(), matrix(data["vector"])
            own, asked = queries["id"].to_numpy(), matrix(queries["vector"])
            for q, near in enumerate(PrefixForest(vectors).candidates(asked, CANDIDATES)):
                near = near[ids[near] != own[q]]
                scores = np.einsum("ij,j->i", vectors[near], asked[q])
                top = best(ids[near], scores, k)
                found["query_id"].append(np.full(len(top), own[q]))
                found[id_col].append(ids[near][top])
                found["score"].append(scores[top])
        return pa.table({c: np.concatenate(x or [np.zeros(0)]).astype(np.float64 if c == "score" else np.int64) for c, x in found.items()})

    keys = ["block", "part"]
    tiles = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, f"query_id long, `{id_col}` long, score double")
    return merged(tiles, k, id_col)
