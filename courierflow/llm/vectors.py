"""What both vector searches share: usable vectors, tiles of queries and rows, and the merge of their results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix of doubles."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def of_usual_length(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """The rows whose `vector` is as long as most are (the longer of two equally frequent lengths), their number and that of queries."""
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.count_if("is_query").alias("asked"))
    length, n, asked = lengths.orderBy(F.desc("n"), F.desc("length")).first() or (0, 0, 0)
    return rows.filter(F.size("vector") == length), n, asked


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, ties to smaller ids."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def merged(found: DataFrame, k: int, id_col: str) -> DataFrame:
    """The k best of the partial results (query_id, id_col, score) of every query, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
