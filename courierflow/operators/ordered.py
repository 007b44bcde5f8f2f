"""Order-dependent scans (previous row, running maximum) that survive skew.

A window partitioned by courier would put a hot courier, which may hold a
third of all rows, into a single task.  These scans instead cut the
(key, order) sequence into contiguous, equally sized chunks with
`repartitionByRange` (Spark samples the data to place the cut points), scan
each (chunk, key) group with an ordinary window, and repair the first rows of
each chunk from a summary of the chunks before it.

Because chunks are contiguous ranges of the global (key, order) sort, a key
can continue from an earlier chunk only as the first key of a chunk, so the
repair table has at most one row per chunk and is broadcast with that bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierflow.session import shared_dir

CHUNK = "_chunk"


def _chunks(df: DataFrame, chunks: int | None) -> int:
    if chunks:
        return chunks
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _ranged(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunks: int | None) -> DataFrame:
    """The rows cut into contiguous (key, order) chunks, with each row's chunk number.

    The scan and the chunk summaries must see the same cut points, so the
    chunked rows are checkpointed once to the shared checkpoint folder and
    both read that copy; two separate range shuffles could sample
    different cut points.
    """
    shared_dir(df.sparkSession)
    n = _chunks(df, chunks)
    return df.repartitionByRange(n, *keys, *order).withColumn(CHUNK, F.spark_partition_id()).checkpoint(eager=True)


def _key_struct(keys: Sequence[str]) -> Column:
    if not keys:
        return F.lit(0)
    return F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])


def _same_keys(keys: Sequence[str], carry: str) -> Column:
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"{carry}.k{i}"))
    return cond


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    chunks: int | None = None,
) -> DataFrame:
    """Add `prev_<v>`: the value of `v` in the row just before, within the same key.

    Rows are ordered by `order` within each key; `order` should be unique
    within a key.  `prev_<v>` is NULL for a key's first row; give `values`
    a non-null column when "no previous row" must be told apart.
    """
    keys, order, values = list(keys), list(order), list(values)
    ranged = _ranged(df, keys, order, chunks)
    w = Window.partitionBy(CHUNK, *keys).orderBy(*order)
    scanned = ranged.select(
        "*",
        *[F.lag(v).over(w).alias(prefix + v) for v in values],
        (F.row_number().over(w) == 1).alias("_first"),
    )
    last_in_chunk = ranged.groupBy(CHUNK, *keys).agg(
        F.max_by(F.struct(*[F.col(v).alias(v) for v in values]), F.struct(*order)).alias("_last")
    )
    kw = Window.partitionBy(*keys).orderBy(CHUNK) if keys else Window.orderBy(CHUNK)
    carry = (
        last_in_chunk.select(
            CHUNK,
            _key_struct(keys).alias("_key"),
            F.lag("_last").over(kw).alias("_carry"),
        )
        .where(F.col("_carry").isNotNull())
    )
    joined = scanned.join(
        F.broadcast(carry),
        (scanned[CHUNK] == carry[CHUNK]) & _same_keys(keys, "_key"),
        "left",
    ).drop(carry[CHUNK])
    use_carry = F.col("_first") & F.col("_carry").isNotNull()
    out = joined
    for v in values:
        out = out.withColumn(prefix + v, F.when(use_carry, F.col(f"_carry.{v}")).otherwise(F.col(prefix + v)))
    return out.drop(CHUNK, "_first", "_key", "_carry")


def prefix_max(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    out: str = "prefix_max",
    inclusive: bool = False,
    chunks: int | None = None,
) -> DataFrame:
    """Add `out`: the maximum of `value` over the earlier rows of the same key.

    Rows are ordered by `order` (unique within a key).  With
    `inclusive=True` the row itself counts too.  NULL when no row counts.
    """
    keys, order = list(keys), list(order)
    ranged = _ranged(df, keys, order, chunks)
    end = 0 if inclusive else -1
    w = Window.partitionBy(CHUNK, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    scanned = ranged.select("*", F.max(value).over(w).alias("_inner"))
    chunk_max = ranged.groupBy(CHUNK, *keys).agg(F.max(value).alias("_m"))
    kw = Window.partitionBy(*keys).orderBy(CHUNK) if keys else Window.orderBy(CHUNK)
    carry = (
        chunk_max.select(
            CHUNK,
            _key_struct(keys).alias("_key"),
            F.max("_m").over(kw.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
            F.count(F.lit(1)).over(kw.rowsBetween(Window.unboundedPreceding, -1)).alias("_n"),
        )
        .where(F.col("_n") > 0)
        .select(CHUNK, "_key", F.struct(F.col("_before").alias("m")).alias("_carry"))
    )
    joined = scanned.join(
        F.broadcast(carry),
        (scanned[CHUNK] == carry[CHUNK]) & _same_keys(keys, "_key"),
        "left",
    ).drop(carry[CHUNK])
    combined = F.greatest(F.col("_inner"), F.col("_carry.m"))
    return joined.withColumn(out, combined).drop(CHUNK, "_inner", "_key", "_carry")
