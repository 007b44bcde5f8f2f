"""Packing of documents into fixed-length token sequences by matching large pieces and best-fitting small ones.

How pieces are packed depends only on how many there are of each length, and
there are at most `capacity` lengths.  So the plan is made from those counts, and
every piece then finds its place from its length and its rank among its equals.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.llm.storage import stash
from courierflow.llm.tokens import library_encoder

# Pieces ranked together in one group.
GROUP_ROWS = 4096


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (id_col, piece, start, length, ids_crc32): each text's ids and an end id, cut only where longer than `capacity`.

    All pieces but the first are full.  Null texts count as empty and give the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                rows = []
                for doc, ids in zip(part["id"].to_pylist(), encode(part["text"]), strict=True):
                    ids = np.append(ids, np.uint32(end_id))
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], ["id", "piece", "start", "length", "ids_crc32"])

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = chosen.mapInArrow(run, "id long, piece long, start long, length long, ids_crc32 long")
    return pieces.withColumnRenamed("id", id_col)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Runs (length, first rank, first sequence, offset): equals from that rank on lie at that offset of consecutive sequences.

    Pieces of more than a third of the capacity share a sequence two at most: from
    the largest down, each is matched with the largest that fits beside it.
    Smaller ones then go, from the largest down, to the tightest gap.
    """
    left = {n: c for n, c in counts.items() if c}
    placed: dict[int, int] = defaultdict(int)
    runs, gaps, sizes, sequences = [], defaultdict(list), [], 0

    def put(length: int, number: int, first: int, offset: int) -> None:
        runs.append((length, placed[length], first, offset))
        placed[length] += number
        left[length] -= number

    def open_gap(size: int, first: int, number: int) -> None:
        if size and number:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, number))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        n = large[-1]
        fit = bisect_right(large, capacity - n) - 1
        if fit >= 0 and large[fit] == n and left[n] == 1:
            fit -= 1
        partner = large[fit] if fit >= 0 else 0
        number = left[n] // 2 if partner == n else min(left[n], left[partner]) if partner else left[n]
        put(n, number, sequences, 0)
        if partner:
            put(partner, number, sequences, n)
        open_gap(capacity - n - partner, sequences, number)
        sequences += number
        large = [m for m in large if left[m]]
    for n in sorted((m for m in left if 3 * m <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(sizes, n)
            if at == len(sizes):
                number = -(-left[n] // (capacity // n))
                open_gap(capacity, sequences, number)
                sequences += number
                continue
            size = sizes[at]
            first, number = gaps[size].pop()
            if not gaps[size]:
                sizes.pop(at)
            used = min(number, left[n])
            put(n, used, first, capacity - size)
            open_gap(size, first + used, number - used)
            open_gap(size - n, first, used)
    return runs


def pack(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """`pieces` with (sequence_id, offset): sequences of at most `capacity` tokens without gaps between pieces."""
    spark = pieces.sparkSession
    lengths = dict(pieces.groupBy("length").count().collect())
    runs = sorted(packing_plan(lengths, capacity))
    plan = spark.sparkContext.broadcast(np.array(runs, np.int64).reshape(-1, 4))
    groups = max(1, sum(lengths.values()) // GROUP_ROWS)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(id_col), F.lit(groups)))
    before = pieces.groupBy("length", "_group").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    )
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(id_col, "piece")) - 1
    ranked = pieces.withColumn("_within", within).join(before.drop("_n"), ["length", "_group"])
    ranked = ranked.withColumn("_rank", F.coalesce("_before", F.lit(0)) + F.col("_within")).select(*pieces.drop("_group").columns, "_rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Runs and pieces are compared by length and rank in one number.
        length, rank, first, offset = plan.value.T
        keys = length << 44 | rank
        for batch in batches:
            own = batch["length"].to_numpy() << 44 | batch["_rank"].to_numpy()
            at = np.searchsorted(keys, own, "right") - 1
            columns = {c: batch[c] for c in batch.schema.names if c != "_rank"}
            yield pa.record_batch(columns | {"sequence_id": first[at] + batch["_rank"].to_numpy() - rank[at], "offset": offset[at]})

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.drop("_rank").schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place in a packed sequence (see `token_pieces` and `pack`)."""
    return pack(stash(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces"), capacity, id_col)
