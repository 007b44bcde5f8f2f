"""Merkle manifest of a dataset: a digest of every row, a hash tree per group and a tree over the groups.

Only every tenth level of a tree is stored.  A proof needs the levels between too: they are
computed again from the stored nodes below, one aligned block at a time, and forgotten
once the block's siblings are written.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierflow.llm.storage import stash

# Levels of the tree from one stored level to the next.
STORED_EVERY = 10
STEPS = "array<struct<before:string,after:string>>"
_STEP = pa.struct({"before": pa.string(), "after": pa.string()})


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row in hex: every field as its length in bytes, a colon and its text, or `-` where null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """`rows` with (at, size): each row's place in its `tree` by `order`, from 0, and the number of rows there."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    ordered = stash(ranged.withColumn("_place", F.monotonically_increasing_id()), "ordered").withColumn("_part", F.shiftright("_place", 33))
    runs = ordered.groupBy("tree", "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_n").over(Window.partitionBy("tree")).alias("size"))
    return ordered.join(runs, ["tree", "_part"]).withColumn("at", F.col("_place") + F.col("_shift")).drop("_place", "_part", "_shift")


def _block_levels(nodes: list[str], size: int, every: int) -> list[list[str]]:
    """The levels over an aligned block of a level of `size` nodes, up to the next stored one or the tree's top."""
    levels = [nodes]
    while size > 1 and len(levels) <= every:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
        size = -(-size // 2)
    return levels


def _climb(level: DataFrame, every: int) -> DataFrame:
    """The next stored level over `level`: columns (tree, at, size, node)."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        first, size = block["at"][0].as_py(), block["size"][0].as_py()
        node = _block_levels(block["node"].to_pylist(), size, every)[-1]
        return pa.table({"tree": block["tree"][:1], "at": [first >> every], "size": [-(-size >> every)], "node": node})

    blocks = level.select("tree", "at", "size", "node").groupBy("tree", F.shiftright("at", every))
    return blocks.applyInArrow(top, "tree string, at long, size long, node string")


def _descend(level: DataFrame, above: DataFrame, every: int) -> DataFrame:
    """`level` with (subroot, steps): the steps to the root, given those of the next stored level."""

    def extend(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        levels = _block_levels(block["node"].to_pylist(), block["size"][0].as_py(), every)[:-1]
        shared = parent["steps"][0].as_py()
        steps = []
        for i in range(len(block)):
            for nodes in levels:
                beside = nodes[i ^ 1] if i ^ 1 < len(nodes) else ""
                steps.append({"before": beside if i & 1 else "", "after": "" if i & 1 else beside})
                i >>= 1
            steps += shared
        each = len(levels) + len(shared)
        lists = pa.ListArray.from_arrays(pa.array(range(0, each * len(block) + 1, each) if each else [0] * (len(block) + 1), pa.int32()), pa.array(steps, _STEP))
        subroot = pa.array(parent["subroot"].to_pylist() * len(block), pa.string())
        return block.drop_columns("block").append_column("subroot", subroot).append_column("steps", lists)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in level.schema)
    blocks = level.withColumn("block", F.shiftright("at", every)).groupBy("tree", "block")
    parents = above.select("tree", F.col("at").alias("block"), "subroot", "steps").groupBy("tree", "block")
    return blocks.cogroup(parents).applyInArrow(extend, f"{kinds}, subroot string, steps {STEPS}")


def _stored_levels(leaves: DataFrame, every: int) -> list[DataFrame]:
    """`leaves` and the stored levels over them; the last one holds one node per tree."""
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while len(levels) == 1 or size > 1:
        levels.append(stash(_climb(levels[-1], every), "nodes"))
        size = -(-size >> every)
    return levels


def proofs(rows: DataFrame, group: str, order: Sequence[str], node: str = "leaf", stored_every: int = STORED_EVERY) -> DataFrame:
    """`rows` with (subroot, root, steps): their place in the hash tree over all of them.

    `node` is each row's digest.  The rows of a group (null is one too) are the leaves of a tree, in ascending
    `order`; rows equal there go by digest.  Two neighbours at a time become the digest of both, a last one
    without neighbour that of itself, until one is left: the subroot.  The subroots in ascending order of
    their groups, null first, give the root in the same way.

    `steps` leads from a row to the root: each step puts the texts `before` and `after` around the digest
    (both are empty for a node without neighbour) and takes the digest of that (see `folded`).
    """
    names = rows.columns
    # Null comes before every text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    carried = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    keys = [F.col(f"`{c}`").alias(f"key{i}") for i, c in enumerate(order)]
    leaves = _numbered(rows.select(tree.alias("tree"), F.col(node).alias("node"), carried, *keys), [*[f"key{i}" for i in range(len(order))], "node"])
    levels = _stored_levels(leaves.select("tree", "at", "size", "node", "row"), stored_every)
    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node")
    tops = _stored_levels(_numbered(groups, ["of"]).select("tree", "at", "size", "node", "of"), stored_every)
    top = tops[-1].first()
    above = tops[-1].select("tree", "at", F.lit("").alias("subroot"), F.array().cast(STEPS).alias("steps"))
    for level in reversed(tops[:-1]):
        above = _descend(level, above, stored_every)
    above = above.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("node").alias("subroot"), "steps")
    for level in reversed(levels[:-1]):
        above = _descend(level, above, stored_every)
    return above.select("row.*", "subroot", F.lit(top and top["node"]).cast("string").alias("root"), "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its steps lead to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
