"""Size-aware join of texts by the Jaccard similarity of their word n-grams.

Equal n-gram sets are one node from the start.  Between different sets:

* *Light* sets are small.  Two of them with n and m members are similar
  exactly when they share a subset of c = ceil((n + m) * t / (1 + t)) members, so each
  emits every subset of the sizes that a partner can require, and equal
  subsets meet.
* *Heavy* sets are found by scanning inverted lists.  In any fixed order of the
  shingles, two similar sets share a member among their first n - ceil(t * n) + 1, so
  only these enter the lists.  Frequent shingles come last in that order, which
  keeps the lists of shared passages short.

The boundary is the size at which a set's subsets start to cost more than its
list entries.  The result is the connected components, so a group never
emits all its pairs: light subsets link to their smallest set, and lists are
compared against one hub at a time until what is left lies in different
components, where every remaining pair is compared that the sets' sketches allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierflow.llm.components import connected_components
from courierflow.llm.storage import stash
from courierflow.llm.words import mix, shingle_sets

# Size of the table of frequent shingles that every task receives.  It sets
# only the order of list entries; any order gives the same result.
FREQUENT = 1 << 20
# What a scanned list entry costs, in emitted subsets.
LIST_COST = 4
# Hubs tried per list before the rest is compared pair by pair.
HUB_ROUNDS = 2
# 64-bit words of a set's sketch: in how many bits two sketches differ bounds how many members the sets don't share.
SKETCH_WORDS = 8
# What is known of a set in a list.
SET = ("node", "n", "place", "component", "sketch")
# Size of the table that tells tasks which sets are compared; a full one only lets more through.
WANTED_BITS = 20


def ngram_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (id_col, n_shingles, component_id) for every row of `docs`.

    Two rows link when 100 * |intersection| >= percent * |union| of their distinct
    `words`-word shingles; component_id is the smallest id reachable by links.
    A text with fewer words is one shingle.  Null and empty texts, and texts
    of white space, have no shingles and link with nothing.  Ids must be unique integers.
    """
    t = Fraction(percent, 100)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = stash(docs.mapInArrow(_summaries(words), "id long, n_shingles long, node long, sketch array<long>"), "sets")
    boundary = light_boundary(sets, t)
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, words))
    entries = docs.mapInArrow(_entries(words, t, boundary, frequent), "key long, subset int, node long, n int, place int")
    same = Window.partitionBy("key", "subset")
    shared = entries.withColumn("lo", F.min("node").over(same)).withColumn("hi", F.max("node").over(same)).filter("lo < hi")
    entries = stash(shared.drop("lo", "hi").distinct(), "entries")

    links = stash(_light_links(entries.filter("subset > 0"), t), "links")
    lists = entries.filter("subset = 0")
    if lists.isEmpty():
        found = connected_components(links)
    else:
        found = _heavy_components(docs, sets, lists, links, words, percent, boundary)
    nodes = sets.filter("n_shingles > 0").groupBy("node").agg(F.min("id").alias("first"))
    grouped = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("node", "component_id")
    return sets.join(named, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def _node(shingles: np.ndarray) -> int:
    """A signed 64-bit name for a set; equal sets have equal names."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """SKETCH_WORDS 64-bit words in which every member flips one bit."""
    flips = np.bincount((mix(shingles) >> np.uint64(32)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _summaries(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), _node(s), _sketch(s)) for s in shingle_sets(batch["text"], words)]
            sizes, nodes, sketches = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch({
                "id": batch["id"], "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.int64()),
                "sketch": pa.array(sketches, pa.list_(pa.int64())),
            })

    return run


def _frequent(docs: DataFrame, words: int) -> np.ndarray:
    """The FREQUENT shingles that most texts share, rarest first, as found within batches of texts."""
    cuts = np.arange(8, dtype=np.uint64) << np.uint64(61)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_node(s): s for s in shingle_sets(batch["text"], words)}
            # One range of hashes after the other, so that the shingles of a batch are not copied all at once.
            ends = {node: np.append(np.searchsorted(s, cuts), len(s)) for node, s in sets.items()}
            for i in range(len(cuts)):
                every = np.concatenate([s[ends[node][i] : ends[node][i + 1]] for node, s in sets.items()] or [np.zeros(0, np.uint64)])
                every.sort()
                first = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, int)
                counts = np.diff(np.append(first, len(every)))
                keep = counts >= 3
                yield pa.record_batch({"key": every[first[keep]].view(np.int64), "n": counts[keep]})

    top = docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    rows = top.orderBy(F.desc("n"), "key").limit(FREQUENT).select("key").toPandas()
    return rows["key"].to_numpy(np.int64)[::-1].view(np.uint64).copy()


def required_overlap(total: int, t: Fraction) -> int:
    """Members that two sets with `total` members together must share to be similar."""
    return -(-total * t.numerator // (t.numerator + t.denominator))


def subset_sizes(n: int, t: Fraction) -> list[int]:
    """The overlaps that a similar set can require of a set of n members."""
    partners = range(-(-n * t.numerator // t.denominator), n * t.denominator // t.numerator + 1)
    return sorted({required_overlap(n + m, t) for m in partners if required_overlap(n + m, t) <= min(n, m)})


def _prefix(n: int, t: Fraction) -> int:
    return n - -(-n * t.numerator // t.denominator) + 1


def light_boundary(sets: DataFrame, t: Fraction, most: int = 40) -> int:
    """The largest size at which sets up to it cost less as subsets than as list entries."""
    counts = dict(sets.filter(F.col("n_shingles").between(1, most)).groupBy("n_shingles").count().collect())
    best, spent, boundary = 0, 0, 1
    for n in range(1, most + 1):
        spent += counts.get(n, 0) * (sum(comb(n, c) for c in subset_sizes(n, t)) - LIST_COST * _prefix(n, t))
        if spent <= best:
            best, boundary = spent, n
    return boundary


def _entries(words: int, t: Fraction, boundary: int, frequent):
    """Subset keys of light sets, and list entries of every set that can be similar to a heavy one."""

    def subsets(s: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for c in subset_sizes(len(s), t):
            chosen = np.array(list(combinations(range(len(s)), c)))
            yield c, mix(mix(s)[chosen].sum(axis=1, dtype=np.uint64) + np.uint64(c))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = frequent.value
        order = np.argsort(late)
        late = late[order]
        for batch in batches:
            keys, kinds, nodes, sizes, places, seen = [], [], [], [], [], set()
            for s in shingle_sets(batch["text"], words):
                n, node = len(s), _node(s)
                if not n or node in seen:
                    continue
                seen.add(node)
                found = list(subsets(s)) if n <= boundary else []
                if n >= (boundary + 1) * t:
                    rank = np.zeros(n, np.int64)
                    if len(late):
                        at = np.minimum(np.searchsorted(late, s), len(late) - 1)
                        rank = np.where(late[at] == s, order[at] + 1, 0)
                    p = _prefix(n, t)
                    rare = np.flatnonzero(rank == 0)
                    chosen = rare[:p] if len(rare) >= p else np.lexsort((s, rank))[:p]
                    found.append((0, s[chosen]))
                for kind, k in found:
                    keys.append(k)
                    kinds.append(np.full(len(k), kind, np.int32))
                    nodes.append(np.full(len(k), node, np.int64))
                    sizes.append(np.full(len(k), n, np.int32))
                    places.append(np.arange(len(k), dtype=np.int32) if kind == 0 else np.zeros(len(k), np.int32))
            if keys:
                yield pa.record_batch({
                    "key": np.concatenate(keys).view(np.int64), "subset": np.concatenate(kinds),
                    "node": np.concatenate(nodes), "n": np.concatenate(sizes), "place": np.concatenate(places),
                })

    return run


def _light_links(entries: DataFrame, t: Fraction) -> DataFrame:
    """Links (a, b) between light sets that hold the same subset.

    The smallest holder is similar to every holder that is similar to any other one, so it links to all of those.
    """
    hub = entries.groupBy("key", "subset").agg(F.min(F.struct("n", "node")).alias("hub"))
    pairs = entries.join(hub, ["key", "subset"]).filter(F.col("node") != F.col("hub.node"))
    similar = pairs.filter(F.col("subset") * (t.numerator + t.denominator) >= (F.col("n") + F.col("hub.n")) * t.numerator)
    return similar.select(F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct()


def _heavy_components(docs, sets, lists, links, words, percent, boundary) -> DataFrame:
    """The components by `links` and by those found by scanning the inverted lists."""
    # One row per set, so that finding its component costs no more for a set with many list entries.
    members = lists.groupBy("node").agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("place", "key"))).alias("entries")
    )
    members = stash(members.join(sets.select("node", "sketch").dropDuplicates(["node"]), "node"), "lists")
    each = Window.partitionBy("key")
    found = connected_components(links)
    for i in range(HUB_ROUNDS + 1):
        at = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        # A set with few shingles of its own lies in the middle of its group of copies.
        at = at.withColumn("share", F.size("entries") / F.col("n"))
        # Each entry knows the one before it in its set: sets that share both meet in that one's list.
        entry = F.explode(F.transform("entries", lambda e, k: F.struct(e["key"], e["place"], F.get("entries", k - 1)["key"].alias("previous"))))
        at = at.select("node", "n", "sketch", "share", "component", entry.alias("e")).select("*", "e.*").drop("e")
        at = at.withColumn("lo", F.min("component").over(each)).withColumn("hi", F.max("component").over(each)).filter("lo < hi")
        if i < HUB_ROUNDS:
            turn = (F.pmod(F.xxhash64("node"), F.lit(HUB_ROUNDS)) == i).cast("int")
            hub = F.max(F.struct(turn, "share", *SET)).over(each)
            pairs = at.withColumn("hub", hub).select(*SET, *[F.col(f"hub.{c}").alias(f"other_{c}") for c in SET])
            pairs = pairs.filter(_possible(percent, boundary))
        else:
            at = stash(at.withColumn("main", F.mode("component").over(each)).select("key", "previous", "main", *SET), "lists")
            other = at.select("key", *[F.col(c).alias(f"other_{c}") for c in ("previous", *SET)])
            # Of two sets in different components, one is outside the list's main component.
            once = (F.col("other_component") == F.col("main")) | (F.col("component") < F.col("other_component"))
            first = F.coalesce(F.col("previous") != F.col("other_previous"), F.lit(True))
            pairs = at.filter("component != main").join(other, "key").filter(once & first & _possible(percent, boundary))
        pairs = stash(pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct(), "pairs")
        if not pairs.isEmpty():
            links = stash(links.union(_similar(pairs, docs, words, percent)), "links")
            found = connected_components(links)
    return found


def _possible(percent: int, boundary: int):
    """Whether two sets in different components, which meet at their first common shingle, may be similar."""
    total = F.col("n") + F.col("other_n")
    # Enough members must be left to share.
    left = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    # Every member that only one of the sets has changes one bit of its sketch.
    bits = [F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_WORDS)]
    apart = reduce(Column.__add__, bits)
    return (
        (F.col("component") != F.col("other_component")) & (F.greatest("n", "other_n") > boundary)
        & (left * (100 + percent) >= total * percent) & (apart * (100 + percent) <= total * (100 - percent))
    )


def _similar(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar, from the texts themselves."""
    bucket = F.col("node").bitwiseAND((1 << WANTED_BITS) - 1)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    wanted = np.zeros(1 << WANTED_BITS, bool)
    wanted[nodes.select(bucket.alias("bucket")).distinct().toPandas()["bucket"].to_numpy(np.int64)] = True
    given = docs.sparkSession.sparkContext.broadcast(wanted)
    sets = docs.select("text").mapInArrow(_members(words, given), "node long, members array<long>").dropDuplicates(["node"])
    left = sets.select(F.col("node").alias("a"), F.col("members").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").filter(
        both * (100 + percent) >= (F.size("x") + F.size("y")) * percent
    ).select("a", "b")


def _members(words: int, wanted):
    """The sets whose node may be wanted, each once per batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {n: s for s in shingle_sets(batch["text"], words) if wanted.value[(n := _node(s)) & ((1 << WANTED_BITS) - 1)]}
            ends = np.cumsum([0, *map(len, found.values())])
            flat = np.concatenate(list(found.values()) or [np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.record_batch({"node": pa.array(list(found), pa.int64()), "members": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)})

    return run
