"""Quality filter by importance resampling.

Two generative models over hashed word unigrams and bigrams, one of target texts and
one of all texts, give every document a log ratio: how much likelier it is as a
target text, at equal length.  Gumbel noise added to it turns the k largest keys into a sample
without replacement, weighted by that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.storage import stash
from courierflow.llm.words import ngrams, text_slices, word_hashes

BUCKET_BITS = 14
# Labelled rows used at most; the rest of the labels is not read.
LABELLED = 50_000
# Losing a good document counts as much as keeping this many bad ones.
GOOD_WEIGHT = 20
# Every text counts as one of this many n-grams, so that long texts don't outweigh short ones, and
# starts with this many that say nothing.
EVIDENCE = 100
PRIOR = 10
# Share of the raw model in the target model.
MIXED = 0.1


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of rows: the bucket of every unigram and bigram, and where each row's begin (two per word)."""
    shift = np.uint64(64 - BUCKET_BITS)
    for _, _, data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets)
        found = np.empty(2 * len(words), np.int64)
        found[::2] = words >> shift
        # The last word of a row has no bigram and counts twice.
        found[1::2] = found[::2]
        found[1:-2:2] = ngrams(words, 2) >> shift
        last = bounds[1:][np.diff(bounds) > 0] - 1
        found[2 * last + 1] = found[2 * last]
        yield found, 2 * bounds


def _bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts, and in those marked as target."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for target, texts in enumerate((batch["text"], batch["text"].filter(batch["target"]))):
                for found, _ in _features(texts):
                    total[target] += np.bincount(found, minlength=1 << BUCKET_BITS)
        yield pa.record_batch({"bucket": np.arange(1 << BUCKET_BITS), "every": total[0], "target": total[1]})

    counts = docs.mapInArrow(run, "bucket long, every long, target long").groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("target").alias("target"))
    rows = counts.toPandas()
    total = np.zeros((2, 1 << BUCKET_BITS))
    total[:, rows["bucket"]] = rows[["every", "target"]].to_numpy().T
    return total


def importance_keys(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Columns (id_col, log_ratio, key, good) for every document.

    `labels` has (id_col, good boolean).  Half of its good rows are the target; `good` is null but for
    the other half of the labels, on which the target model is untried.
    Null and empty texts have log ratio 0.  The noise depends on the id and the seed alone.
    """
    labels = labels.filter(F.col("good").isNotNull()).groupBy(id_col).agg(F.min("good").alias("good"))
    labels = labels.orderBy(F.xxhash64(id_col), id_col).limit(LABELLED).withColumn("learned", F.xxhash64(id_col, F.lit("half")) % 2 == 0)
    known = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(labels), id_col, "left")
    every, target = _bucket_counts(known.select("text", F.coalesce(F.col("good") & F.col("learned"), F.lit(False)).alias("target")))
    # The target model is mixed with the raw one, which bounds what a word unseen in the target can say.
    seen, ratio = every > 0, np.zeros(len(every))
    if target.sum():
        ratio[seen] = np.log(MIXED + (1 - MIXED) * (target[seen] / target.sum()) / (every[seen] / every.sum()))
    ratio = docs.sparkSession.sparkContext.broadcast(ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.zeros(0)]
            for found, bounds in _features(batch["text"]):
                total = np.concatenate([[0.0], np.cumsum(ratio.value[found])])
                sums.append(EVIDENCE * (total[bounds[1:]] - total[bounds[:-1]]) / (np.diff(bounds) + PRIOR))
            yield pa.record_batch({id_col: batch[id_col], "good": batch["good"], "log_ratio": np.concatenate(sums)})

    kind = docs.schema[id_col].dataType.simpleString()
    scored = known.select(id_col, F.when(~F.col("learned"), F.col("good")).alias("good"), "text").mapInArrow(run, f"`{id_col}` {kind}, good boolean, log_ratio double")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return scored.select(id_col, "log_ratio", (F.col("log_ratio") - F.log(-F.log(uniform))).alias("key"), "good")


def calibrated_count(keys: DataFrame) -> int:
    """How many documents to sample: those above the key that best parts good from bad labelled ones."""
    known = keys.filter("good is not null").select("key", "good").toPandas().sort_values("key")
    good = known["good"].to_numpy(bool)
    cost = np.concatenate([[0], np.cumsum(np.where(good, GOOD_WEIGHT, -1))])
    at = int(np.argmin(cost))
    cut = float(known["key"].iloc[at - 1]) if at else -np.inf
    return keys.filter(F.col("key") > cut).count()


def gumbel_top_k(keys: DataFrame, k: int, id_col: str = "doc_id") -> DataFrame:
    """`keys` with a column kept: true for exactly the k largest keys (all, if fewer), ties to smaller ids.

    The k-th key is found by counting in ever narrower ranges, so no task sorts or gathers all rows.
    """
    low, high, total = keys.agg(F.min("key"), F.max("key"), F.count("*")).first()
    if k >= total or k <= 0:
        return keys.withColumn("kept", F.lit(k > 0))
    above = 0
    while True:
        inside = keys.filter(F.col("key").between(low, high))
        step = (high - low) / 1024
        rows = inside.groupBy(F.floor((F.col("key") - low) / step).alias("bin") if step else F.lit(0).alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")
        ).orderBy(F.desc("bin")).collect()
        for row in rows:
            if above + row.n >= k:
                break
            above += row.n
        if (row.low, row.high) == (low, high) or row.n <= 1000:
            break
        low, high = row.low, row.high
    last = keys.filter(F.col("key").between(row.low, row.high)).orderBy(F.desc("key"), id_col).limit(k - above)
    edge = last.orderBy("key", F.desc(id_col)).first()
    return keys.withColumn("kept", (F.col("key") > edge["key"]) | ((F.col("key") == edge["key"]) & (F.col(id_col) <= edge[id_col])))


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (id_col, log_ratio, key, kept) for every document; k is calibrated on the labels unless given."""
    keys = stash(importance_keys(docs, labels, id_col, text_col), "keys")
    return gumbel_top_k(keys, calibrated_count(keys) if k is None else k, id_col).drop("good")
