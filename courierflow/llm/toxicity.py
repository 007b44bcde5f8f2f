"""Toxicity classifier on embeddings of subwords.

A word's vector is the average of the vectors of its character n-grams, so a misspelt
or unseen form shares most of its vector with the forms it was learned from.  A
linear softmax over (clean, toxic) reads each word, and a text is as toxic as its
worst words (log-sum-exp): averaged over a long text, a single slur would vanish.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.words import text_slices, word_hashes, word_spans

SIZES = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
EPOCHS = 40
# Labelled texts used at most; the rest of the labels is not read.
LABELLED = 6_000
# The bias when the labels teach nothing: every text then scores well below one half.
UNTAUGHT = -2.0

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13, 32]] = 1


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the n-grams at every byte (one row for each size), and the span of each word with its two edges."""
    starts, ends, bounds = word_spans(data, offsets)
    # An edge before every row keeps words of different rows apart.
    row = np.searchsorted(bounds, np.arange(len(starts)), "right")
    folded = np.insert(_FOLD[data], offsets, 1)
    folded = np.concatenate([folded, np.ones(max(SIZES), np.uint32)])
    n = len(folded) - max(SIZES)
    code, found = np.zeros(n, np.uint32), []
    for i in range(max(SIZES)):
        code = (code ^ folded[i : i + n]) * np.uint32(0x01000193) + np.uint32(i)
        if i + 1 in SIZES:
            found.append((code ^ (code >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS))
    return np.stack(found), starts + row - 1, ends + row + 1


def word_logits(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The toxic logit of every word: the average over its n-grams of their weights."""
    grams, starts, ends = _grams(data, offsets)
    total, number = np.zeros(len(starts)), np.zeros(len(starts))
    for size, row in zip(SIZES, grams, strict=True):
        sums = np.concatenate([[0.0], np.cumsum(weights[row], dtype=np.float64)])
        last = np.maximum(ends - size + 1, starts)
        total += sums[last] - sums[starts]
        number += last - starts
    return total / np.maximum(number, 1)


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 1) -> tuple[np.ndarray, float]:
    """Weight of every n-gram bucket (its vector times the softmax direction) and the bias of a text.

    Embeddings and softmax are trained together by full gradients with per-weight step sizes.
    Labels of a single kind cannot tell texts apart: all weights are then 0.
    """
    if not len(toxic) or toxic.min() == toxic.max():
        return np.zeros(1 << BUCKET_BITS), UNTAUGHT
    # Distinct words by number, their n-grams, and the distinct words of each text.
    numbers: dict[int, int] = {}
    word_grams, doc_words, doc_of = [], [], []
    for first, _, data, offsets in text_slices(texts):
        hashes, bounds = word_hashes(data, offsets)
        grams, starts, ends = _grams(data, offsets)
        ids = np.empty(len(hashes), np.int64)
        for i, h in enumerate(hashes.tolist()):
            at = numbers.get(h)
            if at is None:
                at = numbers[h] = len(numbers)
                word_grams.append(np.concatenate([g[starts[i] : max(ends[i] - n + 1, starts[i])] for n, g in zip(SIZES, grams, strict=True)]))
            ids[i] = at
        for d, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            own = np.sort(ids[a:b])
            own = own[np.diff(own, prepend=-1) > 0]
            doc_words.append(own)
            doc_of.append(np.full(len(own), first + d))
    sizes = np.array([len(g) for g in word_grams])
    flat = np.concatenate(word_grams).astype(np.int32)
    begins = np.cumsum(sizes) - sizes
    del word_grams, numbers
    words, docs = np.concatenate(doc_words), np.concatenate(doc_of)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    direction = rng.normal(0, 1, DIMENSIONS)
    bias, want = -np.log(len(words) / len(toxic)) - 2.0, toxic.astype(float)
    balance = np.where(toxic > 0, 0.5 / want.mean(), 0.5 / (1 - want.mean()))
    seen = np.full(1 << BUCKET_BITS, 1e-12)
    seen_direction, seen_bias = 1e-12, 1e-12
    for _ in range(EPOCHS):
        weights = (vectors @ direction).astype(np.float32)
        logit = np.add.reduceat(weights[flat], begins) / sizes
        each = np.exp(np.minimum(logit[words], 30.0))
        total = np.bincount(docs, each, len(toxic)) + 1e-9
        error = (1 / (1 + np.exp(-np.log(total) - bias)) - want) * balance
        push = np.bincount(words, each / total[docs] * error[docs], len(sizes))
        slope = np.bincount(flat, np.repeat(push / sizes, sizes), len(weights))
        turn = slope @ vectors
        seen = 0.9 * seen + slope**2
        seen_direction = 0.9 * seen_direction + turn @ turn
        seen_bias = 0.9 * seen_bias + error.sum() ** 2
        vectors -= (0.5 * slope / np.sqrt(seen))[:, None] * direction / (direction @ direction) ** 0.5
        direction -= 0.1 * turn / seen_direction**0.5
        bias -= 0.1 * error.sum() / seen_bias**0.5
    return vectors @ direction, float(bias)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all rows of a partition, as one row; none for an empty one."""
    sample = list(batches)
    if sum(map(len, sample)):
        weights, bias = train(pa.concat_arrays([b["text"] for b in sample]), np.concatenate([b["toxic"].to_numpy() for b in sample]))
        yield pa.record_batch({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary()), "bias": [bias]})


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (id_col, score) for every document: the probability of being toxic, learned from `labels` (id_col, toxic 0/1).

    Up to LABELLED of the labels that belong to a document, chosen by a hash of the id, train
    the model in one task.  Only the text is read; null and empty texts have a score near 0.
    Without both toxic and clean labelled documents, every score is below 0.5.
    """
    labels = labels.filter(F.col("toxic").isNotNull()).groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    chosen = labels.join(docs.select(id_col), id_col, "left_semi").orderBy(F.xxhash64(id_col), id_col).limit(LABELLED)
    texts = docs.select(id_col, F.col(text_col).alias("text"))
    # Sorted, so that a repeated task learns the same model.
    sample = texts.join(F.broadcast(chosen), id_col).repartition(1).sortWithinPartitions(id_col, "text").select("text", "toxic")
    learned = sample.mapInArrow(_fit, "weights binary, bias double").collect()
    weights, bias = (np.frombuffer(learned[0].weights, np.float32), learned[0].bias) if learned else (np.zeros(1 << BUCKET_BITS, np.float32), UNTAUGHT)
    model = docs.sparkSession.sparkContext.broadcast((weights, bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch in batches:
            scores = [np.zeros(0)]
            for _, _, data, offsets in text_slices(batch["text"]):
                each = np.exp(np.minimum(word_logits(data, offsets, weights), 30.0))
                bounds = word_spans(data, offsets)[2]
                sums = np.array([each[a:b].max(initial=0) + _rest(each[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
                scores.append(1 / (1 + np.exp(-np.log(sums + 1e-9) - bias)))
            yield pa.record_batch({id_col: batch[id_col], "score": np.concatenate(scores)})

    return texts.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def _rest(each: np.ndarray) -> float:
    """What the distinct values below the largest add, so that repeated words count once as in training."""
    each = np.sort(each)
    return float(each[np.diff(each, append=np.inf) > 0][:-1].sum())
