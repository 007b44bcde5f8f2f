"""Language model scoring with a hashed maximum-entropy model.

A word's probability starts from classes: P(class | words before) times P(word | class).
The first factor is a softmax over classes with hashed weights for the word before, the
two words before, and the word before the last (a skip).  It is trained by gradient steps
on every partition of the training texts, and the partitions' weights are averaged.  The
second keeps one weight for each word, the log of its count plus one.

Every context then has weights of its own for the words that followed it: first the skip,
then the word before, then the two words before.  Their best values, given the distribution
so far, are known: they turn p into (n(context, word) + k p) / (n(context) + k), which sums to
one again.  So they come from counts over all training texts, without a bound on the number of
contexts.  The counts are summed by key in buckets whose number follows the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.llm.storage import shuffles_dropped, stash
from courierflow.llm.words import mix, span_hashes, text_slices, word_spans

CLASSES = 32
FEATURE_BITS = 12
STEP = 0.5
STEP_TOKENS = 8192
# Weights are summed in this many separate blocks.
BLOCKS = 64
# Texts are counted and scored in chunks of this size, and the counts summed in a bucket for every so many bytes of text.
CHUNK_BYTES = 1 << 22
BUCKET_BYTES = 1 << 23
# Keys are counted in this many parts, one after the other, so that only one part's keys are on disk at a time.
PARTS = 3
# Of a part's keys, this many bytes are compared within their bucket; the counts of words are given out and must be right.
KEY_BYTES = (7, 5, 5)
# How many occurrences the distribution so far is worth to a skip, a word before, and two words before.
TRUST = (1000.0, 300.0, 10.0)

END = np.uint64(0x5851F42D4C957F2D)
_U = np.uint64


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: hash and class of every word and end, and where each row's begin.

    The class of a word comes from its last two bytes; the end has class 0 to itself.
    """
    for _, _, data, offsets in text_slices(texts):
        starts, ends, bounds = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        folded = np.where((data > 64) & (data < 91), data + 32, data).astype(np.uint64)
        tail = folded[ends - 1] << _U(8) | np.where(ends - starts > 1, folded[ends - 2], 0) if len(ends) else np.zeros(0, _U)
        classes = 1 + (mix(tail) % _U(CLASSES - 1)).astype(np.int64)
        rows = np.arange(1, len(bounds))
        yield np.insert(hashes, bounds[1:], END), np.insert(classes, bounds[1:], 0), np.concatenate([[0], bounds[1:] + rows])


def _before(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token the one before it in the same row, and the one before that."""
    before = np.concatenate([[END], hashes[:-1]])
    before[bounds[:-1]] = END
    skipped = np.concatenate([[END], before[:-1]])
    skipped[bounds[:-1]] = END
    return before, skipped


def _features(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Three buckets for every token, from the words before it in the same row."""
    before, skipped = _before(hashes, bounds)
    shift = _U(64 - FEATURE_BITS)
    kinds = (before, before * _U(3) + mix(skipped), skipped + _U(7))
    return np.stack([(mix(x) >> shift).astype(np.int64) + (i << FEATURE_BITS) for i, x in enumerate(kinds)])


def _probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = weights[features[0]]
    logits += weights[features[1]]
    logits += weights[features[2]]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _descend(weights: np.ndarray, features: np.ndarray, classes: np.ndarray, seen: np.ndarray) -> None:
    """One gradient step on a batch; rare features take larger steps than frequent ones."""
    slope = _probabilities(features, weights)
    slope[np.arange(len(classes)), classes] -= 1
    for row in features:
        order = np.argsort(row)
        ordered = row[order]
        first = np.flatnonzero(np.diff(ordered, prepend=-1))
        sums = np.add.reduceat(slope[order], first, axis=0)
        at = ordered[first]
        seen[at] += (sums**2).mean(axis=1)
        weights[at] -= STEP * sums / np.sqrt(seen[at] + 1e-6)[:, None]


def _train(texts: DataFrame, start: np.ndarray) -> np.ndarray:
    """The average of the weights that each partition reaches from `start`, weighted by its tokens."""
    given = texts.sparkSession.sparkContext.broadcast(start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen, tokens = given.value.copy(), np.zeros(len(given.value), np.float32), 0
        for batch in batches:
            for hashes, classes, bounds in _tokens(batch["text"]):
                features = _features(hashes, bounds)
                for at in range(0, len(classes), STEP_TOKENS):
                    _descend(weights, features[:, at : at + STEP_TOKENS], classes[at : at + STEP_TOKENS], seen)
                tokens += len(classes)
        if tokens:
            parts = np.split(weights * np.float32(tokens), BLOCKS)
            yield pa.record_batch({"block": np.arange(BLOCKS), "tokens": np.full(BLOCKS, tokens), "weights": [p.tobytes() for p in parts]})

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(start.size // BLOCKS)
        for x in parts["weights"]:
            total += np.frombuffer(x.as_py(), np.float32)
        total /= sum(parts["tokens"].to_pylist())
        return pa.table({"block": parts["block"][:1], "weights": [total.astype(np.float32).tobytes()]})

    moved = texts.mapInArrow(run, "block long, tokens long, weights binary")
    rows = moved.groupBy("block").applyInArrow(add, "block long, weights binary").collect()
    if not rows:
        return start
    return np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(rows)]).reshape(start.shape)


def _vocabulary(texts: DataFrame) -> DataFrame:
    """Columns (word, class, n): how often each token occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(_tokens(batch["text"]))
            if not parts:
                continue
            hashes = np.concatenate([p[0] for p in parts])
            order = np.argsort(hashes)
            hashes, classes = hashes[order], np.concatenate([p[1] for p in parts])[order]
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            yield pa.record_batch({"word": hashes[first].view(np.int64), "class": classes[first], "n": np.diff(first, append=len(hashes))})

    return texts.mapInArrow(run, "word long, class long, n long").groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


def _chunks(texts: DataFrame) -> DataFrame:
    """Columns (chunk, size, rows): the rows of `texts`, about CHUNK_BYTES at a time, as a compressed Arrow stream."""

    def packed(rows: pa.RecordBatch) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(rows)
        return sink.getvalue().to_pybytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Empty texts have a size too.
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 64
            filled = np.cumsum(sizes)
            first = np.flatnonzero(np.diff((filled - sizes) // CHUNK_BYTES, prepend=-1))
            if len(first):
                rows = [packed(batch.slice(a, b - a)) for a, b in zip(first, [*first[1:], len(sizes)], strict=True)]
                yield pa.record_batch({"size": np.add.reduceat(sizes, first), "rows": pa.array(rows, pa.binary())})

    return stash(texts.mapInArrow(run, "size long, rows binary").withColumn("chunk", F.monotonically_increasing_id()), "chunks")


def _rows(packed: pa.Scalar) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The ids, held-out marks and texts of a chunk."""
    rows = pa.ipc.open_stream(packed.as_py()).read_all().combine_chunks()
    return tuple(rows[name].combine_chunks() for name in ("id", "held_out", "text"))


def _chunk_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What _tokens yields, for all rows at once."""
    hashes, classes, bounds = zip(*_tokens(texts), strict=True)
    return np.concatenate(hashes), np.concatenate(classes), np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for b in bounds]))])


def _keys(hashes: np.ndarray, bounds: np.ndarray, part: int) -> np.ndarray:
    """Even keys of what is counted at every token in one of the PARTS, one kind after the other.

    The word, the word after its skip, and the skip alone; the word after the word before; the word after both.
    """
    before, skipped = _before(hashes, bounds)
    if part == 0:
        kinds = np.concatenate([hashes, hashes * _U(5) + skipped, skipped * _U(9) + _U(1)])
    elif part == 1:
        kinds = hashes * _U(3) + before
    else:
        kinds = hashes * _U(7) + before * _U(3) + skipped
    return mix(kinds) & ~_U(1)


def _pack(values: np.ndarray) -> bytes:
    """Counts or differences of keys in few bytes: their number, then all lowest bytes, all second ones and so on.

    Each of these is compressed by itself, after its length.
    """
    parts = [len(values).to_bytes(4, "little")]
    for plane in values.astype("<u8").view(np.uint8).reshape(-1, 8).T:
        part = pa.compress(plane.tobytes(), "zstd", asbytes=True) if plane.any() else b""
        parts += [len(part).to_bytes(4, "little"), part]
    return b"".join(parts)


def _unpack(packed: bytes) -> np.ndarray:
    number, at = int.from_bytes(packed[:4], "little"), 4
    values = np.zeros((number, 8), np.uint8)
    for i in range(8):
        size = int.from_bytes(packed[at : at + 4], "little")
        if size:
            values[:, i] = np.frombuffer(pa.decompress(packed[at + 4 : at + 4 + size], number, "zstd", asbytes=True), np.uint8)
        at += 4 + size
    return values.view("<u8").ravel()


def _counts(chunks: DataFrame, part: int) -> DataFrame:
    """Columns (chunk, bucket, counts): how often the distinct keys of every chunk, in order, occur in all training texts.

    A chunk sends each of its keys once, so frequent words and contexts weigh no more than others.
    """
    with shuffles_dropped(chunks.sparkSession):
        size = chunks.agg(F.sum("size")).first()[0] or 0
    bits = max(0, int(size // BUCKET_BYTES).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, packed in zip(batch["chunk"], batch["rows"], strict=True):
                _, held_out, texts = _rows(packed)
                hashes, _, bounds = _chunk_tokens(texts)
                learned = np.repeat(~held_out.fill_null(True).to_numpy(zero_copy_only=False), np.diff(bounds))
                # The lowest bit says whether the token is learned from.
                keys = _keys(hashes, bounds, part).reshape(-1, len(hashes))
                keys |= learned.astype(_U)
                keys = np.sort(keys, axis=None)
                first = np.flatnonzero(np.append(True, keys[1:] >> _U(1) != keys[:-1] >> _U(1)))
                counts, keys = np.add.reduceat(keys & _U(1), first), keys[first]
                buckets = keys >> _U(63 - bits) >> _U(1)
                inner = keys << _U(bits) >> _U(64 - 8 * KEY_BYTES[part])
                at = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
                spans = list(zip(at, [*at[1:], len(keys)], strict=True))
                yield pa.record_batch({
                    "chunk": np.full(len(at), chunk.as_py()), "bucket": buckets[at].astype(np.int64),
                    "keys": pa.array([_pack(np.diff(inner[a:b], prepend=_U(0))) for a, b in spans], pa.binary()), "counts": pa.array([_pack(counts[a:b]) for a, b in spans], pa.binary()),
                })

    def add(parts: pa.Table) -> pa.Table:
        sent = [np.cumsum(_unpack(x.as_py()), dtype=_U) for x in parts["keys"]]
        ends, keys = np.cumsum([len(x) for x in sent]), np.concatenate(sent)
        counts = np.concatenate([_unpack(x.as_py()) for x in parts["counts"]])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts[order] = np.repeat(np.add.reduceat(counts[order], first), np.diff(first, append=len(keys)))
        return pa.table({"chunk": parts["chunk"], "bucket": parts["bucket"], "counts": pa.array([_pack(x) for x in np.split(counts, ends[:-1])], pa.binary())})

    sent = chunks.select("chunk", "rows").mapInArrow(count, "chunk long, bucket long, keys binary, counts binary")
    return stash(sent.groupBy("bucket").applyInArrow(add, "chunk long, bucket long, counts binary"), "counts")


def _refine(start: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The probability of every token, from its probability by classes and the counts of its keys."""
    word, after_skip, skips, after_one, after_two = counts
    # A context occurs as often as it ends in a token; the one of a row's first token, as often as there are ends.
    ones, twos = np.roll(word, 1), np.roll(after_one, 1)
    twos[bounds[:-1]] = ones[bounds[:-1]]
    for trust, both, context in zip(TRUST, (after_skip, after_one, after_two), (skips, ones, twos), strict=True):
        start = (both + trust * start) / (context + trust)
    return start


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows of `docs` that are not `held_out`, and score all.

    Columns (id_col, held_out, n_tokens, n_known, train_tokens, base_score, score): log10
    probabilities of the whole text by single-word counts with one added, and by the model.
    Every text ends with an end token; null and empty texts have only that.  Every row is scored by
    itself, so ids may be null or repeated.  Texts that were learned from score higher than new ones.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    learned = texts.filter(~F.col("held_out")).select("text")
    with shuffles_dropped(spark):
        by_class = _vocabulary(learned).groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    n_total, n_words = int(by_class["n"].sum()), int(by_class["words"].sum())
    # Each class keeps one count for all the words it has not seen.
    class_total = np.ones(CLASSES)
    class_total[by_class["class"]] += (by_class["n"] + by_class["words"]).to_numpy(float)
    start = np.zeros((3 << FEATURE_BITS, CLASSES), np.float32)
    start[:] = np.log(class_total / class_total.sum()) / 3
    with shuffles_dropped(spark):
        model = spark.sparkContext.broadcast((_train(learned, start), class_total))
    kind = texts.schema["id"].dataType.simpleString()

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        weights, class_total = model.value
        ids, held, said = _rows(chunk["rows"][0])
        hashes, classes, bounds = _chunk_tokens(said)
        counts = []
        for part in range(PARTS):
            own = answers.filter(pc.field("part") == part).sort_by("bucket")["counts"]
            place = np.unique(_keys(hashes, bounds, part), return_inverse=True)[1]
            counts.extend(np.concatenate([_unpack(x.as_py()) for x in own]).astype(float)[place].reshape(-1, len(hashes)))
        features, chances = _features(hashes, bounds), np.empty(len(hashes))
        for i in range(0, len(hashes), STEP_TOKENS):
            own = classes[i : i + STEP_TOKENS]
            chances[i : i + STEP_TOKENS] = _probabilities(features[:, i : i + STEP_TOKENS], weights)[np.arange(len(own)), own]
        chances = _refine(np.maximum(chances, 1e-30) * (counts[0] + 1) / class_total[classes], counts, bounds)
        first, n_tokens = bounds[:-1], np.diff(bounds)
        base = np.add.reduceat(np.log10(counts[0] + 1), first) - n_tokens * np.log10(n_total + n_words + 1)
        return pa.table({
            "id": ids, "held_out": held, "n_tokens": n_tokens, "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), first),
            "train_tokens": np.full(len(first), n_total), "base_score": base, "score": np.add.reduceat(np.log10(chances), first),
        })

    chunks = _chunks(texts)
    counted = reduce(DataFrame.unionByName, [_counts(chunks, part).withColumn("part", F.lit(part)) for part in range(PARTS)])
    both = chunks.drop("size").groupBy("chunk").cogroup(counted.groupBy("chunk"))
    scored = both.applyInArrow(score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
