"""Ranked search of documents by words, over posting lists with range-maximum tables.

Every posting holds a term's impact on its document's score.  A sparse table over
the impacts gives the largest one of any range of a posting list, so the sum over an
item's terms bounds the score of every document in an interval.  The search scores the
document with the largest impact of the most promising intervals, splits them there, and
ends when no interval can hold a better document than the ones found.

Each task searches its own documents and keeps what it found from one shard to the next;
only the best of every task are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.llm.storage import stash
from courierflow.llm.words import distinct, text_slices, word_hashes

# Terms of the items searched for in one pass; more items take more passes.
PASS_TERMS = 1_000_000
# Documents whose posting lists are in memory together.
SHARD_ROWS = 8192
# Intervals split together.
SPLITS = 256

# Terms are runs of ASCII letters, ASCII digits and all characters from U+0080 on.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Columns (item, terms): the distinct term hashes of every row of `items`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = []
            for _, _, data, offsets in text_slices(batch["text"]):
                hashes, bounds = word_hashes(data, offsets, BETWEEN_TERMS)
                terms += [distinct(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch({"item": batch["item"], "terms": pa.array(terms, pa.list_(pa.int64()))})

    chosen = items.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, "item long, terms array<long>")


def _known_terms(docs: DataFrame, vocabulary, id_col: str, text_col: str) -> DataFrame:
    """Columns (doc, n, terms, counts): a text's number of terms, and how often it has those of the sorted vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                hashes, bounds = word_hashes(data, offsets, BETWEEN_TERMS)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                row = np.repeat(np.arange(end - first), np.diff(bounds))
                both, counts = np.unique((row * len(known) + at)[known[at] == hashes], return_counts=True)
                lists = np.searchsorted(both, np.arange(end - first + 1) * len(known)).astype(np.int32)
                yield pa.record_batch({
                    "doc": batch["doc"].slice(first, end - first), "n": np.diff(bounds),
                    "terms": pa.ListArray.from_arrays(lists, pa.array(both % len(known), pa.int32())),
                    "counts": pa.ListArray.from_arrays(lists, pa.array(counts, pa.int32())),
                })

    chosen = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, "doc long, n long, terms array<int>, counts array<int>")


def _document_counts(found: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=terms)
        term = np.flatnonzero(total)
        yield pa.record_batch({"term": term, "df": total[term]})

    out = np.zeros(terms, np.int64)
    for term, df in found.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df")).toLocalIterator():
        out[term] = df
    return out


class Best:
    """The k best documents of one item so far: the highest scores above 0, equal ones by ascending id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        new = scores > 0 if len(self.ids) < self.k else scores >= self.scores[-1]
        scores, ids = np.append(self.scores, scores[new]), np.append(self.ids, ids[new])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]

    def beaten_by(self, bounds: np.ndarray, first_ids: np.ndarray) -> np.ndarray:
        """Whether documents with these scores at most, and these ids at least, could belong to the best."""
        if len(self.ids) < self.k:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (first_ids < self.ids[-1]))


class Shard:
    """Posting lists of some documents in ascending id order, one after the other, with their range-maximum table."""

    def __init__(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray):
        """One posting for each entry of `row` (place in `ids`), `term` and `impact`."""
        order = np.lexsort((row, term))
        self.ids, self.row, self.impact = ids, row[order], np.append(impact[order], 0)
        self.keys = np.append(term[order] * len(ids) + self.row, np.iinfo(np.int64).max)
        longest = np.bincount(term).max(initial=0)
        # top[j][i]: the first place of the largest impact among the 2**j postings from i on.
        self.top = np.zeros((max(1, int(longest).bit_length()), len(row) + 1), np.int32)
        self.top[0] = np.arange(len(row) + 1)
        for j in range(1, len(self.top)):
            half = 1 << (j - 1)
            a, b = self.top[j - 1, :-half], self.top[j - 1, half:]
            self.top[j] = self.top[j - 1]
            self.top[j, :-half] = np.where(self.impact[b] > self.impact[a], b, a)

    def _peaks(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals given as posting ranges [low, high) of every term: the score bound, and the row of the largest impact."""
        size = high - low
        j = np.frexp(np.maximum(size, 1))[1] - 1
        a, b = self.top[j, low], self.top[j, np.maximum(high - (1 << j), 0)]
        at = np.where(self.impact[b] > self.impact[a], b, a)
        value = np.where(size > 0, self.impact[at], 0)
        best = at[np.arange(len(at)), value.argmax(1)]
        return value.sum(1), self.row[np.minimum(best, len(self.row) - 1)]

    def search(self, terms: np.ndarray, best: Best, splits: int = SPLITS) -> int:
        """Add to `best` every document that belongs there by the sum of its impacts; returns how many were scored."""
        if not len(self.row) or not len(terms):
            return 0
        base, scored = terms.astype(np.int64) * len(self.ids), 0
        low, high = np.searchsorted(self.keys, base)[None], np.searchsorted(self.keys, base + len(self.ids))[None]
        first = np.zeros(1, np.int64)
        bound, split = self._peaks(low, high)
        while True:
            open_ = np.flatnonzero(best.beaten_by(bound, self.ids[first]))
            if not len(open_):
                return scored
            if len(open_) > splits:
                order = np.argpartition(-bound[open_], splits)
                now, later = open_[order[:splits]], open_[order[splits:]]
            else:
                now, later = open_, open_[:0]
            row = split[now]
            at = np.searchsorted(self.keys, base + row[:, None])
            has = self.keys[at] == base + row[:, None]
            best.add((self.impact[at] * has).sum(1), self.ids[row])
            scored += len(row)
            parts_low, parts_high = np.concatenate([low[now], at + has]), np.concatenate([at, high[now]])
            parts_first = np.concatenate([first[now], np.minimum(row + 1, len(self.ids) - 1)])
            parts_bound, parts_split = self._peaks(parts_low, parts_high)
            low, high = np.concatenate([low[later], parts_low]), np.concatenate([high[later], parts_high])
            first = np.concatenate([first[later], parts_first])
            bound, split = np.concatenate([bound[later], parts_bound]), np.concatenate([split[later], parts_split])


def _shards(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, total: int, rows: int) -> Iterator[Shard]:
    """The documents in runs of `rows`, with the impact of every posting."""
    held, size = [], 0

    def build() -> Shard:
        table = pa.Table.from_batches(held).filter(pa.compute.field("doc").is_valid()).sort_by("doc").combine_chunks()
        lists = table["terms"].combine_chunks()
        row = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
        term, tf = lists.flatten().to_numpy().astype(np.int64), table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        m = 10 + 90 * table["n"].to_numpy() * documents // max(total, 1)
        return Shard(table["doc"].to_numpy(), row, term, weights[term] * (10**9 * tf // (1000 * tf + 8 * m[row])))

    for batch in batches:
        for part in (batch.slice(i, rows) for i in range(0, len(batch), rows)):
            if size + len(part) > rows:
                yield build()
                held, size = [], 0
            held.append(part)
            size += len(part)
    if held:
        yield build()


def _one_pass(docs: DataFrame, asked: dict[int | None, np.ndarray], k: int, shard_rows: int, id_col: str, text_col: str) -> DataFrame:
    """The best documents of each item in `asked`, which maps items to their term hashes."""
    context = docs.sparkSession.sparkContext
    known = distinct(np.concatenate(list(asked.values())))
    found = stash(_known_terms(docs, context.broadcast(known), id_col, text_col), "terms")
    documents, total = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts = _document_counts(found, len(known))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in counts], np.int64)
    searched = context.broadcast((weights, [(item, np.searchsorted(known, terms)) for item, terms in asked.items()]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, items = searched.value
        best = [Best(k) for _ in items]
        for shard in _shards(batches, weights, documents, total, shard_rows):
            for (_, terms), own in zip(items, best, strict=True):
                shard.search(terms, own)
        for (item, _), own in zip(items, best, strict=True):
            yield pa.record_batch({"item_id": pa.array([item] * len(own.ids), pa.int64()), "doc_id": own.ids, "score": own.scores})

    return found.mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Columns (item_id, rank, doc_id, score): for every item the k documents with the highest scores above 0.

    Terms are runs of ASCII letters and digits and of all other characters from U+0080 on, with A-Z
    lower-cased.  Rarer terms, more occurrences and shorter documents score higher, in whole numbers.
    Equal scores go by ascending document id.  Null and empty texts have no terms.  Rows with the same
    item id are one item.  Documents without an id count in all statistics but are not returned.
    """
    wanted = stash(_item_terms(items, item_col, item_text_col), "items")
    passes = -(-wanted.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0] // PASS_TERMS)
    out = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for i in range(passes):
        asked: dict[int | None, np.ndarray] = {}
        for item, terms in wanted.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).toLocalIterator():
            own = np.array(terms, np.int64).view(np.uint64)
            asked[item] = distinct(np.concatenate([asked.get(item, own[:0]), own]))
        if any(len(terms) for terms in asked.values()):
            out = out.unionByName(_one_pass(docs, asked, k, shard_rows, id_col, text_col))
    ranked = out.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
