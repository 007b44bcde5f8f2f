"""Quality rules learned from labelled texts: an ordered list of threshold conditions on text statistics.

Sequential covering: a rule starts empty and takes the condition that helps most, again and
again; conditions that don't hold up on texts set aside are cut off its end.  The rows it
decides are left out, and the next rule is learned from the rest.  The list becomes one
conditional expression of Spark, which people can read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.llm.storage import stash
from courierflow.llm.words import CASED, mix, ngrams, span_hashes, text_slices, word_spans

# Labelled texts that rules are learned from at most; the ones with the smallest hash of their id.
LABELLED_ROWS = 50_000
# Rules in a list, conditions in a rule and thresholds tried for each statistic, at most.
RULES, CONDITIONS, THRESHOLDS = 12, 4, 64
# A rule counts if this share of the texts set aside that it decides is labelled so, of this many or more.
PRECISION, SUPPORT = 0.9, 10

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_digits", "n_lines", "n_distinct_words"]


def _bytes_of(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


_SYMBOLS, _MARKS, _DIGITS = _bytes_of("#*$%&|<>"), _bytes_of(".,;:!?"), _bytes_of("0123456789")
_UPPER = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _repeats(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a hash occurs again in its row, and whether it occurred there before."""
    key = mix(hashes + mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, before = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[:-1][same]] = True
    before[order[1:][same]] = True
    return again, before


def _slice_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """COUNTS of every text in a run of them."""
    rows = len(offsets) - 1

    def per_row(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marked))[offsets])

    starts, ends, bounds = word_spans(data, offsets)
    word_row = np.repeat(np.arange(rows), np.diff(bounds))
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.subtract.at(inside, ends, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    words = span_hashes(data, starts, ends, CASED)
    whole = np.flatnonzero(word_row[2:] == word_row[:-2])
    again, before = _repeats(word_row[whole], ngrams(words, 3)[whole])
    repeated = np.zeros(len(words), bool)
    for i in range(3):
        repeated[whole[again | before] + i] = True
    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_row = np.searchsorted(offsets, line_starts, "right") - 1
    known_line = _repeats(line_row, span_hashes(data, line_starts, line_ends, CASED))[1]
    known_word = _repeats(word_row, words)[1]
    return {
        "n_words": np.diff(bounds), "word_chars": per_row(inside & (data & 0xC0 != 0x80)), "n_symbols": per_row(_SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_row[known_line], minlength=rows), "n_repeat_words": np.bincount(word_row[repeated], minlength=rows),
        "n_upper": per_row(_UPPER[data]), "n_marks": per_row(_MARKS[data]), "n_digits": per_row(_DIGITS[data]),
        "n_lines": np.bincount(line_row, minlength=rows), "n_distinct_words": np.bincount(word_row[~known_word], minlength=rows),
    }


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (id_col, *COUNTS) of every text; null counts as empty.

    Words are runs of characters other than space and 0x09-0x0D, with case.  `word_chars` counts the
    characters in them, `n_symbols` those of `#*$%&|<>`, `n_dup_lines` the lines with a word that equal
    an earlier one, `n_repeat_words` the words in three-word windows that the text has more than once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                counts = _slice_counts(data, offsets)
                yield pa.record_batch({"id": batch["id"].slice(first, end - first)} | {c: pa.array(counts[c], pa.int64()) for c in COUNTS})

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, "id long, " + ", ".join(f"{c} long" for c in COUNTS)).withColumnRenamed("id", id_col)


def text_shares() -> dict[str, Column]:
    """The statistics that rules are made of, from COUNTS; 0 for texts without words."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return {
        "words": F.col("n_words").cast("double"), "word_length": share("word_chars", "n_words"), "symbols_per_word": share("n_symbols", "n_words"),
        "marks_per_word": share("n_marks", "n_words"), "repeated_words": share("n_repeat_words", "n_words"), "repeated_lines": share("n_dup_lines", "n_lines"),
        "upper_case": share("n_upper", "word_chars"), "digits": share("n_digits", "word_chars"), "distinct_words": share("n_distinct_words", "n_words"),
    }


class Condition(NamedTuple):
    """A statistic above a threshold, or at most as large."""

    name: str
    above: bool
    threshold: float


class Rule(NamedTuple):
    """What holds for texts that meet all conditions."""

    conditions: tuple[Condition, ...]
    good: bool


def _covered(values: np.ndarray, names: Sequence[str], conditions: Sequence[Condition]) -> np.ndarray:
    met = np.ones(len(values), bool)
    for name, above, threshold in conditions:
        met &= (values[:, names.index(name)] > threshold) == above
    return met


def _grown(values: np.ndarray, wanted: np.ndarray, names: Sequence[str]) -> list[Condition]:
    """Conditions taken one by one for the largest gain in information about the wanted rows."""
    conditions: list[Condition] = []
    while len(conditions) < CONDITIONS and len(wanted) and not wanted.all():
        best, now = (0.0, None), np.log2(max(wanted.mean(), 1e-9))
        for j, name in enumerate(names):
            order = np.argsort(values[:, j], kind="stable")
            column, hits = values[order, j], np.append(0, np.cumsum(wanted[order]))
            for threshold in np.unique(np.quantile(column, np.linspace(0, 1, THRESHOLDS + 1), method="lower"))[:-1]:
                below = np.searchsorted(column, threshold, "right")
                for above, hit, size in ((False, hits[below], below), (True, hits[-1] - hits[below], len(column) - below)):
                    gain = hit * (np.log2(hit / size) - now) if hit else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(name, above, float(threshold)))
        if best[1] is None:
            break
        conditions.append(best[1])
        met = _covered(values, names, conditions[-1:])
        values, wanted = values[met], wanted[met]
    return conditions


def _pruned(conditions: list[Condition], values: np.ndarray, wanted: np.ndarray, names: Sequence[str]) -> tuple[float, int, list[Condition]]:
    """The start of the rule that is right most often beyond what it is wrong, with its precision and the rows it decides."""
    best = (-np.inf, 0.0, 0, conditions[:0])
    for end in range(1, len(conditions) + 1):
        met = wanted[_covered(values, names, conditions[:end])]
        worth = (2 * met.sum() - len(met)) / (len(met) + 1)
        if worth > best[0]:
            best = (worth, met.mean() if len(met) else 0.0, len(met), conditions[:end])
    return best[1:]


def learn_rules(values: np.ndarray, good: np.ndarray, names: Sequence[str]) -> tuple[list[Rule], bool]:
    """An ordered list of rules and what holds for rows that none decides, from labelled rows.

    Every third row is set aside for pruning.  Nothing is learned, and all is good, without rows of both kinds.
    """
    rules: list[Rule] = []
    aside = np.arange(len(good)) % 3 == 2
    if not len(good) or good.all() or not good.any():
        return rules, True
    while len(rules) < RULES:
        found = []
        for kind in (False, True):
            conditions = _grown(values[~aside], good[~aside] == kind, names)
            precision, size, conditions = _pruned(conditions, values[aside], good[aside] == kind, names)
            # A rule must also say more than the share of its kind among the remaining rows.
            if conditions and size >= SUPPORT and precision >= max(PRECISION, (good[aside] == kind).mean()):
                found.append((precision, size, Rule(tuple(conditions), kind)))
        if not found:
            break
        rule = max(found, key=lambda f: f[:2])[2]
        rules.append(rule)
        left = ~_covered(values, names, rule.conditions)
        values, good, aside = values[left], good[left], aside[left]
    return rules, bool(good.mean() >= 0.5) if len(good) else True


def verdict(rules: Sequence[Rule], otherwise: bool, statistics: dict[str, Column]) -> Column:
    """The list as one conditional expression: the first rule whose conditions all hold decides."""
    out = None
    for conditions, good in rules:
        met = F.lit(True)
        for name, above, threshold in conditions:
            met &= statistics[name] > threshold if above else statistics[name] <= threshold
        out = out.when(met, F.lit(good)) if out is not None else F.when(met, F.lit(good))
    return F.lit(otherwise) if out is None else out.otherwise(F.lit(otherwise))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (id_col, *COUNTS, base_failed, kept) of every text, by fixed rules and by ones learned from `labels` (id_col, good).

    `base_failed` texts have fewer than 50 words, or more than half of their words in repeated windows;
    they are not kept, and the learned rules decide about the others.  Null labels count as missing.
    Rows without an id are judged like all others; rows that share an id share its label.
    """
    counts = stash(text_counts(docs, id_col, text_col), "counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    statistics = text_shares()
    labelled = counts.filter(~failed).join(labels.filter("good is not null").select(id_col, "good"), id_col)
    sample = labelled.select("good", F.xxhash64(id_col).alias("_at"), id_col, *[c.alias(n) for n, c in statistics.items()])
    rows = sample.orderBy("_at", id_col, "good", *statistics).limit(LABELLED_ROWS).drop("_at", id_col).toPandas()
    rules, otherwise = learn_rules(rows[list(statistics)].to_numpy(np.float64), rows["good"].to_numpy(bool), list(statistics))
    return counts.select("*", failed.alias("base_failed"), (~failed & verdict(rules, otherwise, statistics)).alias("kept"))
