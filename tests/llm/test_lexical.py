import math
import re
from collections import Counter

import numpy as np
import pytest

from courierflow.llm import lexical

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(docs, items, k=10):
    """Every document scored for every item, in plain Python."""
    counts = [(i, Counter(re.findall(TERM, (t or "").translate(LOWER)))) for i, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked, out = {}, []
    for item, text in items:
        asked.setdefault(item, set()).update(re.findall(TERM, (text or "").translate(LOWER)))
    for item, terms in asked.items():
        scored = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def made_rows():
    """Made-up texts of few words, with groups of equal ones and long ones."""
    rng = np.random.default_rng(11)
    words = np.array(["the", "The", "of", "é1", "x_y", "a-b", *[f"w{i}" for i in range(60)]])
    share = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(1, 40), p=share / share.sum())) for _ in range(700)]
    texts[100:160] = [texts[100]] * 60
    texts[300] = " ".join(texts[:200])
    docs = [(i * 13 % 701, t) for i, t in enumerate(texts)] + [(5000, None), (5001, ""), (5002, "... --"), (None, texts[100]), (-4, "w1 w2 w3")]
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(25)] + [(30, texts[100]), (31, None), (32, "unseen"), (33, "--"), (1, "w5 w6"), (None, "w7")]
    return docs, items


@pytest.mark.parametrize("shard_rows,pass_terms", [(8192, 10**6), (50, 150)])
def test_search_equals_scoring_everything(spark, monkeypatch, shard_rows, pass_terms):
    docs, items = made_rows()
    monkeypatch.setattr(lexical, "PASS_TERMS", pass_terms)
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = lexical.ranked_search(*tables, shard_rows=shard_rows)
    got = sorted(map(tuple, found.collect()), key=repr)
    assert got == expected(docs, items)


@pytest.mark.parametrize("splits", [1, 4, 256])
def test_intervals_lose_nothing(splits):
    rng = np.random.default_rng(2)
    for size in (1, 2, 9, 200):
        ids = np.sort(rng.choice(1000, size, replace=False))
        dense = rng.integers(0, 5, (size, 6)) * (rng.random((size, 6)) < 0.6)
        row, term = np.nonzero(dense)
        best = lexical.Best(7)
        scored = lexical.Shard(ids, row, term, dense[row, term]).search(np.array([0, 2, 3, 5]), best, splits)
        scores = dense[:, [0, 2, 3, 5]].sum(1)
        want = sorted((-s, i) for s, i in zip(scores, ids, strict=True) if s)[:7]
        assert list(zip(-best.scores, best.ids, strict=True)) == want and scored <= size


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.ranked_search(docs.limit(0), items).collect() == []
    assert lexical.ranked_search(docs, items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in lexical.ranked_search(docs, items).collect()] == [(1, 1, 1)]
