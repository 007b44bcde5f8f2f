import random

import pytest

from courierflow.llm import similar_sets
from courierflow.llm.similar_sets import ngram_components
from courierflow.llm.storage import scratch_dir, stash


def brute(rows, words, percent):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(i, len(s), find(i)) for i, s in sets.items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_equals_brute_force(spark, words, percent):
    # Made-up word sequences: copies, near copies with a few edits, short texts and shared passages.
    rng = random.Random(7)
    texts = [None, "", " \t\n", "One", "one", "two words", "TWO  words", "two", "été x y z", "Été x y z"]
    passage = [f"p{i}" for i in range(30)]
    for size in (5, 8, 10, 12, 15, 18, 25, 60, 200):
        for _ in range(4):
            base = [f"w{rng.randrange(50 if size < 12 else 10**6)}" for _ in range(size)]
            texts += [" ".join(edited(rng, base, rng.randrange(4))) for _ in range(6)]
            texts.append(" ".join(base + base[: rng.randrange(4)]))
            texts.append(" ".join(passage + base))
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, n int").repartition(3)
    got = {tuple(r) for r in ngram_components(docs, words, percent).collect()}
    assert got == brute(rows, words, percent)


def test_empty_table(spark):
    assert ngram_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_pairs_compared_do_not_grow_with_the_square_of_a_group(spark, monkeypatch):
    # Made-up word sequences: 15 groups of 12 near copies, and a passage that all texts share.
    rng = random.Random(11)
    passage = [f"p{i}" for i in range(20)]
    rows = []
    for _ in range(15):
        base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        rows += [" ".join(passage + edited(rng, base, 1)) for _ in range(12)]
    compared = []
    similar = similar_sets._similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(similar_sets, "_similar", counted)
    rows = list(enumerate(rows))
    got = {tuple(r) for r in ngram_components(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    assert got == brute(rows, 4, 85)
    assert sum(compared) < 3 * len(rows)


def test_stashed_tables_leave_no_shuffle_files(spark, left_shuffles):
    rows = spark.range(1000).repartition(7, "id")
    assert left_shuffles(lambda: rows.write.parquet(scratch_dir(spark, "numbers")))
    assert not left_shuffles(lambda: stash(rows, "numbers"))
