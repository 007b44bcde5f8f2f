import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courierflow.llm import toxicity
from courierflow.llm.language_model import score_texts
from courierflow.llm.preferences import format_preferences
from courierflow.llm.quality import gumbel_top_k, resample
from courierflow.llm.toxicity import toxicity_scores


@pytest.fixture(scope="module")
def texts():
    # Made-up words; every fourth text holds an invented slur, spelt a little differently each time.
    rng = random.Random(3)
    words = ["".join(rng.choice("abdegilmnorstu") for _ in range(rng.randrange(2, 8))) for _ in range(300)]
    rows = []
    for i in range(400):
        said = rng.choices(words, k=rng.randrange(1, 80))
        if i % 4 == 0:
            said[rng.randrange(len(said))] = "zxqvork" + rng.choice(["", "s", "er", "ish", "!", "y"]) + rng.choice(["", ",", "."])
        rows.append((i, " ".join(said)))
    return [*rows, (400, None), (401, ""), (402, " \n "), (403, "x" * 100_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", 0.5) for i, t in texts], "doc_id long, text string, id string, score double").repartition(3)


def test_base_score_equals_counting(docs, texts):
    held = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7) == 2
    got = {r.doc_id: r for r in score_texts(docs, held).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts}
    out = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, ws in tokens.items() if i not in out for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in out, len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0


def test_counting_leaves_no_shuffle_files(docs, left_shuffles):
    assert not left_shuffles(lambda: score_texts(docs, F.lit(False)))


def test_unseen_spellings_are_toxic(spark, docs, texts):
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400) if i % 5], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == (i % 4 == 0) for i in range(0, 400, 5)]
    assert sum(right) >= 0.95 * len(right)
    assert max(got[i] for i in (400, 401, 402)) < 0.5


def test_context_tells_words_of_one_class_apart(spark):
    # Made-up pairs of words; all second words end alike and are equally frequent, and so are many more contexts than classes.
    rng = random.Random(5)
    rows = [(i, " ".join(f"{k}q {k}zzend" for k in rng.choices(range(5000), k=200))) for i in range(700)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 20).filter("held_out").collect()
    # Every second word follows from the first, which saves nearly half of the digits.
    assert len(got) == 20 and all(r.score > 0.75 * r.base_score for r in got)


def test_rows_without_an_own_id_keep_their_rare_words(spark):
    # Made-up words, too many for a task to hold all counts.
    many = " ".join(f"w{i}" for i in range(300_000))
    rows = [(None, many), (None, "w1 w2 w299999"), (7, many), (7, many)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(False)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in got) == [(0, 4, 4), (0, 300_001, 300_001), (7, 300_001, 300_001), (7, 300_001, 300_001)]
    assert len({r.base_score for r in got}) == 2


@pytest.mark.parametrize("toxic", [[], [None, None], [1, 1], [0, 0]])
def test_nothing_is_toxic_without_both_kinds_of_labels(spark, docs, texts, toxic):
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    got = toxicity_scores(docs, labels).collect()
    assert len(got) == len(texts) and max(r.score for r in got) < 0.5


def test_labels_of_other_documents_take_no_place_in_the_sample(spark, docs, monkeypatch):
    monkeypatch.setattr(toxicity, "LABELLED", 320)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40_000) if i % 5], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    right = [(got[i] >= 0.5) == (i % 4 == 0) for i in range(0, 400, 5)]
    assert sum(right) >= 0.95 * len(right)


def test_junk_leaves_the_quality_sample(spark, docs, texts):
    junk = docs.filter("doc_id < 100").select((F.col("doc_id") + 1000).alias("doc_id"), F.regexp_replace("text", " ", "### ").alias("text"))
    both = docs.select("doc_id", "text").union(junk)
    labels = both.filter("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 1000).alias("good"))
    kept = {r.doc_id: r.kept for r in resample(both, labels).collect()}
    assert sum(kept[i] for i in range(400)) >= 396
    assert sum(kept[i] for i in range(1000, 1100)) <= 25


@pytest.mark.parametrize("k", [0, 1, 7, 2500, 4000, 5000])
def test_top_k_is_exact_with_ties(spark, k):
    rows = [(i, float(i % 50) if i % 3 else 7.0) for i in range(4000)]
    keys = spark.createDataFrame(rows, "doc_id long, key double")
    got = {r.doc_id for r in gumbel_top_k(keys, k).filter("kept").collect()}
    assert got == {i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))[:k]}


def test_preferences_share_their_prompt(spark):
    # Made-up conversations.
    a, b, c = ("user", "Hi"), ("assistant", "Yes"), ("assistant", "No")
    rows = [(1, [a, b], [a, c]), (2, [a, b], [a, b]), (3, [a], [a, b]), (4, None, [a]), (5, [], []), (6, [(None, None), b], [(None, None), c])]
    turn = "array<struct<role:string,text:string>>"
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, f"pair_id long, chosen {turn}, rejected {turn}")).collect()}
    assert {i: r.shared_turns for i, r in got.items()} == {1: 1, 2: 2, 3: 1, 4: 0, 5: 0, 6: 1}
    assert got[1].prompt == "<|user|>\nHi<|end|>\n"
    assert [tuple(s) for s in got[1].rejected] == [("<|assistant|>\n", False), ("No<|end|>\n", True)]
    assert got[2].chosen == got[2].rejected == [] and got[4].prompt == ""


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert score_texts(none, F.lit(False)).collect() == []
    assert toxicity_scores(none, spark.createDataFrame([], "doc_id long, toxic int")).collect() == []
    assert resample(none, spark.createDataFrame([], "doc_id long, good boolean")).collect() == []


def test_words_of_a_text_do_not_depend_on_the_text_before():
    import pyarrow as pa

    from courierflow.llm.language_model import _tokens

    def last(texts):
        hashes, classes, starts = next(iter(_tokens(pa.array(texts))))
        return hashes[starts[-2] :].tolist(), classes[starts[-2] :].tolist()

    assert last(["a b"]) == last(["xy", "a b"]) == last(["q", "a b"]) == last([None, "a b"])
