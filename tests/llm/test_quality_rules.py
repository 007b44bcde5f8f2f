import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from courierflow.llm.quality_rules import Condition, Rule, apply_quality_rules, learn_rules, text_counts, verdict

WORD = r"[^\x20\x09-\x0D]+"
ODD = ["", None, " \n\t ", "a", "A a A a A a", "x y z x y z", "a b\na b\n\n\na b ", "a b\na b\n\n \n\na b\r\na b\r", "é ü ###|<>\n###|<>\n" * 3,
       "one two three " * 400, "line\n" * 50, "\n", "q\n", "  wide", "no end of line", "no end of line\n", "😀 😀 😀 😀 $5 12.30", "Ab ab AB aB"]


def counted(text):
    text = text or ""
    words, lines, seen, dups = re.findall(WORD, text), [], set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            lines.append(line)
            dups += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    of = lambda letters: len(re.findall(letters, text))
    return (len(words), sum(map(len, words)), of(r"[#*$%&|<>]"), dups, len(repeated), of("[A-Z]"), of("[.,;:!?]"), of("[0-9]"), len(lines), len(set(words)))


def test_counts_equal_plain_python(spark):
    rng = np.random.default_rng(3)
    texts = ODD + ["".join(rng.choice(list("aabB  \n.#é"), rng.integers(0, 400))) for _ in range(200)]
    # Rows of one id, and one without, next to a clashing column name.
    rows = [(None if i == 3 else i // 2, t, "x") for i, t in enumerate(texts)]
    got = text_counts(spark.createDataFrame(rows, "doc_id long, text string, id string").coalesce(1)).collect()
    assert [tuple(r) for r in got] == [(i, *counted(t)) for i, t, _ in rows]


def test_learned_list_is_ordered_and_holds_on_new_rows(spark):
    rng = np.random.default_rng(1)
    # Bad above 0.7 in a, unless b is below 0.2; labels of one in fifty are wrong.
    values = rng.random((6000, 3))
    truth = ~((values[:, 0] > 0.7) & (values[:, 1] >= 0.2))
    rules, otherwise = learn_rules(values[:4000], truth[:4000] ^ (rng.random(4000) < 0.02), ["a", "b", "c"])
    assert 1 <= len(rules) <= 12
    df = spark.createDataFrame([(*map(float, v), bool(t)) for v, t in zip(values[4000:], truth[4000:], strict=True)], "a double, b double, c double, good boolean")
    statistics = {c: F.col(c) for c in "abc"}
    assert df.filter(verdict(rules, otherwise, statistics) == F.col("good")).count() >= 1950
    first_wins = [Rule((Condition("a", True, 0.5),), False), Rule((Condition("a", True, 0.2),), True)]
    assert df.filter(verdict(first_wins, False, statistics)).count() == df.filter("a > 0.2 and a <= 0.5").count()


def sentences(seed, n, junk):
    """Made-up texts; junk ones are in capitals with symbols."""
    rng = np.random.default_rng(seed)
    for _ in range(n):
        text = " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(60))
        yield text.upper().replace(" ", " ## ") if junk else text


def test_learned_rules_reject_junk_and_keep_the_rest(spark):
    texts = [*sentences(1, 150, False), *sentences(2, 150, True)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, "too short"), (901, "again and again " * 30), (None, texts[0]), (902, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i < 150) for i in range(0, 300, 2)] + [(3, None)], "doc_id long, good boolean")
    got = apply_quality_rules(docs, labels).collect()
    assert {r.doc_id for r in got if r.kept} == {None, *range(150)}
    assert {r.doc_id for r in got if r.base_failed} == {900, 901, 902}
    # Without labels, or with good ones only, all but the failed ones stay.
    for some in (labels.limit(0), labels.filter("good")):
        assert apply_quality_rules(docs, some).filter("kept").count() == 301
    assert apply_quality_rules(docs.limit(0), labels).collect() == []
