from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from courierflow.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels_over(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(levels, at):
    out = ""
    for nodes in levels[:-1]:
        out += nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
        at //= 2
    return out


def expected(rows):
    """(id, leaf) to (subroot, root, the siblings in one text), from whole trees in memory."""
    trees = {}
    for i, lang, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(lang, []).append((i, leaf))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    whole = {lang: levels_over([leaf for _, leaf in trees[lang]]) for lang in order}
    top = levels_over([whole[lang][-1][0] for lang in order])
    return {
        row: (whole[lang][-1][0], top[-1][0], siblings(whole[lang], at) + siblings(top, group))
        for group, lang in enumerate(order) for at, row in enumerate(trees[lang])
    }


@pytest.mark.parametrize("every", [3, 10])
def test_proofs_equal_whole_trees(spark, every):
    langs = [None, "", "de", "é", "z", "=", "en"]
    rows = [(i * 37 % 1000, langs[6 if i % 3 else i % 7], digest(str(i))) for i in range(203)]
    # A row without an id, two rows with one id, and a row that is there twice.
    rows += [(None, "en", digest("x")), (5, "de", digest("y")), (5, "de", digest("z")), (7, "fr", digest("v")), (7, "fr", digest("v"))]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, lang string, leaf string, at int")
    got = merkle.proofs(df, "lang", ["doc_id"], stored_every=every).withColumn("folded", merkle.folded(F.col("leaf"), F.col("steps"))).collect()
    want = expected(rows)
    assert sorted(r["at"] for r in got) == list(range(len(rows)))
    for r in got:
        subroot, root, beside = want[r.doc_id, r.leaf]
        assert (r.subroot, r.root, r.folded) == (subroot, root, root)
        assert r.lang == "fr" or "".join(s.before + s.after for s in r.steps) == beside


def test_empty_table_and_single_row(spark):
    df = spark.createDataFrame([(1, None, digest("a"))], "doc_id long, lang string, leaf string")
    assert merkle.proofs(df.limit(0), "lang", ["doc_id"]).collect() == []
    only = merkle.proofs(df, "lang", ["doc_id"]).first()
    assert only.subroot == only.root == only.leaf and only.steps == []


def test_row_digest_tells_null_from_text(spark):
    rows = [(1, "é"), (None, "-"), (None, None), (11, ""), (1, "1")]
    got = spark.createDataFrame(rows, "a long, b string").select(merkle.row_digest([F.col("a"), F.col("b")]).alias("d")).collect()
    assert [r.d for r in got] == [digest(t) for t in ("1:12:é", "-1:-", "--", "2:110:", "1:11:1")]
