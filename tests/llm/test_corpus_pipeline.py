"""The corpus pipeline on made-up documents, some without an id and some that share one."""

import numpy as np
import pytest

import corpus_pipeline


def sentence(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = np.random.default_rng(8)
    texts = [sentence(rng, 80) for _ in range(120)]
    rows = [(i, t) for i, t in enumerate(texts)]
    # Copies without an id, two different texts with one id, a copy under that id, and empty texts.
    rows += [(None, texts[5]), (None, texts[5]), (None, sentence(rng, 80)), (200, "only here " + texts[7][:90]), (200, texts[9]), (201, None), (None, "")]
    rows += [(300 + i, f"vile filth {sentence(rng, 60)} vile filth") for i in range(30)]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 300)) for i, _ in rows if i is not None and i != 200 and i % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), texts


def test_near_copies_are_decided_by_row(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    found = [t for _, t in rows]
    assert found.count(texts[5]) == found.count(texts[9]) == 1 and found.count(None) == found.count("") == 1
    assert any(i == 200 and t.startswith("only here") for i, t in rows) and len(rows) == docs.count() - 3


def test_toxic_rows_go_and_others_stay(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.count() == docs.count() - 30 and not kept.filter("doc_id >= 300").count()


def test_run_packs_what_is_left(spark, tables, tokenizer_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tokenizer_dir))
    packed = corpus_pipeline.run(spark, tables[0])
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").count() == 0
    assert 0 < packed.count() <= 124
