"""The operators applied to whole tables: each takes (spark, tables_dir) and returns one row per result.

`tables_dir` holds `documents`, `labels`, `embeddings` and `benchmark` as `<name>.parquet`; tokenizer files
lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.llm import (
    bpe, language_model, lexical, merkle, packing, prefix_forest, quality, quality_rules, similar_sets, token_files, toxicity, voronoi,
)
from courierflow.llm.storage import scratch_dir, with_scheme


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from a checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, by word counts and by the class-factored model; one fold in seven is held out."""
    return language_model.score_texts(_table(spark, tables_dir, "documents"), F.coalesce(_fold("doc_id", 7) == 2, F.lit(False)))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_sets.ngram_components(_table(spark, tables_dir, "documents"), words=4, percent=85)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    labels = _table(spark, tables_dir, "labels").filter(_fold("doc_id", 5) != 0).select("doc_id", "toxic")
    scores = toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), labels)
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, from the forest of hash prefixes."""
    return prefix_forest.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids as Arrow files on the shared folder and list the documents read back from them."""
    folder = with_scheme(spark, scratch_dir(spark, "tokens"))
    return token_files.read_token_files(token_files.write_token_files(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), folder))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the good labelled ones, and whether the sample keeps it."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return quality.resample(_table(spark, tables_dir, "documents"), labels)


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best integer inner products of every twentieth vector, exactly."""
    return voronoi.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of every benchmark item."""
    return lexical.ranked_search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's digest, its proof in the hash tree of its language, and whether the proof holds after tampering.

    About one document in seven is tampered with: its `n_chars` is one more than the tree was made from.
    """
    docs = _table(spark, tables_dir, "documents")
    changed = F.coalesce(_fold("doc_id", 7) == 0, F.lit(False))

    def digest(n_chars: Column) -> Column:
        return merkle.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])

    rows = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(changed, digest(F.col("n_chars") + 1)).alias("tampered"))
    proven = merkle.proofs(rows, "lang", ["doc_id"])
    beside = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    root = merkle.folded(F.coalesce("tampered", "leaf"), F.col("steps"))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), root.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )


def quality_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics, and whether fixed and learned rules keep it."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    judged = quality_rules.apply_quality_rules(_table(spark, tables_dir, "documents"), labels)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
