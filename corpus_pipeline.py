"""From raw documents to packed training sequences: quality, toxicity, near copies, packing.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one before
kept.  The filters return the columns of `documents`; packing returns every piece's place.
A filter decides about each row on its own: rows without an id, or that share one, are judged like all others.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierflow.llm.packing import packed_documents
from courierflow.llm.quality import resample
from courierflow.llm.similar_sets import ngram_components
from courierflow.llm.storage import stash
from courierflow.llm.toxicity import toxicity_scores


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs`, read from files, with a number of its own for every row: ids may be missing or repeated."""
    place = F.col("_metadata.file_path").alias("_file")
    files = docs.select(place).distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")))
    rows = docs.select(*docs.columns, place, F.col("_metadata.row_index").alias("_index")).join(stash(files, "files"), "_file")
    return rows.select(*docs.columns, (F.shiftleft(F.col("_number").cast("long"), 40) + F.col("_index")).alias("_row"))


def _labels(rows: DataFrame, tables_dir: str, label: Column) -> DataFrame:
    """The labels of `rows` by row number; rows that share an id share its label."""
    labels = rows.sparkSession.read.parquet(f"{tables_dir}/labels.parquet")
    return rows.select("_row", "doc_id").join(labels.select("doc_id", label), "doc_id").drop("doc_id")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    return rows.join(rejected.select("_row"), "_row", "left_anti").drop("_row")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents outside the quality sample."""
    rows = _numbered(docs)
    labels = _labels(rows, tables_dir, (F.col("quality") == 1).alias("good"))
    return _without(rows, resample(rows, labels, id_col="_row").filter("not kept")).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that are likelier toxic than not."""
    rows = _numbered(docs)
    scores = toxicity_scores(rows, _labels(rows, tables_dir, F.col("toxic")), id_col="_row")
    return _without(rows, scores.filter("score >= 0.5")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group that shares 80 % of its five-word shingles."""
    rows = _numbered(docs)
    return _without(rows, ngram_components(rows, words=5, percent=80, id_col="_row").filter("component_id != _row")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1024."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`, each written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, tables_dir), name)
    return docs
