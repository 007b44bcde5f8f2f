"""Intermediate tables on the shared folder, so that lost executors cost no recomputation of earlier steps."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from courierflow.session import shared_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder name under the cluster's shared checkpoint folder."""
    return f"{shared_dir(spark)}/courierflow/llm/{name}-{uuid.uuid4().hex}"


def with_scheme(spark: SparkSession, path: str) -> str:
    """A path with its file system, as Spark resolves it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    whole = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toString()
    return whole.replace("file:/", "file:///", 1) if whole.startswith("file:/") and not whole.startswith("file://") else whole


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Every query that runs within this deletes its shuffle files when it ends, not when memory is next cleaned."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stash(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to the shared folder and read it back, which cuts its lineage and frees its shuffle files."""
    path = scratch_dir(df.sparkSession, name)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
