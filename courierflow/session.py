"""Spark session settings and the shared folder for derived tables.

Derived streams and tables (the persisted join, status snapshots,
changelogs, streaming checkpoints) live under the folder the cluster names in
`spark.checkpoint.dir`.  On a cluster that folder must be shared storage;
only a local session without one gets a fresh private folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "courierflow", conf: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and skew-join splitting on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for derived tables and checkpoints.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder).
    A local-mode session without one gets a new private folder; a cluster
    session without one is an error, since machine-local folders are not
    visible to executors or to a restarted driver.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="courierflow-"))
    return sc.getCheckpointDir().rstrip("/")
