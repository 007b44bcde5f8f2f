"""Read the landed log exports with declared schemas, never inferred.

A raw log row is (seq, courier_key, payload, rowtime, arrived_at): `seq` is
the log position (arrival order), `courier_key` the record key, `payload`
the JSON value (NULL is a tombstone), `rowtime` the event time in epoch
milliseconds and `arrived_at` the append time.  Export replays leave exact
copies that share a `seq`; `records` keeps one row per log record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierflow.sources.store import keep

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("courier_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("rowtime", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("courier_key", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("requested_by", T.StringType()),
])

DEPOT_SCHEMA = T.StructType([
    T.StructField("depot_id", T.LongType()),
    T.StructField("depot_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as `<base_dir>/<name>.parquet`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A raw log export (position or status log) with its declared schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Status lookup requests."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def read_depots(spark: SparkSession, path: str) -> DataFrame:
    """Depots: fixed points of interest."""
    return spark.read.schema(DEPOT_SCHEMA).parquet(path)


def records(raw: DataFrame) -> DataFrame:
    """One row per log record: rows sharing a `seq` are copies and count once.

    Producer retries carry a new `seq` and stay.  The shuffle is hashed on
    `seq`, which is unique per record, so no key or courier skews it.
    """
    return raw.dropDuplicates(["seq"])


def new_records(landed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The log records in landed files, one row each, without those that `stored` (with a `seq`) has.

    Copies are found from the `seq` column alone; the payloads of all rows are read once and not
    shuffled, unless there are more copies than Spark broadcasts.
    """
    place = {"_file": F.xxhash64("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    rows = landed.withColumns(place)
    seqs = rows.select("seq", *place)
    earlier = Window.partitionBy("seq").orderBy(*place)
    extra = seqs.withColumn("_nth", F.row_number().over(earlier)).where("_nth > 1").drop("_nth")
    if stored is not None:
        known = stored.select("seq").join(seqs.select("seq"), "seq", "left_semi")
        extra = extra.unionByName(seqs.join(known, "seq", "left_semi"))
    return rows.join(keep(extra.distinct(), "copies"), ["seq", *place], "left_anti").select(*landed.columns)
