"""The courier jobs as Structured Streaming queries.

Each function starts one streaming query and returns it.  By default the
query processes everything that has landed and stops (`availableNow`), which
is how a scheduled job runs; `available_now=False` keeps it running on a
processing-time trigger.  A micro-batch takes every new file, or at most
`max_files` where a first run over a long history would not fit.  Calling the function again with the same
checkpoint resumes from the committed progress and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courierflow.config import (
    FIXED_POINT, FREE_STATUS, HOP_ADVANCE_MS, JOIN_GRACE_MS, JOIN_WINDOW_MS, POSITION_FIELD,
    WINDOW_GRACE_MS, WINDOW_SIZE_MS,
)
from courierflow.functions.geo import haversine, round_to_tens
from courierflow.functions.time import event_ts
from courierflow.operators import decode
from courierflow.operators.interval_join import floor_div
from courierflow.operators.tables import (
    CHANGE_COLUMNS, COURIER_COLUMNS, PAIR_ORDER, STATUS_TABLE_COLUMNS, followed_changes, latest_by, newest_of,
)
from courierflow.operators.windows import counted_records
from courierflow.plans.positions import BadRecord, first_bad_record, rounding_output, strictly_rounded
from courierflow.plans.status import enrich, enrichment_text
from courierflow.sources.store import keep, write_once
from courierflow.streaming import io
from courierflow.streaming.state import KeptTable

PAIR_SCHEMA = (
    "status_seq bigint, position_seq bigint, coursierId string, firstName string, lastName string, "
    "statut string, position struct<latitude:double,longitude:double>, rowtime bigint"
)
MEMBER_SCHEMA = "window_start timestamp, window_end timestamp, coursierId string"
STATUS_TABLE_SCHEMA = "courier_key string, id string, statut string, firstName string, lastName string, seq bigint, rowtime bigint"
CHANGE_SCHEMA = (
    "status_seq bigint, position_seq bigint, coursierId string, op string, delta int, rowtime bigint, "
    "firstName string, lastName string, statut string, position struct<latitude:double,longitude:double>"
)


def _typed_positions(records: DataFrame, field: str = POSITION_FIELD) -> DataFrame:
    return decode.position_stream(decode.decoded_positions(records, field))


def distance_feed(spark: SparkSession, positions_dir: str, out_dir: str, checkpoint: str,
                  point: tuple[float, float] = FIXED_POINT, available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Emit each arriving position's time, courier and distance to the point, rounded to tens."""
    distance = round_to_tens(haversine(F.col("latitude"), F.col("longitude"), point[0], point[1])).alias("distance_km")
    write = io.append_to(out_dir, lambda records: _typed_positions(records).select("seq", "ts", "coursierId", distance))
    return io.start_on_new_records(spark, positions_dir, checkpoint, "distance_push", write, available_now, max_files)


def position_ingest_feed(spark: SparkSession, positions_dir: str, out_dir: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Append newly landed position records, decoded with the fixed schema, to a typed table."""
    columns = ["seq", "coursierId", "latitude", "longitude", "rowtime", "ts"]
    write = io.append_to(out_dir, lambda records: _typed_positions(records).select(*columns))
    return io.start_on_new_records(spark, positions_dir, checkpoint, "position_ingest_stream", write, available_now, max_files)


def mean_position_feed(spark: SparkSession, positions_dir: str, out_dir: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Emit the revised mean position after every micro-batch, from running sums and counts."""
    parts = ["latitude_sum", "latitude_count", "longitude_sum", "longitude_count"]
    sums = KeptTable(spark, f"{checkpoint}/sums", lambda rows: rows.agg(*[F.sum(c).alias(c) for c in parts]))

    def write(records: DataFrame, batch_id: int) -> None:
        each = [f(c).alias(f"{c}_{f.__name__}") for c in ("latitude", "longitude") for f in (F.sum, F.count)]
        sums.add(batch_id, _typed_positions(records).agg(*each))
        means = [F.try_divide(f"{c}_sum", f"{c}_count").alias(f"avg_{c}") for c in ("latitude", "longitude")]
        sums.read(batch_id + 1).select(*means).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return io.start_on_new_records(spark, positions_dir, checkpoint, "mean_position_stream", write, available_now, max_files)


def grid_rounding_feed(spark: SparkSession, positions_dir: str, out_dir: str, checkpoint: str,
                       field: str = POSITION_FIELD, available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Round each arriving position to the grid and write it as keyed JSON; the first bad record stops the job.

    The files are taken in the order in which they landed.  The query fails with a `BadRecord` that names
    the smallest bad seq; the records before it are written, none from it on.  Started again, it fails again.
    """
    def write(records: DataFrame, batch_id: int) -> None:
        marked = strictly_rounded(decode.position_ingest(decode.decoded_positions(records, field)))
        bad = first_bad_record(marked)
        good = marked if bad is None else marked.where(F.col("seq") < F.lit(bad["seq"]))
        write_once(rounding_output(good, field), f"{out_dir}/{batch_id:08d}")
        if bad is not None:
            raise BadRecord.of(bad)

    return io.start_on_new_records(spark, positions_dir, checkpoint, "grid_rounding_stream", write, available_now, max_files)


def distinct_free_feed(spark: SparkSession, statuses_dir: str, out_dir: str, checkpoint: str,
                       size_ms: int = WINDOW_SIZE_MS, advance_ms: int = HOP_ADVANCE_MS,
                       grace_ms: int = WINDOW_GRACE_MS, count_col: str = "distinct_couriers",
                       free_status: str = FREE_STATUS, available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Revise distinct free couriers per window as statuses arrive.

    A record counts in a window unless an earlier record was already more than
    the grace past the window's end, however the files fall into micro-batches:
    the newest record time is carried from one to the next.  State is one row per
    window and courier; windows that the grace has closed are left out of it.
    A window is written again when its count changes.
    """
    typed = decode.status_stream(decode.decoded_statuses(io.landed_log(spark, statuses_dir, max_files)))
    members = KeptTable(spark, f"{checkpoint}/windows/couriers", DataFrame.distinct)
    newest = KeptTable(spark, f"{checkpoint}/windows/newest", lambda rows: rows.agg(F.max("rowtime").alias("rowtime")))

    def write(batch: DataFrame, batch_id: int) -> None:
        before = newest.read(batch_id)
        seen = before.first()["rowtime"] if before else None
        counted = counted_records(batch, size_ms, advance_ms, grace_ms, free_status, seen).distinct()
        known = members.read(batch_id)
        if known:
            counted = counted.join(known, counted.columns, "left_anti")
        newest.add(batch_id, batch.agg(F.max("rowtime").alias("rowtime")))
        latest = newest.read(batch_id + 1).first()["rowtime"]
        members.add(batch_id, counted, F.unix_millis("window_end") + F.lit(grace_ms) >= F.lit(latest or 0))
        changed = batch.sparkSession.read.schema(MEMBER_SCHEMA).parquet(f"{members.folder}/added-{batch_id:08d}")
        whole = changed if known is None else changed.unionByName(known.join(changed.select("window_start"), "window_start", "left_semi"))
        counts = whole.groupBy("window_start", "window_end").agg(F.count("*").alias(count_col))
        counts.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return io.start(typed, checkpoint, f"distinct_free_{size_ms}_{advance_ms}", batch_writer=write, available_now=available_now)


def join_feed(spark: SparkSession, positions_dir: str, statuses_dir: str, sink: str, checkpoint: str,
              window_ms: int = JOIN_WINDOW_MS, grace_ms: int = JOIN_GRACE_MS,
              available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """The five-minute status/position join as a stream, state bounded by window plus grace.

    Both inputs are watermarked window + grace behind their newest record
    time; join state older than that is dropped, so a record later than the
    bound may miss its pairs.  Replayed copies are dropped within the same
    watermark before joining.  Records meet per courier and time bucket, as in
    `interval_join`, so a busy courier's status is not held against all positions kept.
    """
    # One more millisecond, so that a record exactly at the limit still joins.
    bound = f"{window_ms + grace_ms + 1} milliseconds"
    pos = decode.position_stream(decode.decoded_positions(io.landed_log(spark, positions_dir, max_files)))
    sts = decode.status_stream(decode.decoded_statuses(io.landed_log(spark, statuses_dir, max_files)))
    p = (
        pos.withWatermark("ts", bound).dropDuplicatesWithinWatermark(["seq"])
        .where(F.col("coursierId").isNotNull())
        .select(F.col("coursierId").alias("p_key"), F.col("seq").alias("position_seq"),
                F.col("ts").alias("p_ts"), F.col("rowtime").alias("p_rowtime"), "position",
                floor_div(F.col("rowtime"), window_ms).alias("p_bucket"))
    )
    touched = F.sequence(floor_div(F.col("rowtime") - window_ms, window_ms), floor_div(F.col("rowtime") + window_ms, window_ms))
    s = (
        sts.withWatermark("ts", bound).dropDuplicatesWithinWatermark(["seq"])
        .where(F.col("coursierId").isNotNull())
        .select(F.col("coursierId").alias("s_key"), F.col("seq").alias("status_seq"),
                F.col("ts").alias("s_ts"), F.col("rowtime").alias("s_rowtime"), "firstName", "lastName", "statut",
                F.explode(touched).alias("s_bucket"))
    )
    window = F.expr(f"INTERVAL {window_ms} MILLISECONDS")
    pairs = s.join(
        p,
        (F.col("s_key") == F.col("p_key")) & (F.col("s_bucket") == F.col("p_bucket"))
        & (F.col("p_ts") >= F.col("s_ts") - window)
        & (F.col("p_ts") <= F.col("s_ts") + window),
    ).select(
        "status_seq", "position_seq", F.col("s_key").alias("coursierId"), "firstName", "lastName", "statut",
        "position", F.greatest("s_rowtime", "p_rowtime").alias("rowtime"),
    )
    return io.start(pairs, checkpoint, "position_status_join_stream", sink=sink, available_now=available_now)


def pair_stream(spark: SparkSession, pairs_dir: str, max_files: int | None = None) -> DataFrame:
    """The join's sink read back as a stream of pairs."""
    return io.landed(spark, pairs_dir, PAIR_SCHEMA, max_files)


def courier_table_feed(spark: SparkSession, pairs_dir: str, out_dir: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep the courier table from the streamed pairs: per courier, the pair last in order."""
    pairs = pair_stream(spark, pairs_dir, max_files).where(F.col("coursierId").isNotNull())
    carried = [c for c in COURIER_COLUMNS if c != "coursierId"]
    table = pairs.groupBy("coursierId").agg(
        F.max_by(F.struct(*carried), F.struct("rowtime", "status_seq", "position_seq")).alias("_w")
    ).select("coursierId", *[F.col(f"_w.{c}").alias(c) for c in carried])
    return io.start(table, checkpoint, "courier_table_stream", batch_writer=io.batch_folders(out_dir),
                    output_mode="update", available_now=available_now)


def joined_pairs_feed(spark: SparkSession, pairs_dir: str, sink: str, checkpoint: str,
                      available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Emit each newly stored pair with its record time as a timestamp."""
    pairs = pair_stream(spark, pairs_dir, max_files)
    return io.start(pairs.select(event_ts(F.col("rowtime")).alias("ts"), *pairs.columns), checkpoint, "joined_pairs_push", sink=sink, available_now=available_now)


def _newest_per_courier(feed: DataFrame) -> DataFrame:
    return latest_by(feed, ["coursierId"], PAIR_ORDER, CHANGE_COLUMNS)


def free_changes_feed(spark: SparkSession, pairs_dir: str, changes_dir: str, checkpoint: str, table_dir: str | None = None,
                      free_status: str = FREE_STATUS, available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Emit the free-courier change feed from streamed pairs, with explicit deletes, and keep the free-courier table.

    The table (in `table_dir`, read by `free_couriers_now`) remembers each courier's newest pair,
    also when that removed the courier.  A pair that is not newer changes nothing, so the table
    doesn't depend on the order in which pairs arrive.
    """
    table = KeptTable(spark, table_dir or f"{checkpoint}/table", _newest_per_courier)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = table.read(batch_id)
        feed = keep(followed_changes(batch, None if before is None else newest_of(before), free_status), "changes")
        write_once(feed.where(F.col("op").isNotNull()), f"{changes_dir}/{batch_id:08d}")
        table.add(batch_id, _newest_per_courier(feed))

    return io.start(pair_stream(spark, pairs_dir, max_files), checkpoint, "free_courier_changes_stream", batch_writer=write, available_now=available_now)


def free_couriers_now(spark: SparkSession, table_dir: str) -> DataFrame:
    """The free couriers, as `free_changes_feed` has published them so far (none before any micro-batch)."""
    table = KeptTable(spark, table_dir, _newest_per_courier).read()
    rows = spark.createDataFrame([], CHANGE_SCHEMA) if table is None else table
    return rows.where(F.col("op") == "upsert").select(*COURIER_COLUMNS)


def free_count_feed(spark: SparkSession, changes_dir: str, out_dir: str, checkpoint: str,
                    available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep the number of free couriers from the change feed: the running sum of deltas."""
    changes = io.landed(spark, changes_dir, CHANGE_SCHEMA, max_files, any_depth=True)
    total = changes.agg(F.coalesce(F.sum("delta"), F.lit(0)).cast("long").alias("free_couriers"))
    return io.start(total, checkpoint, "free_courier_count_stream", batch_writer=io.batch_folders(out_dir),
                    output_mode="complete", available_now=available_now)


def _newest_statuses(records: DataFrame) -> DataFrame:
    return latest_by(records, ["courier_key"], ["seq"], STATUS_TABLE_COLUMNS)


def status_table_feed(spark: SparkSession, statuses_dir: str, out_dir: str, checkpoint: str,
                      available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep the status table current: per courier key, the good record with the greatest seq.

    Bad records are skipped; their counts are reported in the query's progress as observed
    metrics.  `status_table_snapshot` reads the table as it stands after the last micro-batch.
    """
    ingested = decode.status_ingest(decode.decoded_statuses(io.landed_log(spark, statuses_dir, max_files)))
    observed = ingested.observe(
        "status_records",
        F.count(F.lit(1)).alias("records"),
        F.sum((~F.col("good")).cast("long")).alias("bad"),
    )
    table = KeptTable(spark, out_dir, _newest_statuses)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.add(batch_id, _newest_statuses(batch.where(F.col("good") & F.col("courier_key").isNotNull())))

    return io.start(observed, checkpoint, "status_table_stream", batch_writer=write, available_now=available_now)


def status_table_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The status table as the status stream has published it so far (empty before any batch)."""
    table = KeptTable(spark, out_dir, _newest_statuses).read()
    return spark.createDataFrame([], STATUS_TABLE_SCHEMA) if table is None else table


def enrichment_feed(spark: SparkSession, positions_dir: str, status_table_dir: str, out_dir: str, checkpoint: str,
                    available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Join each arriving position to the status table as it stands when the batch is processed.

    The table is read again in every micro-batch, so a position sees the
    statuses published before it was processed.  Output is keyed two-line
    text, written once per micro-batch.
    """
    def make(records: DataFrame) -> DataFrame:
        ingested = decode.position_ingest(decode.decoded_positions(records))
        return enrichment_text(enrich(ingested, status_table_snapshot(spark, status_table_dir)))

    return io.start_on_new_records(spark, positions_dir, checkpoint, "status_enrichment_stream", io.append_to(out_dir, make), available_now, max_files)
