"""Free-status events and the windowed distinct counts of free couriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierflow.config import FREE_STATUS, HOP_ADVANCE_MS, WINDOW_GRACE_MS, WINDOW_SIZE_MS
from courierflow.operators.tables import is_free
from courierflow.operators.windows import distinct_per_window
from courierflow.plans import inputs
from courierflow.plans.fleet import STREAM_COLUMNS


def free_status_events(spark: SparkSession, tables_dir: str, free_status: str = FREE_STATUS) -> DataFrame:
    """Status records whose status is exactly the free status; null keys kept."""
    s = inputs.typed_statuses(spark, tables_dir).select(*STREAM_COLUMNS["status_stream"])
    return s.where(is_free("statut", free_status))


def distinct_free_hopping(spark: SparkSession, tables_dir: str, size_ms: int = WINDOW_SIZE_MS,
                          advance_ms: int = HOP_ADVANCE_MS, grace_ms: int = WINDOW_GRACE_MS) -> DataFrame:
    """Distinct free couriers per 30 s window advancing every 10 s."""
    return distinct_per_window(inputs.typed_statuses(spark, tables_dir), size_ms, advance_ms, grace_ms, "distinct_couriers")


def distinct_free_tumbling(spark: SparkSession, tables_dir: str, size_ms: int = WINDOW_SIZE_MS,
                           grace_ms: int = WINDOW_GRACE_MS) -> DataFrame:
    """Distinct free couriers per 30 s tumbling window."""
    return distinct_per_window(inputs.typed_statuses(spark, tables_dir), size_ms, size_ms, grace_ms, "distinct_coursiers")


def distinct_free_hopping_approx(spark: SparkSession, tables_dir: str, size_ms: int = WINDOW_SIZE_MS,
                                 advance_ms: int = HOP_ADVANCE_MS, grace_ms: int = WINDOW_GRACE_MS) -> DataFrame:
    """Estimated distinct free couriers per hopping window (HyperLogLog++ sketch)."""
    return distinct_per_window(inputs.typed_statuses(spark, tables_dir), size_ms, advance_ms, grace_ms,
                               "distinct_couriers", approximate=True)


def distinct_free_tumbling_approx(spark: SparkSession, tables_dir: str, size_ms: int = WINDOW_SIZE_MS,
                                  grace_ms: int = WINDOW_GRACE_MS) -> DataFrame:
    """Estimated distinct free couriers per tumbling window (HyperLogLog++ sketch)."""
    return distinct_per_window(inputs.typed_statuses(spark, tables_dir), size_ms, size_ms, grace_ms,
                               "distinct_coursiers", approximate=True)
