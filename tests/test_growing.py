"""Growing tables: added files are the only ones processed, and the results equal those from all files at once."""

import datetime as dt
import json

import pytest

from courierflow.operators import tables
from courierflow.plans import fleet, ingest, inputs, status
from courierflow.sources.growing import grow, landed_files
from courierflow.sources.logs import LOG_SCHEMA

NOON = 1_700_000_000_000
ARRIVED = dt.datetime(2024, 1, 1)


def land(spark, folder, log, name, rows):
    """One landed file of made-up records (seq, courier, payload, rowtime)."""
    df = spark.createDataFrame([(*r, ARRIVED) for r in rows], LOG_SCHEMA).coalesce(1)
    df.write.mode("overwrite").parquet(f"{folder}/new-{name}")
    target = folder / f"{log}.parquet"
    target.mkdir(exist_ok=True)
    next((folder / f"new-{name}").glob("part-*.parquet")).replace(target / f"{name}.parquet")
    spark.catalog.refreshByPath(str(target))


def position(seq, courier, minute, lat=1.5):
    return seq, courier, json.dumps({"id": courier, "position": {"latitude": lat, "longitude": 2.5}}), NOON + minute * 60_000


def report(seq, courier, minute, statut):
    return seq, courier, json.dumps({"id": courier, "statut": statut, "firstName": "A", "lastName": "B"}), NOON + minute * 60_000


def all_results(spark, folder):
    base = str(folder)
    return {
        "pairs": sorted((r.status_seq, r.position_seq) for r in fleet.position_status_join(spark, base).collect()),
        "couriers": sorted((r.coursierId, r.status_seq, r.position_seq) for r in fleet.courier_table(spark, base).collect()),
        "free": sorted((r.coursierId, r.status_seq, r.position_seq) for r in fleet.free_couriers_table(spark, base).collect()),
        "statuses": sorted((r.courier_key, r.seq, r.statut) for r in status.latest_status(spark, base).collect()),
        "changes": sorted((r.status_seq, r.position_seq, r.op, r.delta) for r in fleet.free_courier_changelog(spark, base).read().where("op is not null").collect()),
    }


def test_only_added_files_are_decoded(spark, tmp_path):
    land(spark, tmp_path, "position_log", "a", [position(1, "x", 0), position(2, "y", 1), position(2, "y", 1)])
    land(spark, tmp_path, "status_log", "a", [report(3, "x", 2, "LIBRE"), report(4, "y", 3, "OCCUPE")])
    assert all_results(spark, tmp_path)["free"] == [("x", 3, 1)]
    first = inputs.position_parts(spark, str(tmp_path))
    # A replayed copy of record 1 lands with new records; y becomes free, x no longer is.
    land(spark, tmp_path, "position_log", "b", [position(1, "x", 0), position(5, "y", 6), position(6, "x", 5)])
    land(spark, tmp_path, "status_log", "b", [report(7, "y", 6, "LIBRE"), report(8, "x", 5, "PAUSE"), report(3, "x", 2, "LIBRE")])
    grown = all_results(spark, tmp_path)
    second = inputs.position_parts(spark, str(tmp_path))
    added = [p for p in second.paths if p not in first.paths]
    assert len(added) == 1 and sorted(r.seq for r in second.read(added).collect()) == [5, 6]
    whole = tmp_path / "whole"
    whole.mkdir()
    for log in ("position_log", "status_log"):
        spark.read.parquet(str(tmp_path / f"{log}.parquet")).coalesce(1).write.parquet(str(whole / f"{log}.parquet"))
    assert grown == all_results(spark, whole)
    assert grown["free"] == [("y", 7, 5)] and {c[2] for c in grown["changes"]} == {"upsert", "delete"}


def test_rewritten_file_starts_anew(spark, tmp_path):
    land(spark, tmp_path, "position_log", "a", [position(1, "x", 0, 1.0)])
    land(spark, tmp_path, "position_log", "b", [position(2, "x", 1, 2.0)])
    read = lambda: sorted((r.seq, r.latitude) for r in inputs.typed_positions(spark, str(tmp_path)).collect())
    assert read() == [(1, 1.0), (2, 2.0)]
    land(spark, tmp_path, "position_log", "a", [position(1, "x", 0, 7.0), position(3, "x", 2, 3.0)])
    assert read() == [(1, 7.0), (2, 2.0), (3, 3.0)]
    (tmp_path / "position_log.parquet" / "b.parquet").unlink()
    spark.catalog.refreshByPath(str(tmp_path / "position_log.parquet"))
    assert read() == [(1, 7.0), (3, 3.0)]


@pytest.mark.parametrize("snapshot", [False, True])
def test_many_small_additions(spark, tmp_path, monkeypatch, snapshot):
    monkeypatch.setattr("courierflow.sources.growing.NOTES_IN_A_ROW", 2)
    total = 0
    for i in range(5):
        spark.range(i, i + 1).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        source = landed_files(spark.read.parquet(str(tmp_path / "in")), str(tmp_path))
        step = lambda s: s.new[0].union(s.stored) if snapshot and s.stored is not None else s.new[0]
        rows = grow(spark, "additions", [source], step, {"snapshot": snapshot}, snapshot=snapshot).read().collect()
        assert sorted(r.id for r in rows) == list(range(i + 1))
        total += len(rows)
    assert total == 15


def test_merged_log_is_partitioned_and_has_every_record_once(spark, tmp_path):
    first, second = [position(i, "x", i) for i in range(1, 5)], [position(i, "x", i) for i in (3, 4, 4, 5)]
    for name, rows in (("a", first), ("b", second), ("c", second)):
        land(spark, tmp_path, "position_log", name, rows)
        got = ingest.log_replay_dedup(spark, str(tmp_path))
    assert sorted(r.seq for r in got.collect()) == [1, 2, 3, 4, 5] and got.columns == ingest.LOG_COLUMNS


def test_session_that_comes_second_reads_the_first(spark, tmp_path):
    spark.range(3).coalesce(1).write.parquet(str(tmp_path / "in"))
    source = landed_files(spark.read.parquet(str(tmp_path / "in")), str(tmp_path))
    other = []

    def build(step):
        if not other:
            # Another session processes the same file meanwhile.
            other.append(True)
            other.append(grow(spark, "raced", [source], build))
        return step.new[0]

    own = grow(spark, "raced", [source], build)
    assert own.paths == other[1].paths and own.read().count() == 3


def test_feed_goes_on_in_any_order(spark):
    schema = "status_seq long, position_seq long, coursierId string, firstName string, lastName string, statut string, position struct<latitude:double,longitude:double>, rowtime long"
    row = lambda i, c, s: (i, i, c, None, None, s, None, i)
    pairs = [row(i, "ab"[i % 2], "LIBRE" if i % 5 < 3 else "PAUSE") for i in range(40)]
    feed = None
    for batch in (pairs[10:20], pairs[:12], pairs[30:], pairs[15:35]):
        made = tables.followed_changes(spark.createDataFrame(batch, schema), feed and tables.newest_of(feed), chunks=3)
        feed = made if feed is None else feed.unionByName(made)
        feed = feed.checkpoint()
    seen = {c: max((p for p in pairs if p[2] == c), key=lambda p: p[7]) for c in "ab"}
    got = {(r.coursierId, r.status_seq) for r in tables.apply_changes(feed.where("op is not null")).collect()}
    assert got == {(c, p[0]) for c, p in seen.items() if p[5] == "LIBRE"}
    assert {r["sum(delta)"] for r in feed.groupBy("coursierId").sum("delta").collect()} <= {0, 1}
