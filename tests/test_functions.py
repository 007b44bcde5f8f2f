"""Column functions against hand-written cases and exact arithmetic."""

import math
import random

import brute_force as bf
import pytest
from pyspark.sql import functions as F

from courierflow.functions import json_decode as J
from courierflow.functions.geo import haversine, round_to_tens

GRID_CASES = [
    (0.15, 0.1), (-0.15, -0.1), (0.25, 0.3), (-0.25, -0.3), (1.45, 1.4),
    (37.05, 37.0), (48.85, 48.9), (-0.04, 0.0), (0.05, 0.1), (179.95, 179.9), (0.0, 0.0),
]


def test_distance_cases(spark):
    pts = [(37.4133, -122.1162), (37.7749, -122.4194), (48.8566, 2.3522), (91.0, 0.0), (None, 1.0), (10.0, 181.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = df.select(
        haversine(F.col("lat"), F.col("lon"), 37.4133, -122.1162).alias("d")
    ).select("d", round_to_tens(F.col("d")).alias("r")).collect()
    assert got[0].d == pytest.approx(0.0, abs=1e-9)
    assert got[1].d == pytest.approx(48.273, abs=1e-3) and got[1].r == 50.0
    assert got[2].d == pytest.approx(8972.342, abs=1e-3) and got[2].r == 8970.0
    assert got[3].d is None and got[4].d is None and got[5].d is None


def test_round_to_tens_halves(spark):
    df = spark.createDataFrame([(15.0,), (25.0,), (-15.0,), (4.9,)], "x double")
    assert [r[0] for r in df.select(round_to_tens(F.col("x"))).collect()] == [20.0, 30.0, -20.0, 0.0]


# Made-up payloads for the test, one per decoding rule.
PAYLOADS = [
    '{"id":',
    '{"id":"0","position":{"latitude":1,"longitude":2},"speed":3}',
    '{"ID":"0","POSITION":{"LATITUDE":1,"LONGITUDE":2}}',
    '{"id":"0","position":{"latitude":1}}',
    '{"id":"0","position":{"latitude":"1.5","longitude":2}}',
    "{'id':'0'}",
    None,
    '{"id":"0","position":null}',
    '{"id":5,"position":{"latitude":1,"longitude":2}}',
    '{"id":"0","position":"x"}',
    '{"id":"0","position":{"latitude":"abc","longitude":2}}',
    '[1, 2]',
    '{\n  "id" : "0",\n  "position" : { "longitude" : 2.5, "latitude" : 1.25 }\n}',
    '{"id":"0","position":{"latitude":true,"longitude":2}}',
]


def _decoded(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(PAYLOADS)], "i int, payload string")
    return [r.asDict() for r in J.decode_positions(df).orderBy("i").collect()]


def test_position_strict_matches_model(spark):
    got = _decoded(spark)
    for payload, g in zip(PAYLOADS, got):
        want = bf.position_ingest([{"seq": 1, "courier_key": "0", "rowtime": 0, "arrived_at": None, "payload": payload}])[0]
        assert g["reason"] == want["reason"], payload
        if want["good"]:
            assert (g["id"], g["strict_has_position"], g["strict_latitude"], g["strict_longitude"]) == (
                want["id"], want["has_position"], want["latitude"], want["longitude"]), payload


def test_position_strict_reasons(spark):
    got = [g["reason"] for g in _decoded(spark)]
    assert got[:7] == ["malformed", "unknown_field", "unknown_field", None, None, "malformed", "tombstone"]
    assert got[7] is None and got[8] == "bad_type" and got[9] == "bad_type" and got[10] == "bad_type"


def test_position_lenient_matches_model(spark):
    got = _decoded(spark)
    for payload, g in zip(PAYLOADS, got):
        want = bf.position_stream([{"seq": 1, "courier_key": "0", "rowtime": 0, "arrived_at": None, "payload": payload}])
        assert g["ok"] == bool(want), payload
        if want:
            assert (g["latitude"], g["longitude"]) == (want[0]["latitude"], want[0]["longitude"]), payload
    assert got[2]["latitude"] == 1.0 and got[3]["longitude"] is None and got[4]["latitude"] == 1.5


# Made-up status payloads for the test.
STATUS_PAYLOADS = [
    '{"id":"0","statut":"LIBRE","firstName":"Alex","lastName":"Martin"}',
    '{"statut":"LIBRE ","lastName":"Mart\\u00edn","id":"0","firstName":null}',
    '{"ID":"0","STATUT":"OCCUPE"}',
    '{"id":"0","statut":"PAUSE","vehicle":"bike"}',
    '{"id":0,"statut":"PAUSE"}',
    "{'id':'0'}",
    '{"id":"0","statut":',
    None,
    '"LIBRE"',
]


def test_status_decoders_match_model(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(STATUS_PAYLOADS)], "i int, payload string")
    got = J.decode_statuses(df).orderBy("i").collect()
    for payload, g in zip(STATUS_PAYLOADS, got):
        rec = [{"seq": 1, "courier_key": "0", "rowtime": 0, "arrived_at": None, "payload": payload}]
        strict = bf.status_ingest(rec)[0]
        assert g.reason == strict["reason"], payload
        assert (g.id, g.strict_statut, g.strict_firstName, g.strict_lastName) == (
            strict["id"], strict["statut"], strict["firstName"], strict["lastName"])
        lenient = bf.status_stream(rec)
        assert g.ok == bool(lenient), payload
        if lenient:
            assert (g.statut, g.firstName, g.lastName) == (lenient[0]["statut"], lenient[0]["firstName"], lenient[0]["lastName"])
    assert got[1].strict_lastName == "Martín" and got[2].statut == "OCCUPE"


def _nearest_by_hand(positions, depots):
    """Smallest distance, then smallest depot_id; None for a position off the globe."""
    sites = [d for d in depots if d[2] is not None and d[3] is not None and -90 <= d[2] <= 90 and -180 <= d[3] <= 180]
    out = {}
    for seq, lat, lon in positions:
        found = [(bf.haversine(lat, lon, d_lat, d_lon), d_id, name) for d_id, name, d_lat, d_lon in sites]
        found = [f for f in found if f[0] is not None]
        out[seq] = min(found) if found else None
    return out


@pytest.mark.parametrize("sites", [0, 1, 40, 2000])
def test_nearest_depot(spark, sites):
    from courierflow.operators.near import with_nearest_depot

    rng = random.Random(11)
    depots = [(i, f"site {i}", rng.uniform(-60, 70), rng.uniform(-170, 170)) for i in range(100, 100 + sites)]
    # many sites close together
    depots += [(10_000 + i, f"city site {i}", rng.gauss(45, 0.05), rng.gauss(5, 0.05)) for i in range(sites // 4)]
    # two sites at the same spot: the smaller id must win the tie
    depots += [(2, "twin low", 48.85, 2.35), (90, "twin high", 48.85, 2.35)]
    # sites off the globe or without coordinates are never chosen
    depots += [(1, "off globe", 95.0, 0.0), (0, "no position", None, None)]
    positions = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(300)]
    positions += [(400 + i, rng.gauss(45, 0.1), rng.gauss(5, 0.1)) for i in range(100)]
    positions += [(300, 48.85, 2.35), (301, None, 2.0), (302, 45.0, None), (303, 91.0, 0.0), (304, -90.0, 180.0), (305, 0.0, -180.0)]
    dep_df = spark.createDataFrame(depots, "depot_id bigint, depot_name string, latitude double, longitude double")
    pos_df = spark.createDataFrame(positions, "seq long, latitude double, longitude double").repartition(3)
    got = {r.seq: r for r in with_nearest_depot(pos_df, dep_df).collect()}
    want = _nearest_by_hand(positions, depots)
    assert set(got) == set(want)
    for seq, w in want.items():
        r = got[seq]
        if w is None:
            assert r.depot_id is None and r.depot_name is None and r.distance_km is None
        else:
            assert (r.depot_id, r.depot_name) == (w[1], w[2]) and abs(r.distance_km - w[0]) < 1e-9
    assert got[300].depot_id == 2 and got[300].distance_km == 0.0
    none = with_nearest_depot(pos_df, dep_df.where("depot_id < 2")).where("depot_id is null and depot_name is null and distance_km is null")
    assert none.count() == len(positions)


def test_zero_keeps_its_sign(spark):
    # Made-up payloads.
    texts = {'-0.0': -0.0, '0.0': 0.0, '-0': 0.0, '-0.00e3': -0.0, '-0e1': -0.0, '-1.5': -1.5, '"-0.0"': -0.0}
    rows = spark.createDataFrame([(t, f'{{"id":"a","position":{{"latitude": {t} ,"longitude":{t}}}}}') for t in texts], "t string, payload string")
    for r in J.decode_positions(rows).collect():
        for got in (r.latitude, r.longitude, r.strict_latitude, r.strict_longitude):
            assert (got, math.copysign(1, got)) == (texts[r.t], math.copysign(1, texts[r.t])), r.t


def test_only_the_own_field_of_an_object_is_renamed(spark):
    # Made-up payloads: the old name also stands in values, in nested objects and with escapes.
    cases = {
        '{"id":"1", "currentPosition" : {"latitude":1.50}}': '{"id":"1", "position" : {"latitude":1.50}}',
        '{"x":"currentPosition","y":{"currentPosition":1},"currentPosition":null}': '{"x":"currentPosition","y":{"currentPosition":1},"position":null}',
        '{"currentPosition":{"currentPosition":"\\"currentPosition"}}': '{"position":{"currentPosition":"\\"currentPosition"}}',
        '{"c\\u0075rrent\\u0050ositio\\u006E":1,"é":"\\n"}': '{"position":1,"é":"\\n"}',
        '{"currentPosition":1,"POSITION":2}': None, '{"y":{"currentPosition":1}}': None, '{"currentposition":1}': None,
        '["currentPosition"]': None, '{"currentPosition":1': None, "{'currentPosition':1}": None, '"currentPosition"': None, "": None, None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "payload string").repartition(2)
    got = {r.payload: r.renamed for r in rows.select("payload", J.rename_field(F.col("payload"), "currentPosition", "position").alias("renamed")).collect()}
    assert got == cases


def test_filters_do_not_repeat_the_decoding(spark):
    """Streams filter decoded records directly; the payload is still parsed as often as without a filter."""
    records = spark.createDataFrame([(1, "a", "{}")], "seq long, courier_key string, payload string")

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")

    for decoded in (J.decode_positions(records), J.decode_statuses(records)):
        assert parses(decoded) == parses(decoded.where("good")) == parses(decoded.where("ok and reason is null")) > 0


def test_plain_positions_decode_like_spaced_ones(spark):
    """A payload without blanks takes a shorter way than the same one with a blank."""
    numbers = ["0", "-0", "-0.0", "45.742282", "-122.1162", "179.123456789012345", "999999999999999", "1e2", "01", "1.", "null", '"1.5"']
    texts = [f'{{"id":{i},"position":{{"latitude":{a},"longitude":{b}}}}}' for i in ('"7"', '""', '"\u00e9"', '"a\\"b"', "null", "7") for a in numbers for b in numbers]
    found = []
    for blank in ("", " "):
        records = spark.createDataFrame([(k, blank + text) for k, text in enumerate(texts)], "seq long, payload string")
        found.append([str(row) for row in J.decode_positions(records).drop("payload").orderBy("seq").collect()])
    assert found[0] == found[1]


def test_plain_statuses_decode_like_spaced_ones(spark):
    """A status payload without blanks takes a shorter way than the same one with a blank."""
    # Made-up payloads.
    values = ['"LIBRE"', '""', '"é,:{}"', '"a\\"b"', "null", "7"]
    texts = [f'{{"id":{a},"statut":{b},"firstName":{c},"lastName":{a}}}' for a in values for b in values for c in values]
    found = []
    for blank in ("", " "):
        records = spark.createDataFrame([(k, blank + text) for k, text in enumerate(texts)], "seq long, payload string")
        found.append([str(row) for row in J.decode_statuses(records).drop("payload").orderBy("seq").collect()])
    assert found[0] == found[1]


def test_new_records_are_dealt_over_many_tasks(spark, tmp_path):
    """A log in as many files as there are cores is still decoded in more, and even, tasks."""
    from courierflow.plans.inputs import _new_records
    from courierflow.sources.growing import Step
    from courierflow.sources.logs import LOG_SCHEMA, read_log

    cores = spark.sparkContext.defaultParallelism
    rows = [(k, "a", "{}", k, None) for k in range(4000)]
    spark.createDataFrame(rows, LOG_SCHEMA).repartition(cores).write.parquet(f"{tmp_path}/log")
    sizes = _new_records(Step([read_log(spark, f"{tmp_path}/log")], [], None)).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 2 * cores and max(n for _, n in sizes) < 2 * len(rows) / len(sizes)
