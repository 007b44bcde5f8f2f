"""Each job against its plain-Python version, on the small tables and the odd-rows copy."""

import math

import brute_force as bf
import pytest

from courierflow.plans import fleet, ingest, status, windows

DIRS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=DIRS)
def case(request, data_dir):
    base = data_dir / request.param
    raw_p = bf.rows(str(base / "position_log.parquet"))
    raw_s = bf.rows(str(base / "status_log.parquet"))
    model = {"base": str(base), "raw_p": raw_p, "raw_s": raw_s}
    model["positions"] = bf.position_stream(raw_p)
    model["statuses"] = bf.status_stream(raw_s)
    model["pairs"] = bf.pairs(model["statuses"], model["positions"])
    model["p_ingest"] = bf.position_ingest(raw_p)
    model["s_ingest"] = bf.status_ingest(raw_s)
    model["requests"] = bf.rows(str(base / "status_requests.parquet"))
    model["depots"] = bf.rows(str(base / "depots.parquet"))
    return model


def _same_float(a, b, tol=0.0):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= tol


def test_position_stream(spark, case):
    got = {r.seq: r for r in fleet.position_stream(spark, case["base"]).collect()}
    want = {r["seq"]: r for r in case["positions"]}
    assert got.keys() == want.keys()
    for seq, w in want.items():
        g = got[seq]
        assert g.coursierId == w["coursierId"] and g.rowtime == w["rowtime"]
        assert _same_float(g.latitude, w["latitude"]) and _same_float(g.longitude, w["longitude"])
        assert int(g.ts.timestamp() * 1000) == w["rowtime"]


def test_status_stream(spark, case):
    got = {r.seq: (r.coursierId, r.statut, r.firstName, r.lastName, r.rowtime) for r in fleet.status_stream(spark, case["base"]).collect()}
    want = {r["seq"]: (r["coursierId"], r["statut"], r["firstName"], r["lastName"], r["rowtime"]) for r in case["statuses"]}
    assert got == want


def test_strict_ingest(spark, case):
    got = {r.seq: r for r in ingest.position_ingest_quarantine(spark, case["base"]).collect()}
    want = {r["seq"]: r for r in case["p_ingest"]}
    assert got.keys() == want.keys()
    for seq, w in want.items():
        g = got[seq]
        assert (g.good, g.reason, g.id) == (w["good"], w["reason"], w["id"]), seq
        if w["good"]:
            assert g.has_position == w["has_position"]
            assert _same_float(g.latitude, w["latitude"]) and _same_float(g.longitude, w["longitude"])
    got_s = {r.seq: (r.good, r.reason, r.id, r.statut, r.firstName, r.lastName) for r in ingest.status_ingest_quarantine(spark, case["base"]).collect()}
    want_s = {r["seq"]: (r["good"], r["reason"], r["id"], r["statut"], r["firstName"], r["lastName"]) for r in case["s_ingest"]}
    assert got_s == want_s


def test_reject_summary(spark, case):
    got = {(r.log, r.reason): (r.records, r.first_seq, r.last_seq) for r in ingest.ingest_reject_summary(spark, case["base"]).collect()}
    want = {}
    for log, rows in (("position", case["p_ingest"]), ("status", case["s_ingest"])):
        for r in rows:
            k = (log, r["reason"] or "good")
            n, lo, hi = want.get(k, (0, r["seq"], r["seq"]))
            want[k] = (n + 1, min(lo, r["seq"]), max(hi, r["seq"]))
    assert got == want


def test_pairs_and_courier_tables(spark, case):
    got = {(r.status_seq, r.position_seq): r for r in fleet.position_status_join(spark, case["base"]).collect()}
    want = {(p["status_seq"], p["position_seq"]): p for p in case["pairs"]}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g.coursierId, g.statut, g.firstName, g.lastName, g.rowtime) == (w["coursierId"], w["statut"], w["firstName"], w["lastName"], w["rowtime"])
        assert (g.position is None) == (w["position"] is None)
        if w["position"] is not None:
            assert _same_float(g.position.latitude, w["position"][0]) and _same_float(g.position.longitude, w["position"][1])
    flat = fleet.position_status_join_flat(spark, case["base"]).collect()
    assert {(r.status_seq, r.position_seq) for r in flat} == want.keys()

    table = bf.courier_table(case["pairs"])
    got_t = {r.coursierId: (r.status_seq, r.position_seq, r.statut) for r in fleet.courier_table(spark, case["base"]).collect()}
    assert got_t == {k: (v["status_seq"], v["position_seq"], v["statut"]) for k, v in table.items()}
    free = {k for k, v in table.items() if v["statut"] == bf.FREE}
    assert {r.coursierId for r in fleet.free_couriers(spark, case["base"]).collect()} == free
    assert fleet.free_courier_count(spark, case["base"]).collect()[0].free_couriers == len(free)
    assert {r.coursierId for r in fleet.free_couriers_table(spark, case["base"]).collect()} == free


def test_free_courier_changes(spark, case):
    got = sorted((r.status_seq, r.position_seq, r.coursierId, r.op, r.delta) for r in fleet.free_courier_changes(spark, case["base"]).collect())
    assert got == sorted(bf.free_changes(case["pairs"]))


def test_free_couriers_as_of(spark, case):
    at = 1772452800000  # 2026-03-02 12:00:00 UTC
    table = bf.courier_table([p for p in case["pairs"] if p["rowtime"] <= at])
    want = {k for k, v in table.items() if v["statut"] == bf.FREE}
    assert {r.coursierId for r in fleet.free_couriers_as_of(spark, case["base"]).collect()} == want


def test_latest_status_and_lookups(spark, case):
    table = bf.latest_status(case["s_ingest"])
    got = {r.courier_key: (r.seq, r.statut, r.id) for r in status.latest_status(spark, case["base"]).collect()}
    assert got == {k: (v["seq"], v["statut"], v["id"]) for k, v in table.items()}
    with_tombstones = bf.latest_status(case["s_ingest"], apply_tombstones=True)
    got_t = {r.courier_key for r in status.latest_status(spark, case["base"], apply_tombstones=True).collect()}
    assert got_t == set(with_tombstones)

    lookups = {r.request_id: r for r in status.status_lookup(spark, case["base"]).collect()}
    assert len(lookups) == len(case["requests"])
    for q in case["requests"]:
        g, w = lookups[q["request_id"]], table.get(q["courier_key"])
        assert g.found == (w is not None)
        assert g.status_seq == (w["seq"] if w else None)

    as_of = {r.request_id: r for r in status.status_lookup_as_of(spark, case["base"]).collect()}
    want = bf.lookup_as_of(case["requests"], case["s_ingest"])
    for rid, w in want.items():
        assert as_of[rid].found == (w is not None)
        assert as_of[rid].status_seq == (w["seq"] if w else None)
        assert as_of[rid].statut == (w["statut"] if w else None)


def test_enrichment(spark, case):
    table = bf.latest_status(case["s_ingest"])
    want = {}
    for p in case["p_ingest"]:
        s = table.get(p["courier_key"]) if p["courier_key"] is not None else None
        if p["good"] and s is not None:
            e = dict(position_id=p["id"], has_position=p["has_position"], latitude=p["latitude"], longitude=p["longitude"],
                     status_id=s["id"], statut=s["statut"], firstName=s["firstName"], lastName=s["lastName"])
            want[p["seq"]] = bf.enriched_text(e)
    got = {r.seq: r.value for r in status.status_enrichment_job(spark, case["base"]).collect()}
    assert got == want
    assert status.enrich_positions(spark, case["base"]).count() == len(want)


def test_late_records(spark, case):
    both = [dict(r, log="position") for r in case["positions"]] + [dict(r, log="status") for r in case["statuses"]]
    seen = bf.seen_before(both)
    want = {r["seq"] for r in both if seen[r["seq"]] is not None and seen[r["seq"]] - r["rowtime"] > 360000}
    got = {r.seq: r.lateness_ms for r in fleet.late_join_records(spark, case["base"]).collect()}
    assert set(got) == want
    for r in both:
        if r["seq"] in got:
            assert got[r["seq"]] == seen[r["seq"]] - r["rowtime"]


@pytest.mark.parametrize("hopping", [True, False])
def test_windows(spark, case, hopping):
    want = bf.windows(case["statuses"], advance=10_000 if hopping else 30_000)
    if hopping:
        rows = windows.distinct_free_hopping(spark, case["base"]).collect()
        got = {int(r.window_start.timestamp() * 1000): r.distinct_couriers for r in rows}
        approx = {int(r.window_start.timestamp() * 1000): r.distinct_couriers for r in windows.distinct_free_hopping_approx(spark, case["base"]).collect()}
    else:
        rows = windows.distinct_free_tumbling(spark, case["base"]).collect()
        got = {int(r.window_start.timestamp() * 1000): r.distinct_coursiers for r in rows}
        approx = {int(r.window_start.timestamp() * 1000): r.distinct_coursiers for r in windows.distinct_free_tumbling_approx(spark, case["base"]).collect()}
    assert got == want
    assert approx.keys() == want.keys()
    assert all(v >= 1 and abs(v - want[k]) <= max(2, 0.25 * want[k]) for k, v in approx.items())


def test_log_replay_dedup(spark, case):
    got = ingest.log_replay_dedup(spark, case["base"])
    assert got.count() == len({r["seq"] for r in case["raw_p"]})
    assert got.select("seq").distinct().count() == got.count()
