"""Plain-Python versions of the courier jobs, for checking the Spark jobs on small tables.

Everything here runs row by row on the driver and is only meant for test
inputs of a few thousand rows.  Each function mirrors the definition of one
job, written as directly as possible.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
FREE = "LIBRE"
POINT = (37.4133, -122.1162)


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def records(log_rows: list[dict]) -> list[dict]:
    """One row per seq."""
    seen = {}
    for r in log_rows:
        seen.setdefault(r["seq"], r)
    return list(seen.values())


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject(_):
    raise ValueError("non-standard number")


def parse(text):
    """(ok, value): standard JSON with nothing after the value, no duplicate keys."""
    if text is None:
        return False, None
    s = text.lstrip(" \t\r\n")
    try:
        value, end = json.JSONDecoder(object_pairs_hook=_no_dupes, parse_constant=_reject).raw_decode(s)
        return (True, value) if not s[end:].strip(" \t\r\n") else (False, None)
    except ValueError:
        return False, None


def kind(v, present=True):
    if not present:
        return None
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def number_ok(v, present):
    k = kind(v, present)
    return k in (None, "null", "number") or (k == "string" and DECIMAL_TEXT.match(v) is not None)


def number(v, present):
    k = kind(v, present)
    if k == "number":
        return float(v)
    if k == "string" and DECIMAL_TEXT.match(v):
        return float(v)
    return None


def any_case(d, name):
    if name in d:
        return d[name], True
    for k, v in d.items():
        if k.lower() == name.lower():
            return v, True
    return None, False


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def position_stream(log_rows, field="position"):
    out = []
    for r in records(log_rows):
        ok, d = parse(r["payload"])
        if not ok or not isinstance(d, dict):
            continue
        pos, present = any_case(d, field)
        k = kind(pos, present)
        if k not in (None, "null", "object"):
            continue
        lat = lon = None
        has = k == "object"
        if has:
            la, pla = any_case(pos, "latitude")
            lo, plo = any_case(pos, "longitude")
            if not (number_ok(la, pla) and number_ok(lo, plo)):
                continue
            lat, lon = number(la, pla), number(lo, plo)
        out.append(dict(seq=r["seq"], coursierId=r["courier_key"], latitude=lat, longitude=lon,
                        position=(lat, lon) if has else None, rowtime=r["rowtime"], arrived_at=r["arrived_at"]))
    return out


def status_stream(log_rows):
    out = []
    for r in records(log_rows):
        ok, d = parse(r["payload"])
        if not ok or not isinstance(d, dict):
            continue
        out.append(dict(seq=r["seq"], coursierId=r["courier_key"],
                        statut=text(any_case(d, "statut")[0]), firstName=text(any_case(d, "firstName")[0]),
                        lastName=text(any_case(d, "lastName")[0]), rowtime=r["rowtime"], arrived_at=r["arrived_at"]))
    return out


def position_ingest(log_rows, field="position"):
    out = []
    for r in records(log_rows):
        row = dict(seq=r["seq"], courier_key=r["courier_key"], rowtime=r["rowtime"], arrived_at=r["arrived_at"],
                   reason=None, id=None, has_position=False, latitude=None, longitude=None)
        ok, d = parse(r["payload"])
        if r["payload"] is None:
            row["reason"] = "tombstone"
        elif not ok:
            row["reason"] = "malformed"
        elif not isinstance(d, dict):
            row["reason"] = "bad_type"
        else:
            pos, ppos = d.get(field), field in d
            unknown = any(k not in ("id", field) for k in d) or (
                isinstance(pos, dict) and any(k not in ("latitude", "longitude") for k in pos))
            bad = kind(d.get("id"), "id" in d) not in (None, "string", "null") or kind(pos, ppos) not in (None, "object", "null")
            if isinstance(pos, dict):
                bad = bad or not (number_ok(pos.get("latitude"), "latitude" in pos) and number_ok(pos.get("longitude"), "longitude" in pos))
            if unknown:
                row["reason"] = "unknown_field"
            elif bad:
                row["reason"] = "bad_type"
            else:
                row["id"] = d.get("id")
                if isinstance(pos, dict):
                    row["has_position"] = True
                    lat = number(pos.get("latitude"), "latitude" in pos)
                    lon = number(pos.get("longitude"), "longitude" in pos)
                    row["latitude"] = 0.0 if lat is None else lat
                    row["longitude"] = 0.0 if lon is None else lon
        row["good"] = row["reason"] is None
        out.append(row)
    return out


STATUS_FIELDS = ("id", "statut", "firstName", "lastName")


def status_ingest(log_rows):
    out = []
    for r in records(log_rows):
        row = dict(seq=r["seq"], courier_key=r["courier_key"], rowtime=r["rowtime"], arrived_at=r["arrived_at"],
                   reason=None, id=None, statut=None, firstName=None, lastName=None)
        ok, d = parse(r["payload"])
        if r["payload"] is None:
            row["reason"] = "tombstone"
        elif not ok:
            row["reason"] = "malformed"
        elif not isinstance(d, dict):
            row["reason"] = "bad_type"
        elif any(k not in STATUS_FIELDS for k in d):
            row["reason"] = "unknown_field"
        elif any(kind(d[k]) not in ("string", "null") for k in d):
            row["reason"] = "bad_type"
        else:
            for k in STATUS_FIELDS:
                row[k] = d.get(k)
        row["good"] = row["reason"] is None
        out.append(row)
    return out


def pairs(statuses, positions, window=300_000):
    by_key = defaultdict(list)
    for p in positions:
        if p["coursierId"] is not None:
            by_key[p["coursierId"]].append(p)
    out = []
    for s in statuses:
        if s["coursierId"] is None:
            continue
        for p in by_key.get(s["coursierId"], []):
            if abs(p["rowtime"] - s["rowtime"]) <= window:
                out.append(dict(status_seq=s["seq"], position_seq=p["seq"], coursierId=s["coursierId"],
                                firstName=s["firstName"], lastName=s["lastName"], statut=s["statut"],
                                position=p["position"], latitude=p["latitude"], longitude=p["longitude"],
                                rowtime=max(s["rowtime"], p["rowtime"])))
    return out


def pair_order(p):
    return (p["rowtime"], p["status_seq"], p["position_seq"])


def courier_table(pair_rows):
    table = {}
    for p in sorted(pair_rows, key=pair_order):
        table[p["coursierId"]] = p
    return table


def free_changes(pair_rows):
    prev = {}
    out = []
    for p in sorted(pair_rows, key=pair_order):
        k, m = p["coursierId"], p["statut"] == FREE
        was = prev.get(k, False)
        if m:
            out.append((p["status_seq"], p["position_seq"], k, "upsert", 0 if was else 1))
        elif was:
            out.append((p["status_seq"], p["position_seq"], k, "delete", -1))
        prev[k] = m
    return out


def latest_status(ingested, apply_tombstones=False):
    table = {}
    for r in sorted(ingested, key=lambda r: r["seq"]):
        if r["courier_key"] is None:
            continue
        if r["good"]:
            table[r["courier_key"]] = r
        elif apply_tombstones and r["reason"] == "tombstone":
            table.pop(r["courier_key"], None)
    return table


def lookup_as_of(requests, ingested):
    good = [r for r in ingested if r["good"] and r["courier_key"] is not None]
    out = {}
    for q in requests:
        best = None
        for r in good:
            if r["courier_key"] == q["courier_key"] and r["arrived_at"] <= q["requested_at"]:
                if best is None or r["seq"] > best["seq"]:
                    best = r
        out[q["request_id"]] = best
    return out


def seen_before(rows_):
    """For each seq, the greatest rowtime among rows with a smaller seq (None if none)."""
    out, running = {}, None
    for r in sorted(rows_, key=lambda r: r["seq"]):
        out[r["seq"]] = running
        running = r["rowtime"] if running is None else max(running, r["rowtime"])
    return out


def windows(statuses, size=30_000, advance=10_000, grace=86_400_000):
    seen = seen_before(statuses)
    counts = defaultdict(set)
    for s in statuses:
        if s["statut"] != FREE or s["coursierId"] is None:
            continue
        t = s["rowtime"]
        start = t - (t % advance)
        while start > t - size:
            end = start + size
            if seen[s["seq"]] is None or seen[s["seq"]] <= end + grace:
                counts[start].add(s["coursierId"])
            start -= advance
    return {k: len(v) for k, v in counts.items()}


def round_half_up(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    r = float(Decimal(x).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
    return 0.0 if r == 0 else r


def haversine(lat, lon, lat0=POINT[0], lon0=POINT[1], radius=6371.0):
    if lat is None or lon is None or not (-90 <= lat <= 90) or not (-180 <= lon <= 180):
        return None
    p1, p2 = math.radians(lat), math.radians(lat0)
    h = math.sin(math.radians(lat0 - lat) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon0 - lon) / 2) ** 2
    return 2 * radius * math.asin(math.sqrt(min(h, 1.0)))


def java_double(x: float) -> str:
    """Java's Double.toString in its shortest-digits form."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    a = abs(x)
    digits, exp = _shortest(a)
    sign = "-" if x < 0 else ""
    if 1e-3 <= a < 1e7:
        point = exp + 1
        if point <= 0:
            s = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            s = digits + "0" * (point - len(digits)) + ".0"
        else:
            s = digits[:point] + "." + digits[point:]
        return sign + s
    mant = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mant}E{exp}"


def _shortest(a: float):
    """Shortest round-trip digits of a positive double and its decimal exponent."""
    t = Decimal(repr(a)).normalize().as_tuple()
    digits = "".join(map(str, t.digits))
    return digits, t.exponent + len(digits) - 1


def enriched_text(e):
    def t(v):
        return "null" if v is None else v
    pos = "null" if not e["has_position"] else f"Position{{latitude={java_double(e['latitude'])}, longitude={java_double(e['longitude'])}}}"
    return (f"CoursierPosition{{id='{t(e['position_id'])}', position={pos}}}\n"
            f"Coursier{{id='{t(e['status_id'])}', statut={t(e['statut'])}, firstName='{t(e['firstName'])}', lastName='{t(e['lastName'])}'}}")
