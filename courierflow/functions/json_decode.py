"""Decode the JSON payloads of the courier logs with native Spark expressions.

Payloads are parsed once into Spark's VARIANT type (`try_parse_json`), which
keeps each value's JSON type, so the decoders can tell a string from a number
and an object from a string without any Python code.  Decoding is staged
(`decode_positions`, `decode_statuses`): each stage adds columns computed
from the previous stage's columns, so the payload is parsed once and every
field is looked up once, and both policies come out of the same pass.  Only
payloads in another than the usual plain form go through the stages.  Two
policies exist:

* lenient, as the typed SQL streams read the logs: field names match in any
  letter case, unknown fields are ignored, numbers may arrive as strings;
* strict, as the Java jobs' bean decoder reads them: only the declared field
  names in exact case, each with its declared JSON type; everything else is a
  bad record with a reason.

`try_parse_json` accepts standard JSON only: single-quoted text, `NaN` and
truncated text give NULL, which the decoders report as malformed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON string that holds a decimal number, e.g. "37.7749", "-1", "2.5e-3".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A JSON number without exponent, short enough to be read exactly like any other; not the integer -0, which reads 0.0.
PLAIN_NUMBER = r"(?!-0[,}])-?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]{1,15})?"

# Bad-record reasons, in the order in which they are tested.
TOMBSTONE = "tombstone"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_TYPE = "bad_type"

_NUMBER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]


def parse(payload: Column) -> Column:
    """Payload text as a VARIANT; NULL for a null payload or invalid JSON.

    The parser ignores what follows the first value.  As the only member of an array, a text without `]`
    holds nothing more; one with it must also be valid as the only member of an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & (~F.contains(payload, F.lit("]")) | held.isNotNull())
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def _spelled(name: str) -> str:
    """A pattern of the JSON string `name`, each letter plain or as a \\u escape."""
    escape = [rf"\\u00{''.join(f'[{d}{d.upper()}]' if d.isalpha() else d for d in f'{ord(c):02x}')}" for c in name]
    return '"' + "".join(f"(?:{c}|{e})" for c, e in zip(name, escape, strict=True)) + '"'


def rename_field(payload: Column, old: str, new: str) -> Column:
    """The payload with its top-level field `old` renamed, every other character kept; NULL where there is nothing to rename.

    That is so for invalid JSON, other values than objects, objects without `old` (letters only, exact case)
    and those with `new` in any letter case.  The name may also stand in values and nested objects: of all places,
    the one is renamed that gives the object itself the field `new`.
    """
    pattern = F.lit(_spelled(old))
    between, names = F.split(payload, pattern), F.regexp_extract_all(payload, pattern, F.lit(0))

    def renamed_at(i: Column) -> Column:
        return F.array_join(F.transform(between, lambda text, j: F.concat(text, F.when(j == i, F.lit(f'"{new}"')).otherwise(F.coalesce(F.get(names, j), F.lit(""))))), "")

    def fields(text: Column) -> Column:
        return F.map_keys(as_object(parse(text)))

    own = fields(payload)
    named = F.array_contains(own, old) & ~F.exists(own, lambda name: F.lower(name) == new.lower())
    places = F.sequence(F.lit(0), F.size(names) - 1)
    right = F.filter(F.transform(places, renamed_at), lambda text: F.array_contains(fields(text), new))
    return F.when(F.contains(payload, F.lit("\\u")) | F.contains(payload, F.lit(old)), F.when(named, F.get(right, F.lit(0))))


def signed_zero(value: Column, payload: Column, name: str, any_case: bool) -> Column:
    """`value`, or -0.0 where it is 0 and the payload writes the number `name` so; VARIANT keeps no sign of zero."""
    pattern = ("(?i)" if any_case else "") + f'"{name}"\\s*:\\s*-0+(\\.0*([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)\\s*[,}}]'
    return F.when((value == 0) & payload.rlike(pattern), F.lit(-0.0)).otherwise(value)


def as_object(value: Column) -> Column:
    """A VARIANT object as map<string, variant>; NULL for any other JSON type."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT: null, string, number, object, array or boolean.

    SQL NULL (an absent field) stays SQL NULL.
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.isin(*_NUMBER_TYPES) | schema.startswith("DECIMAL"), F.lit("number"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("boolean"))
    )


def field_any_case(obj: Column, name: str) -> Column:
    """Value of field `name` in a map<string, variant>, matching any letter case.

    The exact spelling wins when present; otherwise the first field whose
    name matches.  SQL NULL when no field matches.
    """
    matches = F.map_filter(obj, lambda k, v: k.rlike(rf"(?i)\A\Q{name}\E\z"))
    return F.coalesce(
        F.try_element_at(obj, F.lit(name)),
        F.try_element_at(F.map_values(matches), F.lit(1)),
    )


def field_exact(obj: Column, name: str) -> Column:
    """Value of field `name` in a map<string, variant>, exact case; SQL NULL if absent."""
    return F.try_element_at(obj, F.lit(name))


def only_fields(obj: Column, names: list[str]) -> Column:
    """True when every field name of the object is one of `names`, in exact case."""
    return F.forall(F.map_keys(obj), lambda k: k.isin(*names))


def text_value(value: Column) -> Column:
    """A VARIANT as text: strings as stored, JSON null as NULL, other values as JSON."""
    return F.when(F.is_variant_null(value), F.lit(None).cast("string")).otherwise(
        F.variant_get(value, "$", "string")
    )


def _reason(payload: Column, valid: Column, is_object: Column, unknown: Column, bad: Column) -> Column:
    """The first bad-record reason that applies, NULL for a good record."""
    return (
        F.when(payload.isNull(), F.lit(TOMBSTONE))
        .when(~valid, F.lit(MALFORMED))
        .when(~is_object, F.lit(BAD_TYPE))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(bad, F.lit(BAD_TYPE))
    )


def _staged(payload: Column, *stages: Callable[[Column], dict[str, Column | None]]) -> Column:
    """An array with one struct: the payload and what every stage made of the columns before it, each computed once.

    A stage may make a column anew; one that is None is left out from there on, so that later stages copy less.
    """
    rows, names = F.array(F.struct(payload.alias("payload"))), ["payload"]

    def widened(stage: Callable[[Column], dict[str, Column | None]], r: Column) -> Column:
        columns = {n: c for n, c in ({n: r[n] for n in names} | stage(r)).items() if c is not None}
        names[:] = columns
        return F.struct(*[c.alias(n) for n, c in columns.items()])

    for stage in stages:
        rows = F.transform(rows, partial(widened, stage))
    return rows


def _decoded(records: DataFrame, is_plain: Column, plain: dict[str, Column], staged: Column) -> DataFrame:
    """`records` with the columns named in `plain`: its values for a plain payload, those of the stages for any other.

    They come out of a generator, past which Spark doesn't push filters.  A filter on a decoded column
    would otherwise be rewritten in terms of the payload, repeating every stage each time it is used.
    """
    short = F.array(F.struct(*[c.alias(n) for n, c in plain.items()]))
    whole = F.transform(staged, lambda r: F.struct(*[r[n].alias(n) for n in plain]))
    return records.select("*", F.inline(F.when(is_plain, short).otherwise(whole)))


def _scalar_kind(value: Column, obj: Column) -> Column:
    """JSON kind, given the value and its object view (NULL unless an object)."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(obj.isNotNull(), F.lit("object"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.isin(*_NUMBER_TYPES) | schema.startswith("DECIMAL"), F.lit("number"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("boolean"))
    )


def _coordinate_cols(r: Column, c: str) -> dict[str, Column]:
    """`c_ok` and `c_val` of a coordinate, from its kind `c_k` and text `c_t` columns."""
    k, t = r[f"{c}_k"], r[f"{c}_t"]
    decimal = (k == "string") & F.coalesce(t.rlike(DECIMAL_TEXT), F.lit(False))
    return {
        f"{c}_ok": k.isNull() | k.isin("null", "number") | decimal,
        f"{c}_val": F.when(k == "number", F.variant_get(r[c], "$", "double")).when(decimal, t.cast("double")),
    }


def _kind_of(value: Column, schema: Column) -> Column:
    """JSON kind of a VARIANT from its already computed `schema_of_variant` text."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.isin(*_NUMBER_TYPES) | schema.startswith("DECIMAL"), F.lit("number"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("boolean"))
    )


def _text_if_string(value: Column) -> Column:
    """The text of a VARIANT string; NULL for every other kind (numbers convert directly)."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def _reuse(same: Column, shared: Column, own: Column) -> Column:
    """`shared` when the lenient lookup found the exact-case field, else the lenient value."""
    return F.when(same, shared).otherwise(own)


# A JSON string without escapes.
PLAIN_TEXT = r'"[^"\\\x00-\x1F]*"'


def _plain_position(payload: Column, field: str) -> tuple[Column, dict[str, Column]]:
    """Whether a payload has the shortest usual form, all fields in order and no blanks, and what it then holds.

    Both policies accept such a payload and read the same values, so it need not go through the decoding stages.
    """
    pattern = rf'\A\{{"id":{PLAIN_TEXT},"\Q{field}\E":\{{"latitude":{PLAIN_NUMBER},"longitude":{PLAIN_NUMBER}\}}\}}\z'
    # The text ends in :<latitude>,"longitude":<longitude>}}
    latitude = F.substring_index(F.substring_index(payload, '"', -3), ",", 1)
    longitude = F.substring_index(F.substring_index(payload, ":", -1), "}", 1)
    return payload.rlike(pattern), {
        "id": F.substring_index(F.substring_index(payload, '"', 4), '"', -1), "latitude": F.substring(latitude, 2, 40).cast("double"), "longitude": longitude.cast("double")}


def decode_positions(records: DataFrame, field: str = "position") -> DataFrame:
    """Decode position payloads under both policies in one pass.

    Adds, for the lenient policy: `ok` (record kept by the typed stream),
    `has_position`, `latitude`, `longitude`; and for the strict policy:
    `reason` (NULL when good), `good`, `id`, `strict_has_position`,
    `strict_latitude`, `strict_longitude` (a missing or null coordinate of
    a good record reads 0.0).  Field names match in any case for the
    lenient policy and exactly for the strict one; when the exact-case name
    is present both policies share its lookups.
    """
    is_plain, read = _plain_position(F.col("payload"), field)
    yes = F.lit(True)
    plain = {
        "ok": yes, "has_position": yes, "reason": F.lit(None).cast("string"), "latitude": read["latitude"], "longitude": read["longitude"],
        "good": yes, "id": read["id"], "strict_has_position": yes, "strict_latitude": read["latitude"], "strict_longitude": read["longitude"],
    }
    return _decoded(records, is_plain, plain, _staged(F.col("payload"), *_position_stages(field)))


def _position_stages(field: str) -> list[Callable[[Column], dict[str, Column | None]]]:
    """The steps from a payload to the columns of `decode_positions`."""

    def values(r: Column) -> dict[str, Column]:
        ok = (
            r["_object"]
            & (r["_pl_k"].isNull() | r["_pl_k"].isin("null", "object"))
            & ((r["_pl_k"] != "object") | (r["_latl_ok"] & r["_lonl_ok"]))
        )
        unknown = ~r["_top_known"] | ((r["_ps_k"] == "object") & ~r["_pos_known"])
        bad = (
            ~F.coalesce(r["_id_k"].isNull() | r["_id_k"].isin("string", "null"), F.lit(False))
            | ~F.coalesce(r["_ps_k"].isNull() | r["_ps_k"].isin("object", "null"), F.lit(False))
            | ((r["_ps_k"] == "object") & ~(r["_lats_ok"] & r["_lons_ok"]))
        )
        return {
            "ok": F.coalesce(ok, F.lit(False)),
            "has_position": F.coalesce(r["_pl_k"] == "object", F.lit(False)),
            "reason": _reason(r["payload"], r["_valid"], r["_object"], unknown, bad),
        }

    def results(r: Column) -> dict[str, Column]:
        good = r["reason"].isNull()
        strict_has = good & (r["_ps_k"] == "object")
        return {
            "latitude": F.when(r["ok"] & r["has_position"], signed_zero(r["_latl_val"], r["payload"], "latitude", True)),
            "longitude": F.when(r["ok"] & r["has_position"], signed_zero(r["_lonl_val"], r["payload"], "longitude", True)),
            "good": good,
            "id": F.when(good, r["_id_t"]),
            "strict_has_position": F.when(good, F.coalesce(strict_has, F.lit(False))),
            "strict_latitude": F.when(strict_has, F.coalesce(signed_zero(r["_lats_val"], r["payload"], "latitude", False), F.lit(0.0))),
            "strict_longitude": F.when(strict_has, F.coalesce(signed_zero(r["_lons_val"], r["payload"], "longitude", False), F.lit(0.0))),
        }

    return [
        lambda r: {"_v": parse(r["payload"])},
        lambda r: {"_top": as_object(r["_v"])},
        lambda r: {
            "_ps": field_exact(r["_top"], field),
            "_id": field_exact(r["_top"], "id"),
            "_top_known": only_fields(r["_top"], ["id", field]),
        },
        lambda r: {
            "_p_same": r["_ps"].isNotNull(),
            "_pl": _reuse(r["_ps"].isNotNull(), r["_ps"], field_any_case(r["_top"], field)),
            "_ps_obj": as_object(r["_ps"]),
            "_valid": r["_v"].isNotNull(), "_object": r["_top"].isNotNull(), "_v": None, "_top": None,
        },
        lambda r: {
            "_pl_obj": _reuse(r["_p_same"], r["_ps_obj"], as_object(r["_pl"])),
            "_ps_k": _scalar_kind(r["_ps"], r["_ps_obj"]),
            "_id_k": json_kind(r["_id"]),
            "_id_t": text_value(r["_id"]),
            "_lats": field_exact(r["_ps_obj"], "latitude"),
            "_lons": field_exact(r["_ps_obj"], "longitude"),
            "_pos_known": only_fields(r["_ps_obj"], ["latitude", "longitude"]),
            "_id": None,
        },
        lambda r: {
            "_pl_k": _reuse(r["_p_same"], r["_ps_k"], _scalar_kind(r["_pl"], r["_pl_obj"])),
            "_lat_same": r["_p_same"] & r["_lats"].isNotNull(),
            "_lon_same": r["_p_same"] & r["_lons"].isNotNull(),
            "_lats_s": F.schema_of_variant(r["_lats"]),
            "_lons_s": F.schema_of_variant(r["_lons"]),
            "_ps": None, "_ps_obj": None, "_pl": None,
        },
        lambda r: {
            "_lats_k": _kind_of(r["_lats"], r["_lats_s"]),
            "_lons_k": _kind_of(r["_lons"], r["_lons_s"]),
            "_lats_t": F.when(r["_lats_s"] == "STRING", F.variant_get(r["_lats"], "$", "string")),
            "_lons_t": F.when(r["_lons_s"] == "STRING", F.variant_get(r["_lons"], "$", "string")),
        },
        lambda r: {
            "_latl": _reuse(r["_lat_same"], r["_lats"], field_any_case(r["_pl_obj"], "latitude")),
            "_lonl": _reuse(r["_lon_same"], r["_lons"], field_any_case(r["_pl_obj"], "longitude")),
            **_coordinate_cols(r, "_lats"),
            **_coordinate_cols(r, "_lons"),
            "_pl_obj": None,
        },
        lambda r: {
            "_latl_k": _reuse(r["_lat_same"], r["_lats_k"], json_kind(r["_latl"])),
            "_lonl_k": _reuse(r["_lon_same"], r["_lons_k"], json_kind(r["_lonl"])),
            "_latl_t": _reuse(r["_lat_same"], r["_lats_t"], _text_if_string(r["_latl"])),
            "_lonl_t": _reuse(r["_lon_same"], r["_lons_t"], _text_if_string(r["_lonl"])),
        },
        lambda r: {**_coordinate_cols(r, "_latl"), **_coordinate_cols(r, "_lonl")},
        values,
        results,
    ]


STATUS_FIELDS = ["id", "statut", "firstName", "lastName"]
STATUS_TEXTS = ["statut", "firstName", "lastName"]


def decode_statuses(records: DataFrame) -> DataFrame:
    """Decode status payloads under both policies in one pass.

    Adds `ok` and `statut`, `firstName`, `lastName` (lenient: any letter
    case, texts as stored) and `reason`, `good`, `id`, `strict_statut`,
    `strict_firstName`, `strict_lastName` (strict: exact names, each a
    string or null).
    """
    # A plain payload has the four fields in order and no blanks: {"id":"...","statut":"...",...}
    pattern = r"\A\{" + ",".join(f'"{n}":{PLAIN_TEXT}' for n in STATUS_FIELDS) + r"\}\z"
    pieces = {n: F.substring_index(F.substring_index(F.col("payload"), '"', 4 * i), '"', -1) for i, n in enumerate(STATUS_FIELDS, 1)}
    texts = {n: pieces[n] for n in STATUS_TEXTS}
    plain = {
        **texts, "ok": F.lit(True), "reason": F.lit(None).cast("string"), "good": F.lit(True), "id": pieces["id"],
        **{f"strict_{n}": text for n, text in texts.items()},
    }
    return _decoded(records, F.col("payload").rlike(pattern), plain, _staged(F.col("payload"), *_status_stages()))


def _status_stages() -> list[Callable[[Column], dict[str, Column]]]:
    """The steps from a payload to the columns of `decode_statuses`."""

    def fields(r: Column) -> dict[str, Column]:
        lenient = {f"_l_{n}": field_any_case(r["_top"], n) for n in STATUS_TEXTS}
        strict = {f"_s_{n}": field_exact(r["_top"], n) for n in STATUS_FIELDS}
        return {**lenient, **strict, "_known": only_fields(r["_top"], STATUS_FIELDS)}

    def texts(r: Column) -> dict[str, Column]:
        kinds = {f"_k_{n}": json_kind(r[f"_s_{n}"]) for n in STATUS_FIELDS}
        strict = {f"_t_{n}": text_value(r[f"_s_{n}"]) for n in STATUS_FIELDS}
        lenient = {n: text_value(r[f"_l_{n}"]) for n in STATUS_TEXTS}
        return {**kinds, **strict, **lenient, "ok": r["_top"].isNotNull()}

    def reason(r: Column) -> dict[str, Column]:
        bad = F.lit(False)
        for n in STATUS_FIELDS:
            k = r[f"_k_{n}"]
            bad = bad | ~F.coalesce(k.isNull() | k.isin("string", "null"), F.lit(False))
        return {"reason": _reason(r["payload"], r["_v"].isNotNull(), r["ok"], ~r["_known"], bad)}

    def results(r: Column) -> dict[str, Column]:
        good = r["reason"].isNull()
        return {"good": good, "id": F.when(good, r["_t_id"]), **{f"strict_{n}": F.when(good, r[f"_t_{n}"]) for n in STATUS_TEXTS}}

    return [lambda r: {"_v": parse(r["payload"])}, lambda r: {"_top": as_object(r["_v"])}, fields, texts, reason, results]
