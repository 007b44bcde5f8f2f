-- The landed logs decoded in DuckDB, for checking the Spark jobs: one row per seq,
-- lenient fields (any letter case) and strict fields (exact names and types) side by side.
WITH
pos_rec AS (SELECT DISTINCT ON (seq) * FROM position_log ORDER BY seq),
pos_j AS (
  SELECT seq, courier_key, payload, rowtime, arrived_at,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN CAST(payload AS JSON) END AS j
  FROM pos_rec),
pos_top AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS keys FROM pos_j),
pos_key AS (
  SELECT *,
    CASE WHEN list_contains(keys, 'position') THEN 'position'
         ELSE list_filter(keys, lambda k: lower(k) = 'position')[1] END AS lkey
  FROM pos_top),
pos_val AS (
  SELECT *,
    CASE WHEN lkey IS NOT NULL THEN json_extract(j, '$."' || lkey || '"') END AS lpos,
    CASE WHEN list_contains(keys, 'position') THEN json_extract(j, '$.position') END AS spos,
    CASE WHEN list_contains(keys, 'id') THEN json_extract(j, '$.id') END AS sid
  FROM pos_key),
pos_inner AS (
  SELECT *,
    CASE WHEN json_type(lpos) = 'OBJECT' THEN json_keys(lpos) END AS lkeys,
    CASE WHEN json_type(spos) = 'OBJECT' THEN json_keys(spos) END AS skeys
  FROM pos_val),
pos_ckey AS (
  SELECT *,
    CASE WHEN list_contains(lkeys, 'latitude') THEN 'latitude' ELSE list_filter(lkeys, lambda k: lower(k) = 'latitude')[1] END AS latk,
    CASE WHEN list_contains(lkeys, 'longitude') THEN 'longitude' ELSE list_filter(lkeys, lambda k: lower(k) = 'longitude')[1] END AS lonk
  FROM pos_inner),
pos_c AS (
  SELECT *,
    CASE WHEN latk IS NOT NULL THEN json_extract(lpos, '$."' || latk || '"') END AS llat,
    CASE WHEN lonk IS NOT NULL THEN json_extract(lpos, '$."' || lonk || '"') END AS llon,
    CASE WHEN list_contains(skeys, 'latitude') THEN json_extract(spos, '$.latitude') END AS slat,
    CASE WHEN list_contains(skeys, 'longitude') THEN json_extract(spos, '$.longitude') END AS slon
  FROM pos_ckey),
pos_num AS (
  SELECT *,
    llat IS NULL OR json_type(llat) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      OR (json_type(llat) = 'VARCHAR' AND regexp_full_match(json_extract_string(llat, '$'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS llat_ok,
    llon IS NULL OR json_type(llon) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      OR (json_type(llon) = 'VARCHAR' AND regexp_full_match(json_extract_string(llon, '$'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS llon_ok,
    slat IS NULL OR json_type(slat) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      OR (json_type(slat) = 'VARCHAR' AND regexp_full_match(json_extract_string(slat, '$'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS slat_ok,
    slon IS NULL OR json_type(slon) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      OR (json_type(slon) = 'VARCHAR' AND regexp_full_match(json_extract_string(slon, '$'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS slon_ok
  FROM pos_c),
pos_dec AS (
  SELECT *,
    coalesce(json_type(j) = 'OBJECT'
      AND (lpos IS NULL OR json_type(lpos) IN ('NULL', 'OBJECT'))
      AND (json_type(lpos) IS DISTINCT FROM 'OBJECT' OR (llat_ok AND llon_ok)), false) AS ok,
    coalesce(json_type(lpos) = 'OBJECT', false) AS has_lpos,
    CASE
      WHEN payload IS NULL THEN 'tombstone'
      WHEN j IS NULL THEN 'malformed'
      WHEN json_type(j) <> 'OBJECT' THEN 'bad_type'
      WHEN len(list_filter(keys, lambda k: k NOT IN ('id', 'position'))) > 0
        OR (json_type(spos) = 'OBJECT' AND len(list_filter(skeys, lambda k: k NOT IN ('latitude', 'longitude'))) > 0) THEN 'unknown_field'
      WHEN (sid IS NOT NULL AND json_type(sid) NOT IN ('VARCHAR', 'NULL'))
        OR (spos IS NOT NULL AND json_type(spos) NOT IN ('OBJECT', 'NULL'))
        OR (json_type(spos) = 'OBJECT' AND NOT (slat_ok AND slon_ok)) THEN 'bad_type'
    END AS reason
  FROM pos_num),
positions AS (
  SELECT seq, courier_key AS coursierId,
    CASE WHEN has_lpos AND json_type(llat) <> 'NULL' THEN CAST(json_extract_string(llat, '$') AS DOUBLE) END AS latitude,
    CASE WHEN has_lpos AND json_type(llon) <> 'NULL' THEN CAST(json_extract_string(llon, '$') AS DOUBLE) END AS longitude,
    has_lpos AS has_position, rowtime, epoch_ms(rowtime) AS ts, arrived_at
  FROM pos_dec WHERE ok),
pos_strict AS (
  SELECT seq, courier_key, rowtime, arrived_at, payload, reason IS NULL AS good, reason,
    CASE WHEN reason IS NULL THEN json_extract_string(sid, '$') END AS id,
    coalesce(reason IS NULL AND json_type(spos) = 'OBJECT', false) AS has_position,
    CASE WHEN reason IS NULL AND json_type(spos) = 'OBJECT'
      THEN coalesce(CASE WHEN json_type(slat) <> 'NULL' THEN CAST(json_extract_string(slat, '$') AS DOUBLE) END, 0.0) END AS latitude,
    CASE WHEN reason IS NULL AND json_type(spos) = 'OBJECT'
      THEN coalesce(CASE WHEN json_type(slon) <> 'NULL' THEN CAST(json_extract_string(slon, '$') AS DOUBLE) END, 0.0) END AS longitude
  FROM pos_dec),
st_rec AS (SELECT DISTINCT ON (seq) * FROM status_log ORDER BY seq),
st_j AS (
  SELECT seq, courier_key, payload, rowtime, arrived_at,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN CAST(payload AS JSON) END AS j
  FROM st_rec),
st_top AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS keys FROM st_j),
st_key AS (
  SELECT *,
    CASE WHEN list_contains(keys, 'statut') THEN 'statut' ELSE list_filter(keys, lambda k: lower(k) = 'statut')[1] END AS k_statut,
    CASE WHEN list_contains(keys, 'firstName') THEN 'firstName' ELSE list_filter(keys, lambda k: lower(k) = 'firstname')[1] END AS k_first,
    CASE WHEN list_contains(keys, 'lastName') THEN 'lastName' ELSE list_filter(keys, lambda k: lower(k) = 'lastname')[1] END AS k_last
  FROM st_top),
st_dec AS (
  SELECT *,
    CASE
      WHEN payload IS NULL THEN 'tombstone'
      WHEN j IS NULL THEN 'malformed'
      WHEN json_type(j) <> 'OBJECT' THEN 'bad_type'
      WHEN len(list_filter(keys, lambda k: k NOT IN ('id', 'statut', 'firstName', 'lastName'))) > 0 THEN 'unknown_field'
      WHEN len(list_filter(keys, lambda k: json_type(json_extract(j, '$."' || k || '"')) NOT IN ('VARCHAR', 'NULL'))) > 0 THEN 'bad_type'
    END AS reason
  FROM st_key),
statuses AS (
  SELECT seq, courier_key AS coursierId,
    CASE WHEN k_statut IS NOT NULL THEN json_extract_string(j, '$."' || k_statut || '"') END AS statut,
    CASE WHEN k_first IS NOT NULL THEN json_extract_string(j, '$."' || k_first || '"') END AS firstName,
    CASE WHEN k_last IS NOT NULL THEN json_extract_string(j, '$."' || k_last || '"') END AS lastName,
    rowtime, epoch_ms(rowtime) AS ts, arrived_at
  FROM st_dec WHERE json_type(j) = 'OBJECT'),
st_strict AS (
  SELECT seq, courier_key, rowtime, arrived_at, payload, reason IS NULL AS good, reason,
    CASE WHEN reason IS NULL THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN reason IS NULL THEN json_extract_string(j, '$.statut') END AS statut,
    CASE WHEN reason IS NULL THEN json_extract_string(j, '$.firstName') END AS firstName,
    CASE WHEN reason IS NULL THEN json_extract_string(j, '$.lastName') END AS lastName
  FROM st_dec),
status_table AS (
  SELECT courier_key, arg_max(id, seq) AS id, arg_max(statut, seq) AS statut, arg_max(firstName, seq) AS firstName,
         arg_max(lastName, seq) AS lastName, max(seq) AS seq, arg_max(rowtime, seq) AS rowtime
  FROM st_strict WHERE good AND courier_key IS NOT NULL GROUP BY courier_key),
pairs AS (
  SELECT s.seq AS status_seq, p.seq AS position_seq, s.coursierId, s.firstName, s.lastName, s.statut,
         p.latitude, p.longitude, p.has_position, greatest(s.rowtime, p.rowtime) AS rowtime
  FROM statuses s JOIN positions p ON s.coursierId = p.coursierId AND abs(p.rowtime - s.rowtime) <= 300000),
ordered_pairs AS (
  SELECT *, row_number() OVER (PARTITION BY coursierId ORDER BY rowtime DESC, status_seq DESC, position_seq DESC) AS rank_from_last
  FROM pairs),
courier_table AS (
  SELECT coursierId, firstName, lastName, statut, latitude, longitude, has_position, rowtime, status_seq, position_seq
  FROM ordered_pairs WHERE rank_from_last = 1),
free_table AS (SELECT * FROM courier_table WHERE statut = 'LIBRE'),
seen AS (
  SELECT seq, max(rowtime) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
  FROM statuses),
valid_depots AS (
  SELECT * FROM depots WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
rounded AS (
  SELECT seq, coursierId, rowtime, (CASE WHEN latitude IS NULL OR isnan(latitude) OR abs(latitude) >= 562949953421312.0 THEN latitude
    ELSE sign(latitude) * (floor(8 * abs(latitude) + 2 * abs(latitude))
      + CASE WHEN (8 * abs(latitude) + 2 * abs(latitude)) - floor(8 * abs(latitude) + 2 * abs(latitude)) > 0.5
               OR ((8 * abs(latitude) + 2 * abs(latitude)) - floor(8 * abs(latitude) + 2 * abs(latitude)) = 0.5
                   AND 2 * abs(latitude) - ((8 * abs(latitude) + 2 * abs(latitude)) - 8 * abs(latitude)) >= 0) THEN 1 ELSE 0 END) / 10.0 + 0.0 END) AS latitude, (CASE WHEN longitude IS NULL OR isnan(longitude) OR abs(longitude) >= 562949953421312.0 THEN longitude
    ELSE sign(longitude) * (floor(8 * abs(longitude) + 2 * abs(longitude))
      + CASE WHEN (8 * abs(longitude) + 2 * abs(longitude)) - floor(8 * abs(longitude) + 2 * abs(longitude)) > 0.5
               OR ((8 * abs(longitude) + 2 * abs(longitude)) - floor(8 * abs(longitude) + 2 * abs(longitude)) = 0.5
                   AND 2 * abs(longitude) - ((8 * abs(longitude) + 2 * abs(longitude)) - 8 * abs(longitude)) >= 0) THEN 1 ELSE 0 END) / 10.0 + 0.0 END) AS longitude FROM positions),
status_records AS (
  SELECT seq, coursierId, statut, rowtime, false AS gone FROM statuses WHERE coursierId IS NOT NULL
  UNION ALL SELECT seq, courier_key, NULL, rowtime, true FROM st_rec WHERE payload IS NULL AND courier_key IS NOT NULL),
status_starts AS (
  SELECT *, NOT gone AND (coalesce(lag(gone) OVER w, true) OR lag(statut) OVER w IS DISTINCT FROM statut) AS starts
  FROM status_records WINDOW w AS (PARTITION BY coursierId ORDER BY rowtime, seq)),
status_numbers AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY coursierId ORDER BY rowtime, seq ROWS UNBOUNDED PRECEDING) AS nth FROM status_starts),
status_groups AS (
  SELECT coursierId, nth, min(seq) FILTER (starts) AS first_seq, max(statut) FILTER (starts) AS statut, min(rowtime) FILTER (starts) AS from_ms,
         min(rowtime) FILTER (gone) AS gone_ms, count(*) FILTER (NOT gone) AS records
  FROM status_numbers WHERE nth > 0 GROUP BY coursierId, nth),
periods AS (
  SELECT *, coalesce(gone_ms, lead(from_ms) OVER (PARTITION BY coursierId ORDER BY nth)) AS to_ms FROM status_groups),
fixes AS (
  SELECT seq, coursierId, rowtime, latitude, longitude FROM positions
  WHERE coursierId IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)),
fix_statuses AS (
  SELECT f.*, p.statut FROM fixes f LEFT JOIN periods p
  ON f.coursierId = p.coursierId AND p.from_ms <= f.rowtime AND (p.to_ms IS NULL OR f.rowtime < p.to_ms)),
stretches AS (
  SELECT *, lead(rowtime) OVER w AS next_ms, lead(latitude) OVER w AS next_latitude, lead(longitude) OVER w AS next_longitude
  FROM fix_statuses WINDOW w AS (PARTITION BY coursierId ORDER BY rowtime, seq))
