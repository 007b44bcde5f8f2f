-- free_courier_changes: what the job returns, stated in DuckDB over the landed tables.
SELECT status_seq, position_seq, coursierId,
  CASE WHEN m THEN 'upsert' ELSE 'delete' END AS op,
  CAST(CASE WHEN m AND coalesce(prev_m, false) THEN 0 WHEN m THEN 1 ELSE -1 END AS INTEGER) AS delta, rowtime,
  CASE WHEN m THEN firstName END AS firstName, CASE WHEN m THEN lastName END AS lastName, CASE WHEN m THEN statut END AS statut,
  CASE WHEN m AND has_position THEN struct_pack(latitude := latitude, longitude := longitude) END AS position
FROM (
  SELECT *, coalesce(statut = 'LIBRE', false) AS m,
    lag(coalesce(statut = 'LIBRE', false)) OVER (PARTITION BY coursierId ORDER BY rowtime, status_seq, position_seq) AS prev_m
  FROM pairs) WHERE m OR coalesce(prev_m, false)
