-- departed_courier_erasure: the log records that remain, stated in DuckDB over the landed tables.
, departed AS (SELECT courier_key FROM st_rec WHERE courier_key IS NOT NULL GROUP BY courier_key HAVING arg_max(payload IS NULL, seq)),
both_logs AS (
  SELECT 'position' AS log, seq, courier_key, payload, rowtime, arrived_at, j, keys FROM pos_top
  UNION ALL SELECT 'status', seq, courier_key, payload, rowtime, arrived_at, j, keys FROM st_top),
named AS (
  SELECT *, list_transform(list_filter(keys, lambda k: lower(k) = 'id'), lambda k: json_extract_string(j, '$."' || k || '"')) AS ids FROM both_logs)
SELECT log, seq, courier_key, payload, rowtime, arrived_at FROM named
WHERE (payload IS NULL OR keys IS NOT NULL)
  AND (courier_key IS NULL OR courier_key NOT IN (SELECT courier_key FROM departed))
  AND NOT coalesce(list_has_any(ids, (SELECT list(courier_key) FROM departed)), false)
