-- position_log_upgrade: what the job returns, stated in DuckDB over the landed tables,
-- for logs in which the old field name stands nowhere but as a field of the record itself.
, marked AS (
  SELECT *, coalesce(list_contains(keys, 'currentPosition') AND len(list_filter(keys, lambda k: lower(k) = 'position')) = 0, false) AS rewritten FROM pos_top)
SELECT seq, courier_key, CASE WHEN rewritten THEN replace(payload, '"currentPosition"', '"position"') ELSE payload END AS payload,
       rowtime, arrived_at, rewritten
FROM marked
