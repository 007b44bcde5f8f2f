-- late_join_records: what the job returns, stated in DuckDB over the landed tables.
SELECT seq, log, coursierId, rowtime, arrived_at, greatest(seen - rowtime, 0) AS lateness_ms FROM (
  SELECT *, max(rowtime) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM (
    SELECT 'position' AS log, seq, coursierId, rowtime, arrived_at FROM positions
    UNION ALL SELECT 'status', seq, coursierId, rowtime, arrived_at FROM statuses))
WHERE seen - rowtime > 360000
