-- distinct_free_hopping: what the job returns, stated in DuckDB over the landed tables.
SELECT epoch_ms(w * 10000) AS window_start, epoch_ms(w * 10000 + 30000) AS window_end,
       count(DISTINCT coursierId) AS distinct_couriers
FROM (
  SELECT s.coursierId, w, seen.seen_before
  FROM statuses s JOIN seen USING (seq),
       range(CAST(floor((s.rowtime - 30000) / 10000) AS BIGINT) + 1, CAST(floor(s.rowtime / 10000) AS BIGINT) + 1) t(w)
  WHERE s.statut = 'LIBRE' AND s.coursierId IS NOT NULL
) x
WHERE (seen_before IS NULL OR seen_before <= w * 10000 + 30000 + 86400000)
GROUP BY w

