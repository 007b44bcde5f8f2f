-- silent_free_couriers: what the job returns, stated in DuckDB over the landed tables.
SELECT coursierId, epoch_ms(from_ms) AS free_since, epoch_ms(seen_ms) AS last_seen, now_ms - seen_ms AS silent_ms
FROM periods CROSS JOIN (SELECT max(rowtime) AS now_ms FROM (SELECT rowtime FROM positions UNION ALL SELECT rowtime FROM statuses))
LEFT JOIN (SELECT coursierId, max(rowtime) AS seen_ms FROM positions GROUP BY coursierId) USING (coursierId)
WHERE statut = 'LIBRE' AND from_ms <= now_ms AND (to_ms IS NULL OR to_ms > now_ms) AND (seen_ms IS NULL OR now_ms - seen_ms > 900000)
