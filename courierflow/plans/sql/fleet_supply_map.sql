-- fleet_supply_map: what the job returns, stated in DuckDB over the landed tables.
SELECT epoch_ms(f.rowtime - f.rowtime % 900000) AS window_start, r.latitude, r.longitude,
       count(DISTINCT f.coursierId) AS couriers, count(DISTINCT f.coursierId) FILTER (f.statut = 'LIBRE') AS free_couriers
FROM fix_statuses f JOIN rounded r USING (seq) GROUP BY ALL
