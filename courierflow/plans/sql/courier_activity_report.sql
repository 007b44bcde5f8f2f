-- courier_activity_report: what the job returns, stated in DuckDB over the landed tables.
SELECT coursierId, epoch_ms(rowtime)::DATE AS day, statut, sum(next_ms - rowtime)::BIGINT AS duration_ms,
       sum(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(next_latitude - latitude) / 2), 2)
      + cos(radians(latitude)) * cos(radians(next_latitude)) * pow(sin(radians(next_longitude - longitude) / 2), 2))))) AS distance_km
FROM stretches WHERE next_ms IS NOT NULL GROUP BY ALL
