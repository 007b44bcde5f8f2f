-- courier_dwell_at_depot: what the job returns, stated in DuckDB over the landed tables.
SELECT coursierId, depot_id, epoch_ms(day * 86400000)::DATE AS day, depot_name,
       sum(least(next_ms, (day + 1) * 86400000) - greatest(rowtime, day * 86400000))::BIGINT AS dwell_ms
FROM (SELECT s.*, d.depot_id, d.depot_name, unnest(range(rowtime // 86400000, next_ms // 86400000 + 1)) AS day
      FROM stretches s JOIN valid_depots d
      ON 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(d.latitude - s.latitude) / 2), 2)
      + cos(radians(s.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - s.longitude) / 2), 2)))) <= 1
      AND 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(d.latitude - s.next_latitude) / 2), 2)
      + cos(radians(s.next_latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - s.next_longitude) / 2), 2)))) <= 1)
GROUP BY ALL HAVING dwell_ms > 0
