-- courier_trips: what the job returns, stated in DuckDB over the landed tables.
, trip_fixes AS (
  SELECT p.first_seq, f.*, lead(f.latitude) OVER w AS to_latitude, lead(f.longitude) OVER w AS to_longitude
  FROM periods p JOIN fixes f ON f.coursierId = p.coursierId AND p.from_ms <= f.rowtime AND (p.to_ms IS NULL OR f.rowtime < p.to_ms)
  WHERE p.statut = 'OCCUPE' WINDOW w AS (PARTITION BY p.first_seq ORDER BY f.rowtime, f.seq)),
travelled AS (
  SELECT first_seq, count(*) AS fixes, arg_min(latitude, (rowtime, seq)) AS from_latitude, arg_min(longitude, (rowtime, seq)) AS from_longitude,
         arg_max(latitude, (rowtime, seq)) AS last_latitude, arg_max(longitude, (rowtime, seq)) AS last_longitude,
         coalesce(sum(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(to_latitude - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(to_latitude)) * pow(sin(radians(to_longitude - longitude) / 2), 2)))))
           FILTER (to_latitude IS NOT NULL), 0) AS distance_km
  FROM trip_fixes GROUP BY first_seq)
SELECT first_seq AS trip_id, coursierId, epoch_ms(from_ms) AS started_at, epoch_ms(to_ms) AS ended_at, coalesce(fixes, 0) AS fixes,
       from_latitude, from_longitude, last_latitude AS to_latitude, last_longitude AS to_longitude, distance_km
FROM periods LEFT JOIN travelled USING (first_seq) WHERE statut = 'OCCUPE'
