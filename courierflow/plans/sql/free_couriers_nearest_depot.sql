-- free_couriers_nearest_depot: what the job returns, stated in DuckDB over the landed tables.
SELECT p.coursierId, p.firstName, p.lastName, arg_min(d.depot_id, struct_pack(dist := CASE WHEN p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180 AND d.latitude BETWEEN -90 AND 90 AND d.longitude BETWEEN -180 AND 180 THEN
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(d.latitude - p.latitude) / 2), 2)
      + cos(radians(p.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - p.longitude) / 2), 2)))) END, id := d.depot_id)) FILTER (WHERE p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180) AS depot_id,
       arg_min(d.depot_name, struct_pack(dist := CASE WHEN p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180 AND d.latitude BETWEEN -90 AND 90 AND d.longitude BETWEEN -180 AND 180 THEN
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(d.latitude - p.latitude) / 2), 2)
      + cos(radians(p.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - p.longitude) / 2), 2)))) END, id := d.depot_id)) FILTER (WHERE p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180) AS depot_name,
       min(CASE WHEN p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180 AND d.latitude BETWEEN -90 AND 90 AND d.longitude BETWEEN -180 AND 180 THEN
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(d.latitude - p.latitude) / 2), 2)
      + cos(radians(p.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - p.longitude) / 2), 2)))) END) AS distance_km
FROM free_table p CROSS JOIN valid_depots d GROUP BY p.coursierId, p.firstName, p.lastName
