-- distance_pull: what the job returns, stated in DuckDB over the landed tables.
SELECT seq, ts, coursierId, round(CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND 37.4133 BETWEEN -90 AND 90 AND -122.1162 BETWEEN -180 AND 180 THEN
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(37.4133 - latitude) / 2), 2)
      + cos(radians(latitude)) * cos(radians(37.4133)) * pow(sin(radians(-122.1162 - longitude) / 2), 2)))) END, -1) AS distance_km FROM positions
