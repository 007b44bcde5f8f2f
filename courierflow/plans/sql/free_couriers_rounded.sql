-- free_couriers_rounded: what the job returns, stated in DuckDB over the landed tables.
SELECT coursierId, firstName, lastName, rowtime, (CASE WHEN latitude IS NULL OR isnan(latitude) OR abs(latitude) >= 562949953421312.0 THEN latitude
    ELSE sign(latitude) * (floor(8 * abs(latitude) + 2 * abs(latitude))
      + CASE WHEN (8 * abs(latitude) + 2 * abs(latitude)) - floor(8 * abs(latitude) + 2 * abs(latitude)) > 0.5
               OR ((8 * abs(latitude) + 2 * abs(latitude)) - floor(8 * abs(latitude) + 2 * abs(latitude)) = 0.5
                   AND 2 * abs(latitude) - ((8 * abs(latitude) + 2 * abs(latitude)) - 8 * abs(latitude)) >= 0) THEN 1 ELSE 0 END) / 10.0 + 0.0 END) AS latitude, (CASE WHEN longitude IS NULL OR isnan(longitude) OR abs(longitude) >= 562949953421312.0 THEN longitude
    ELSE sign(longitude) * (floor(8 * abs(longitude) + 2 * abs(longitude))
      + CASE WHEN (8 * abs(longitude) + 2 * abs(longitude)) - floor(8 * abs(longitude) + 2 * abs(longitude)) > 0.5
               OR ((8 * abs(longitude) + 2 * abs(longitude)) - floor(8 * abs(longitude) + 2 * abs(longitude)) = 0.5
                   AND 2 * abs(longitude) - ((8 * abs(longitude) + 2 * abs(longitude)) - 8 * abs(longitude)) >= 0) THEN 1 ELSE 0 END) / 10.0 + 0.0 END) AS longitude FROM free_table
