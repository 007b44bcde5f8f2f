-- mean_position: what the job returns, stated in DuckDB over the landed tables.
SELECT avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude FROM positions
