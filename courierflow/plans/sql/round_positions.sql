-- round_positions: what the job returns, stated in DuckDB over the landed tables.
SELECT seq, coursierId, rowtime, latitude, longitude FROM rounded
