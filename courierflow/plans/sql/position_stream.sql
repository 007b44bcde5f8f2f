-- position_stream: what the job returns, stated in DuckDB over the landed tables.
SELECT seq, coursierId, latitude, longitude, rowtime, ts FROM positions
