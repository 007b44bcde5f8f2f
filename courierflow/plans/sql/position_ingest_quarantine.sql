-- position_ingest_quarantine: what the job returns, stated in DuckDB over the landed tables.
SELECT seq, courier_key, rowtime, good, reason, id, has_position, latitude, longitude FROM pos_strict
