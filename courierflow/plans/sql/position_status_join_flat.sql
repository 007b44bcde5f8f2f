-- position_status_join_flat: what the job returns, stated in DuckDB over the landed tables.
SELECT status_seq, position_seq, coursierId, firstName, lastName, statut, latitude, longitude, rowtime FROM pairs
