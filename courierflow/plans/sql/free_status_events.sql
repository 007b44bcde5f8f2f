-- free_status_events: what the job returns, stated in DuckDB over the landed tables.
SELECT seq, coursierId, statut, firstName, lastName, rowtime, ts FROM statuses WHERE statut = 'LIBRE'
