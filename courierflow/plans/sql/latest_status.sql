-- latest_status: what the job returns, stated in DuckDB over the landed tables.
SELECT courier_key, id, statut, firstName, lastName, seq, rowtime FROM status_table
