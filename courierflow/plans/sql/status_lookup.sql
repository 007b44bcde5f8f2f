-- status_lookup: what the job returns, stated in DuckDB over the landed tables.
SELECT r.request_id, r.courier_key, t.courier_key IS NOT NULL AS found, t.statut, t.firstName, t.lastName, t.id, t.seq AS status_seq
FROM status_requests r LEFT JOIN status_table t ON r.courier_key = t.courier_key
