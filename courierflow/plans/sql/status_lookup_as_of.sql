-- status_lookup_as_of: what the job returns, stated in DuckDB over the landed tables.
SELECT r.request_id, r.courier_key, a.seq IS NOT NULL AS found, a.statut, a.firstName, a.lastName, a.id, a.seq AS status_seq
FROM status_requests r LEFT JOIN (
  SELECT r2.request_id, max(g.seq) AS answer FROM status_requests r2
  JOIN st_strict g ON g.good AND g.courier_key = r2.courier_key AND g.arrived_at <= r2.requested_at
  GROUP BY r2.request_id) b ON r.request_id = b.request_id
LEFT JOIN st_strict a ON a.seq = b.answer
