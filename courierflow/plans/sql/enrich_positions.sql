-- enrich_positions: what the job returns, stated in DuckDB over the landed tables.
SELECT p.seq, p.courier_key, p.rowtime, p.id AS position_id, p.has_position, p.latitude, p.longitude,
       t.id AS status_id, t.statut, t.firstName, t.lastName, t.seq AS status_seq
FROM pos_strict p JOIN status_table t ON p.courier_key = t.courier_key WHERE p.good
