-- courier_table: what the job returns, stated in DuckDB over the landed tables.
SELECT coursierId, firstName, lastName, statut,
  CASE WHEN has_position THEN struct_pack(latitude := latitude, longitude := longitude) END AS position, rowtime, status_seq, position_seq
FROM courier_table
