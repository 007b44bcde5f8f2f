-- free_couriers_as_of: what the job returns, stated in DuckDB over the landed tables.
SELECT coursierId, firstName, lastName, statut,
  CASE WHEN has_position THEN struct_pack(latitude := latitude, longitude := longitude) END AS position, rowtime, status_seq, position_seq
FROM (SELECT *, row_number() OVER (PARTITION BY coursierId ORDER BY rowtime DESC, status_seq DESC, position_seq DESC) AS r
      FROM pairs WHERE rowtime <= 1772452800000) WHERE r = 1 AND statut = 'LIBRE'
