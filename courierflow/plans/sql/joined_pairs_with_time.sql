-- joined_pairs_with_time: what the job returns, stated in DuckDB over the landed tables.
SELECT epoch_ms(rowtime) AS ts, status_seq, position_seq, coursierId, firstName, lastName, statut,
  CASE WHEN has_position THEN struct_pack(latitude := latitude, longitude := longitude) END AS position, rowtime FROM pairs
