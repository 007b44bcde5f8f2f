-- courier_status_history: what the job returns, stated in DuckDB over the landed tables.
SELECT first_seq, coursierId, statut, epoch_ms(from_ms) AS valid_from, epoch_ms(to_ms) AS valid_to, records FROM periods
