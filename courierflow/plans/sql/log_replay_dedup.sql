-- log_replay_dedup: what the job returns, stated in DuckDB over the landed tables.
SELECT seq, courier_key, payload, rowtime, arrived_at FROM pos_rec
