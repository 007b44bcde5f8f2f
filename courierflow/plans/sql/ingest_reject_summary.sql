-- ingest_reject_summary: what the job returns, stated in DuckDB over the landed tables.
SELECT log, reason, count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq FROM (
  SELECT 'position' AS log, coalesce(reason, 'good') AS reason, seq FROM pos_strict
  UNION ALL SELECT 'status', coalesce(reason, 'good'), seq FROM st_strict) GROUP BY log, reason
