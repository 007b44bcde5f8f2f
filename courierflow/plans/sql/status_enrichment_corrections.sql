-- status_enrichment_corrections: what the job returns, stated in DuckDB over the landed tables.
, chosen AS (
  SELECT p.seq, arg_max(s.seq, s.seq) FILTER (s.seq < p.seq) AS live_seq, arg_max(s.seq, (s.rowtime, s.seq)) FILTER (s.rowtime <= p.rowtime) AS right_seq
  FROM pos_strict p JOIN st_strict s ON p.courier_key = s.courier_key WHERE p.good AND s.good GROUP BY p.seq),
lines AS (
  SELECT seq, chr(10) || 'Coursier{id=''' || coalesce(id, 'null') || ''', statut=' || coalesce(statut, 'null')
    || ', firstName=''' || coalesce(firstName, 'null') || ''', lastName=''' || coalesce(lastName, 'null') || '''}' AS line
  FROM st_strict WHERE good),
first_lines AS (
  SELECT seq, courier_key, 'CoursierPosition{id=''' || coalesce(id, 'null') || ''', position='
    || CASE WHEN has_position
         THEN 'Position{latitude=' || CAST(latitude AS VARCHAR) || ', longitude=' || CAST(longitude AS VARCHAR) || '}'
         ELSE 'null' END || '}' AS line
  FROM pos_strict WHERE good)
SELECT p.seq, p.courier_key, p.line || o.line AS old_value, p.line || n.line AS new_value
FROM chosen c JOIN first_lines p USING (seq) LEFT JOIN lines o ON o.seq = c.live_seq LEFT JOIN lines n ON n.seq = c.right_seq
WHERE o.line IS DISTINCT FROM n.line
