-- status_enrichment_job: what the job returns, stated in DuckDB over the landed tables.
-- DuckDB prints doubles as Java does for magnitudes from 0.001 up to 10^7 (48.85, 4.0, -0.0);
-- outside that range Java switches to 1.0E-4 notation, which this statement does not render.
SELECT p.seq, p.courier_key,
  'CoursierPosition{id=''' || coalesce(p.id, 'null') || ''', position='
    || CASE WHEN p.has_position
         THEN 'Position{latitude=' || CAST(p.latitude AS VARCHAR) || ', longitude=' || CAST(p.longitude AS VARCHAR) || '}'
         ELSE 'null' END
    || '}' || chr(10)
    || 'Coursier{id=''' || coalesce(t.id, 'null') || ''', statut=' || coalesce(t.statut, 'null')
    || ', firstName=''' || coalesce(t.firstName, 'null') || ''', lastName=''' || coalesce(t.lastName, 'null') || '''}' AS value
FROM pos_strict p JOIN status_table t ON p.courier_key = t.courier_key
WHERE p.good
