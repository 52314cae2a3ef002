, status AS (
  SELECT 'loads' AS table_name, CASE WHEN valid THEN 'published' ELSE 'violating' END AS s FROM clean_loads
  UNION ALL
  SELECT 'fuel_stops', CASE WHEN load_id IS NOT NULL AND valid THEN 'published'
                            WHEN load_id IS NULL AND parse_ok THEN 'orphan' ELSE 'violating' END FROM fl
  UNION ALL
  SELECT 'expenses', CASE WHEN load_id IS NOT NULL AND valid THEN 'published'
                          WHEN load_id IS NULL AND parse_ok THEN 'orphan' ELSE 'violating' END FROM el
)
SELECT t.table_name, count(s.s)::BIGINT AS rows_read,
  count(*) FILTER (WHERE s.s = 'published')::BIGINT AS published,
  count(*) FILTER (WHERE s.s = 'orphan')::BIGINT AS orphaned,
  count(*) FILTER (WHERE s.s = 'violating')::BIGINT AS quarantined
FROM (VALUES ('loads', 1), ('fuel_stops', 2), ('expenses', 3)) t(table_name, ord)
LEFT JOIN status s USING (table_name)
GROUP BY t.table_name, t.ord ORDER BY t.ord
