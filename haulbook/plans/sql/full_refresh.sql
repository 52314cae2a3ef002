, v AS (SELECT count(*) AS n FROM (SELECT DISTINCT table_name, src_row FROM violations))
SELECT CASE WHEN v.n = 0 THEN 'published' ELSE 'rejected' END AS status,
  CASE WHEN v.n = 0 THEN (SELECT count(*) FROM loads) ELSE 0 END::BIGINT AS loads,
  CASE WHEN v.n = 0 THEN (SELECT count(*) FROM fuel_stops) ELSE 0 END::BIGINT AS fuel_stops,
  CASE WHEN v.n = 0 THEN (SELECT count(*) FROM expenses) ELSE 0 END::BIGINT AS expenses,
  (SELECT count(*) FROM orphans)::BIGINT AS orphans,
  v.n::BIGINT AS violating_rows
FROM v
