SELECT
  (SELECT count(*) FROM km)::BIGINT AS trips_mapped,
  (SELECT count(*) FROM loads)::BIGINT AS loads,
  (SELECT count(*) FROM fuel_stops)::BIGINT AS fuel_stops,
  (SELECT count(*) FROM expenses)::BIGINT AS expenses,
  (SELECT count(*) FROM orphans)::BIGINT AS orphans,
  (SELECT count(*) FROM (SELECT DISTINCT table_name, src_row FROM violations))::BIGINT AS violating_rows,
  ((SELECT count(*) FROM load_sheet) - (SELECT count(*) FROM ls)
   + (SELECT count(*) FROM fuel_sheet) - (SELECT count(*) FROM fs)
   + (SELECT count(*) FROM expense_sheet) - (SELECT count(*) FROM es))::BIGINT AS blank_rows
