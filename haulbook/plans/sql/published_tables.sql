-- DuckDB reference for the ingest: the cleaned tabs, the numbered loads, the
-- trip key map, the linked child rows and the three published tables, as a
-- list of common table expressions over views load_sheet, fuel_sheet and
-- expense_sheet. Each query file continues this WITH list.
ls AS (
  SELECT * FROM load_sheet
  WHERE NOT (coalesce(load_date, '') = '' AND coalesce(pickup_location, '') = ''
    AND coalesce(dropoff_location, '') = '' AND coalesce(total_miles, '') = ''
    AND coalesce(revenue, '') = '' AND coalesce(is_drop_and_hook, '') = ''
    AND coalesce(wait_time_hours, '') = '' AND coalesce(notes, '') = '')
),
lt0 AS (
  SELECT src_row,
    load_date AS raw_load_date, pickup_location AS raw_pickup_location,
    dropoff_location AS raw_dropoff_location, total_miles AS raw_total_miles,
    revenue AS raw_revenue, is_drop_and_hook AS raw_is_drop_and_hook,
    wait_time_hours AS raw_wait_time_hours, notes AS raw_notes,
    CASE WHEN regexp_full_match(load_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(load_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(load_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(load_date, '%m/%d/%Y')::DATE END AS load_date,
    nullif(pickup_location, '') AS pickup_location,
    nullif(dropoff_location, '') AS dropoff_location,
    CASE WHEN regexp_full_match(total_miles, '-?[0-9]+(\.[0-9]+)?')
         THEN round(try_cast(regexp_extract(total_miles, '^-?[0-9]+(\.[0-9]{0,1})?', 0) AS DECIMAL(38,1)), 0) END AS r_miles,
    CASE WHEN regexp_full_match(revenue, '-?[0-9]+(\.[0-9]+)?')
         THEN round(try_cast(regexp_extract(revenue, '^-?[0-9]+(\.[0-9]{0,3})?', 0) AS DECIMAL(38,3)), 2) END AS r_revenue,
    CASE WHEN coalesce(is_drop_and_hook, '') = '' THEN false
         WHEN lower(is_drop_and_hook) IN ('true', 't', 'yes', 'y', '1') THEN true
         WHEN lower(is_drop_and_hook) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_drop_and_hook,
    CASE WHEN regexp_full_match(wait_time_hours, '-?[0-9]+(\.[0-9]+)?')
         THEN round(try_cast(regexp_extract(wait_time_hours, '^-?[0-9]+(\.[0-9]{0,3})?', 0) AS DECIMAL(38,3)), 2) END AS r_wait,
    nullif(notes, '') AS notes
  FROM ls
),
lt1 AS (
  SELECT *,
    CASE WHEN abs(r_miles) < 2147483648 THEN r_miles::INTEGER END AS total_miles,
    CASE WHEN abs(r_revenue) < 100000000 THEN r_revenue::DECIMAL(10,2) END AS revenue,
    CASE WHEN coalesce(raw_wait_time_hours, '') = '' THEN 0::DECIMAL(4,2)
         WHEN abs(r_wait) < 100 THEN r_wait::DECIMAL(4,2) END AS wait_time_hours
  FROM lt0
),
lt AS (
  SELECT *,
    NOT ((coalesce(raw_load_date, '') <> '' AND load_date IS NULL)
      OR (coalesce(raw_total_miles, '') <> '' AND total_miles IS NULL)
      OR (coalesce(raw_revenue, '') <> '' AND revenue IS NULL)
      OR is_drop_and_hook IS NULL
      OR wait_time_hours IS NULL) AS parse_ok
  FROM lt1
),
clean_loads AS (
  SELECT src_row, load_date, pickup_location, dropoff_location, total_miles, revenue,
    is_drop_and_hook, wait_time_hours, notes, parse_ok,
    parse_ok AND load_date IS NOT NULL AND coalesce(total_miles > 0, false) AND revenue IS NOT NULL
      AND coalesce(length(pickup_location) <= 255, true) AND coalesce(length(dropoff_location) <= 255, true) AS valid
  FROM lt
),
fs AS (
  SELECT * FROM fuel_sheet
  WHERE NOT (coalesce(trip, '') = '' AND coalesce(stop_date, '') = '' AND coalesce(gallons, '') = ''
    AND coalesce(total_cost, '') = '' AND coalesce(location, '') = '' AND coalesce(notes, '') = '')
),
ft0 AS (
  SELECT src_row, trip AS raw_trip, stop_date AS raw_stop_date, gallons AS raw_gallons,
    total_cost AS raw_total_cost, location AS raw_location, notes AS raw_notes,
    nullif(trip, '') AS trip,
    CASE WHEN regexp_full_match(stop_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(stop_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(stop_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(stop_date, '%m/%d/%Y')::DATE END AS stop_date,
    CASE WHEN regexp_full_match(gallons, '-?[0-9]+(\.[0-9]+)?')
         THEN round(try_cast(regexp_extract(gallons, '^-?[0-9]+(\.[0-9]{0,4})?', 0) AS DECIMAL(38,4)), 3) END AS r_gallons,
    CASE WHEN regexp_full_match(total_cost, '-?[0-9]+(\.[0-9]+)?')
         THEN round(try_cast(regexp_extract(total_cost, '^-?[0-9]+(\.[0-9]{0,3})?', 0) AS DECIMAL(38,3)), 2) END AS r_cost,
    nullif(location, '') AS location,
    nullif(notes, '') AS notes
  FROM fs
),
ft1 AS (
  SELECT *,
    CASE WHEN abs(r_gallons) < 1000 THEN r_gallons::DECIMAL(6,3) END AS gallons,
    CASE WHEN abs(r_cost) < 100000000 THEN r_cost::DECIMAL(10,2) END AS total_cost
  FROM ft0
),
ft AS (
  SELECT *,
    NOT ((coalesce(raw_stop_date, '') <> '' AND stop_date IS NULL)
      OR (coalesce(raw_gallons, '') <> '' AND gallons IS NULL)
      OR (coalesce(raw_total_cost, '') <> '' AND total_cost IS NULL)) AS parse_ok
  FROM ft1
),
clean_fuel AS (
  SELECT src_row, trip, stop_date, gallons, total_cost, location, notes, parse_ok,
    parse_ok AND stop_date IS NOT NULL AND coalesce(gallons > 0, false) AND coalesce(total_cost > 0, false)
      AND coalesce(length(location) <= 255, true) AS valid
  FROM ft
),
es AS (
  SELECT * FROM expense_sheet
  WHERE NOT (coalesce(trip, '') = '' AND coalesce(expense_date, '') = '' AND coalesce(category, '') = ''
    AND coalesce(amount, '') = '' AND coalesce(description, '') = '' AND coalesce(notes, '') = '')
),
et0 AS (
  SELECT src_row, trip AS raw_trip, expense_date AS raw_expense_date, category AS raw_category,
    amount AS raw_amount, description AS raw_description, notes AS raw_notes,
    nullif(trip, '') AS trip,
    CASE WHEN regexp_full_match(expense_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(expense_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(expense_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(expense_date, '%m/%d/%Y')::DATE END AS expense_date,
    nullif(category, '') AS category,
    CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?')
         THEN round(try_cast(regexp_extract(amount, '^-?[0-9]+(\.[0-9]{0,3})?', 0) AS DECIMAL(38,3)), 2) END AS r_amount,
    nullif(description, '') AS description,
    nullif(notes, '') AS notes
  FROM es
),
et1 AS (
  SELECT *, CASE WHEN abs(r_amount) < 100000000 THEN r_amount::DECIMAL(10,2) END AS amount FROM et0
),
et AS (
  SELECT *,
    NOT ((coalesce(raw_expense_date, '') <> '' AND expense_date IS NULL)
      OR (coalesce(raw_amount, '') <> '' AND amount IS NULL)) AS parse_ok
  FROM et1
),
clean_exp AS (
  SELECT src_row, trip, expense_date, category, amount, description, notes, parse_ok,
    parse_ok AND expense_date IS NOT NULL AND category IS NOT NULL AND length(category) <= 100
      AND coalesce(amount >= 0, false) AS valid
  FROM et
),
nl AS (
  SELECT row_number() OVER (ORDER BY src_row)::BIGINT AS load_id, src_row, load_date, pickup_location,
    dropoff_location, total_miles, revenue, is_drop_and_hook, wait_time_hours, notes,
    strftime(load_date, '%Y-%m-%d') || ' to ' || coalesce(dropoff_location, 'None') AS trip
  FROM clean_loads WHERE valid
),
km AS (
  SELECT trip, arg_max(load_id, src_row) AS load_id, count(*)::BIGINT AS n_loads FROM nl GROUP BY trip
),
fl AS (
  SELECT f.*, km.load_id FROM clean_fuel f LEFT JOIN km ON f.trip = km.trip
),
el AS (
  SELECT e.*, km.load_id FROM clean_exp e LEFT JOIN km ON e.trip = km.trip
),
loads AS (
  SELECT load_id, load_date, pickup_location, dropoff_location, total_miles, revenue,
    is_drop_and_hook, wait_time_hours, notes FROM nl
),
fuel_stops AS (
  SELECT row_number() OVER (ORDER BY src_row)::BIGINT AS fuel_id, load_id, stop_date, gallons, total_cost, location, notes
  FROM fl WHERE valid AND load_id IS NOT NULL
),
expenses AS (
  SELECT row_number() OVER (ORDER BY src_row)::BIGINT AS expense_id, load_id, expense_date, category, amount, description, notes
  FROM el WHERE valid AND load_id IS NOT NULL
),
orphans AS (
  SELECT 'fuel_stops' AS table_name, src_row, trip FROM fl WHERE parse_ok AND load_id IS NULL
  UNION ALL
  SELECT 'expenses', src_row, trip FROM el WHERE parse_ok AND load_id IS NULL
),
violations AS (
  SELECT 'loads' AS table_name, src_row, 'load_date' AS column_name, 'parse' AS rule FROM lt WHERE coalesce(raw_load_date, '') <> '' AND load_date IS NULL
  UNION ALL SELECT 'loads', src_row, 'total_miles', 'parse' FROM lt WHERE coalesce(raw_total_miles, '') <> '' AND total_miles IS NULL
  UNION ALL SELECT 'loads', src_row, 'revenue', 'parse' FROM lt WHERE coalesce(raw_revenue, '') <> '' AND revenue IS NULL
  UNION ALL SELECT 'loads', src_row, 'is_drop_and_hook', 'parse' FROM lt WHERE is_drop_and_hook IS NULL
  UNION ALL SELECT 'loads', src_row, 'wait_time_hours', 'parse' FROM lt WHERE wait_time_hours IS NULL
  UNION ALL SELECT 'loads', src_row, 'load_date', 'required' FROM lt WHERE coalesce(raw_load_date, '') = ''
  UNION ALL SELECT 'loads', src_row, 'total_miles', 'required' FROM lt WHERE coalesce(raw_total_miles, '') = ''
  UNION ALL SELECT 'loads', src_row, 'total_miles', 'positive' FROM lt WHERE total_miles <= 0
  UNION ALL SELECT 'loads', src_row, 'revenue', 'required' FROM lt WHERE coalesce(raw_revenue, '') = ''
  UNION ALL SELECT 'loads', src_row, 'pickup_location', 'length' FROM lt WHERE length(pickup_location) > 255
  UNION ALL SELECT 'loads', src_row, 'dropoff_location', 'length' FROM lt WHERE length(dropoff_location) > 255
  UNION ALL SELECT 'fuel_stops', src_row, 'stop_date', 'parse' FROM ft WHERE coalesce(raw_stop_date, '') <> '' AND stop_date IS NULL
  UNION ALL SELECT 'fuel_stops', src_row, 'gallons', 'parse' FROM ft WHERE coalesce(raw_gallons, '') <> '' AND gallons IS NULL
  UNION ALL SELECT 'fuel_stops', src_row, 'total_cost', 'parse' FROM ft WHERE coalesce(raw_total_cost, '') <> '' AND total_cost IS NULL
  UNION ALL SELECT 'fuel_stops', ft.src_row, 'stop_date', 'required' FROM ft JOIN km USING (trip) WHERE coalesce(raw_stop_date, '') = ''
  UNION ALL SELECT 'fuel_stops', ft.src_row, 'gallons', 'required' FROM ft JOIN km USING (trip) WHERE coalesce(raw_gallons, '') = ''
  UNION ALL SELECT 'fuel_stops', ft.src_row, 'gallons', 'positive' FROM ft JOIN km USING (trip) WHERE gallons <= 0
  UNION ALL SELECT 'fuel_stops', ft.src_row, 'total_cost', 'required' FROM ft JOIN km USING (trip) WHERE coalesce(raw_total_cost, '') = ''
  UNION ALL SELECT 'fuel_stops', ft.src_row, 'total_cost', 'positive' FROM ft JOIN km USING (trip) WHERE total_cost <= 0
  UNION ALL SELECT 'fuel_stops', ft.src_row, 'location', 'length' FROM ft JOIN km USING (trip) WHERE length(location) > 255
  UNION ALL SELECT 'expenses', src_row, 'expense_date', 'parse' FROM et WHERE coalesce(raw_expense_date, '') <> '' AND expense_date IS NULL
  UNION ALL SELECT 'expenses', src_row, 'amount', 'parse' FROM et WHERE coalesce(raw_amount, '') <> '' AND amount IS NULL
  UNION ALL SELECT 'expenses', et.src_row, 'expense_date', 'required' FROM et JOIN km USING (trip) WHERE coalesce(raw_expense_date, '') = ''
  UNION ALL SELECT 'expenses', et.src_row, 'category', 'required' FROM et JOIN km USING (trip) WHERE coalesce(raw_category, '') = ''
  UNION ALL SELECT 'expenses', et.src_row, 'category', 'length' FROM et JOIN km USING (trip) WHERE length(category) > 100
  UNION ALL SELECT 'expenses', et.src_row, 'amount', 'required' FROM et JOIN km USING (trip) WHERE coalesce(raw_amount, '') = ''
  UNION ALL SELECT 'expenses', et.src_row, 'amount', 'non_negative' FROM et JOIN km USING (trip) WHERE amount < 0
),
child_totals AS (
  SELECT l.load_id,
    coalesce(f.n, 0)::BIGINT AS n_fuel_stops, coalesce(f.cost, 0)::DECIMAL(38,2) AS fuel_cost,
    coalesce(f.gal, 0)::DECIMAL(38,3) AS gallons,
    coalesce(e.n, 0)::BIGINT AS n_expenses, coalesce(e.amt, 0)::DECIMAL(38,2) AS other_expenses
  FROM loads l
  LEFT JOIN (SELECT load_id, count(*) AS n, sum(total_cost) AS cost, sum(gallons) AS gal FROM fuel_stops GROUP BY load_id) f USING (load_id)
  LEFT JOIN (SELECT load_id, count(*) AS n, sum(amount) AS amt FROM expenses GROUP BY load_id) e USING (load_id)
),
profit AS (
  SELECT l.load_id, l.load_date, l.pickup_location, l.dropoff_location, l.revenue, l.total_miles,
    t.fuel_cost AS total_fuel_cost, t.other_expenses AS total_other_expenses,
    (t.fuel_cost + t.other_expenses)::DECIMAL(38,2) AS total_cost,
    (l.revenue - (t.fuel_cost + t.other_expenses))::DECIMAL(38,2) AS net_profit,
    CAST(t.fuel_cost + t.other_expenses AS DOUBLE) / l.total_miles AS cost_per_mile,
    CASE WHEN t.n_fuel_stops > 0 THEN l.total_miles / CAST(t.gallons AS DOUBLE) END AS miles_per_gallon
  FROM loads l JOIN child_totals t USING (load_id)
),
-- The multiplied sums come from a literal double join, which checks the
-- closed form the Spark operator uses.
fanout_sums AS (
  SELECT l.load_id, coalesce(sum(f.total_cost), 0)::DECIMAL(38,2) AS fuel, coalesce(sum(f.gallons), 0)::DECIMAL(38,3) AS gal,
    coalesce(sum(e.amount), 0)::DECIMAL(38,2) AS other, count(f.fuel_id) AS nf
  FROM loads l LEFT JOIN fuel_stops f ON f.load_id = l.load_id LEFT JOIN expenses e ON e.load_id = l.load_id
  GROUP BY l.load_id
),
profit_fanout AS (
  SELECT l.load_id, l.load_date, l.pickup_location, l.dropoff_location, l.revenue, l.total_miles,
    s.fuel AS total_fuel_cost, s.other AS total_other_expenses,
    (s.fuel + s.other)::DECIMAL(38,2) AS total_cost,
    (l.revenue - (s.fuel + s.other))::DECIMAL(38,2) AS net_profit,
    CAST(s.fuel + s.other AS DOUBLE) / l.total_miles AS cost_per_mile,
    CASE WHEN s.nf > 0 THEN l.total_miles / CAST(s.gal AS DOUBLE) END AS miles_per_gallon
  FROM loads l JOIN fanout_sums s USING (load_id)
)
