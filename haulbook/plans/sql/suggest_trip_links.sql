, skipped AS (
  SELECT 'fuel_stops' AS table_name, src_row, trip, total_cost AS cost FROM fl WHERE parse_ok AND load_id IS NULL
  UNION ALL
  SELECT 'expenses', src_row, trip, amount FROM el WHERE parse_ok AND load_id IS NULL
),
named AS (
  SELECT trip, regexp_extract(trim(trip), '^([0-9/-]+) to ', 1) AS day_text,
    lower(trim(regexp_replace(trim(trip), '^[0-9/-]+ to ', ''))) AS place
  FROM (SELECT DISTINCT trip FROM skipped)
),
dated AS (
  SELECT trip, place,
    CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(day_text, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(day_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(day_text, '%m/%d/%Y')::DATE END AS day
  FROM named
),
best AS (
  SELECT trip, load_id, (load_date - day)::INTEGER AS days_off
  FROM dated JOIN loads ON lower(trim(dropoff_location)) = place AND abs(load_date - day) <= 1
  QUALIFY row_number() OVER (PARTITION BY trip ORDER BY abs(load_date - day), load_id DESC) = 1
)
SELECT table_name, src_row, s.trip, load_id, days_off, cost FROM skipped s LEFT JOIN best b ON s.trip = b.trip
