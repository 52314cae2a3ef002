-- The LOW, AVG and HIGH picks over the per-load rows named prof.
ranked AS (
  SELECT *, row_number() OVER (ORDER BY net_profit, load_id) AS r, count(*) OVER () AS n FROM prof
),
ends AS (
  SELECT max(CASE WHEN r = 1 THEN load_id END) AS low_id, max(CASE WHEN r = n THEN load_id END) AS high_id,
    greatest(max(n) - 2, 0) AS c,
    sum(net_profit) - max(CASE WHEN r = 1 THEN net_profit END) - max(CASE WHEN r = n THEN net_profit END) AS s
  FROM ranked
),
avg_pick AS (
  SELECT p.load_id FROM ranked p, ends
  WHERE p.load_id <> ends.low_id AND p.load_id <> ends.high_id
  ORDER BY abs(CAST(p.net_profit * 100 AS HUGEINT) * ends.c - CAST(ends.s * 100 AS HUGEINT)), p.net_profit, p.load_id
  LIMIT 1
),
picks AS (
  SELECT low_id AS load_id, 1 AS rank FROM ends WHERE low_id IS NOT NULL
  UNION ALL SELECT coalesce((SELECT load_id FROM avg_pick), low_id), 2 FROM ends WHERE low_id IS NOT NULL
  UNION ALL SELECT high_id, 3 FROM ends WHERE high_id IS NOT NULL
),
roles AS (
  SELECT load_id, ['LOW', 'AVG', 'HIGH'][max(rank)] AS role, min(rank) AS first_pick FROM picks GROUP BY load_id
)
