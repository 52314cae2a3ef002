SELECT table_name, column_name, rule, count(*)::BIGINT AS violations, min(src_row) AS first_src_row
FROM violations GROUP BY 1, 2, 3
