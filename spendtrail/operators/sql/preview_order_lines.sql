SELECT * FROM order_lines ORDER BY ALL NULLS FIRST LIMIT 3
