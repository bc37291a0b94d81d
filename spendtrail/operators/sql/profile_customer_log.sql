SELECT count(DISTINCT email) AS row_count,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE $customer_log)) AS column_names
FROM order_lines
WHERE email <> ''
