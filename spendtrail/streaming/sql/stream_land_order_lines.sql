SELECT line_id, order_id, email, day AS order_date, units AS quantity, unit_price AS price, sku,
    coalesce(strftime(day, '%Y-%m'), 'unknown') AS order_month
FROM (SELECT DISTINCT * EXCLUDE (sku_name, loaded_at) FROM ($typed_sales))
