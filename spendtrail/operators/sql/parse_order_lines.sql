SELECT line_id, day AS order_day, strftime(day, '%Y-%W') AS week, (units * unit_price)::DOUBLE AS product_rev
FROM ($typed_sales)
