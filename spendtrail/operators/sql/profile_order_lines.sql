SELECT count(*) AS row_count, count(line_id) AS filled_line_id, count(order_id) AS filled_order_id,
    count(email) AS filled_email, count(order_date) AS filled_order_date, count(quantity) AS filled_quantity,
    count(price) AS filled_price, count(sku) AS filled_sku, count(sku_name) AS filled_sku_name,
    count(loaded_at) AS filled_loaded_at, count(*) - count(order_date) AS null_dates,
    count(*) - count(day) AS undated_rows, min(day) AS min_date, max(day) AS max_date
FROM ($typed_sales)
