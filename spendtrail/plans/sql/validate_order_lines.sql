SELECT line_id, order_id, email, order_date, quantity, price,
    concat_ws(
        ',',
        CASE WHEN order_date <> '' AND day IS NULL THEN 'order_date' END,
        CASE WHEN quantity <> '' AND units IS NULL THEN 'quantity' END,
        CASE WHEN price <> '' AND unit_price IS NULL THEN 'price' END
    ) AS faults
FROM ($typed_sales)
WHERE faults <> ''
