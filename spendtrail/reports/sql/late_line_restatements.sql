WITH on_time AS (SELECT * FROM order_lines WHERE loaded_at < TIMESTAMP '2024-07-01'),
published AS (WITH order_lines AS (SELECT * FROM on_time) SELECT * FROM ($horizon_values)),
restated AS ($horizon_values)
SELECT email, horizon_days, published.first_day AS old_first_date, restated.first_day AS new_first_date,
    published.spend::DOUBLE AS old_spend, restated.spend::DOUBLE AS new_spend,
    published.orders::INT AS old_orders, restated.orders::INT AS new_orders
FROM published JOIN restated USING (email, horizon_days)
WHERE published.mature
    AND (published.first_day, published.spend, published.orders)
        <> (restated.first_day, restated.spend, restated.orders)
