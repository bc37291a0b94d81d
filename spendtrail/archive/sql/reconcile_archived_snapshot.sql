WITH archived AS (SELECT * FROM ($latest_rows) WHERE partition_date = DATE '2024-06-30'),
rebuilt AS (
    SELECT email, min(order_date) AS first_date, coalesce(sum(quantity * price), 0)::DOUBLE AS spend,
        count(DISTINCT order_id)::INT AS orders
    FROM ($ingest_outlet_exports)
    WHERE email IS NOT NULL AND order_date <= DATE '2024-06-30'
    GROUP BY email
)
SELECT coalesce(archived.email, rebuilt.email) AS email,
    CASE
        WHEN rebuilt.email IS NULL THEN 'only_archived'
        WHEN archived.email IS NULL THEN 'only_rebuilt'
        WHEN first_order_date IS DISTINCT FROM first_date OR lifetime_order_cnt IS DISTINCT FROM orders
            OR lifetime_spend IS NULL OR abs(lifetime_spend - spend) > 0.001 THEN 'differs'
    END AS verdict,
    first_order_date AS archived_first_date, first_date AS rebuilt_first_date,
    lifetime_spend AS archived_spend, spend AS rebuilt_spend,
    lifetime_order_cnt AS archived_orders, orders AS rebuilt_orders
FROM archived FULL JOIN rebuilt ON archived.email = rebuilt.email
WHERE verdict IS NOT NULL
