WITH entries AS (
    SELECT email, sku
    FROM ($customer_sales)
    WHERE age = 0
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY revenue DESC, sku NULLS LAST) = 1
)
SELECT coalesce(category, 'unknown') AS category, horizon_days, count(*) AS customers,
    sum(spend)::DOUBLE / count(*) AS spend_per_customer, count(*) FILTER (orders >= 2) / count(*) AS repeat_rate
FROM ($horizon_values) JOIN entries USING (email) LEFT JOIN sku_catalog USING (sku)
WHERE mature
GROUP BY ALL
