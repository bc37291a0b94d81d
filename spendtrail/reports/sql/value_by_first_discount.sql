WITH sales AS ($customer_sales),
bands AS (
    SELECT email, sum(revenue) AS paid, sum(units::DECIMAL(19, 3) * list_price) AS listed,
        CASE WHEN paid >= listed THEN 'none' WHEN paid >= listed * 0.8 THEN 'light' ELSE 'deep' END AS band
    FROM sales JOIN sku_catalog USING (sku)
    WHERE age = 0 AND units > 0 AND unit_price IS NOT NULL AND list_price > 0
    GROUP BY email
)
SELECT coalesce(band, 'unknown') AS discount_band, horizon_days, count(DISTINCT email) AS customers,
    (sum(revenue) FILTER (age = 0))::DOUBLE / customers AS first_day_spend,
    coalesce(sum(revenue) FILTER (age BETWEEN 1 AND horizon_days), 0)::DOUBLE / customers AS later_spend
FROM (SELECT *, unnest([30, 60, 90, 120, 150, 180, 365]) AS horizon_days FROM sales) LEFT JOIN bands USING (email)
WHERE first_day + horizon_days <= DATE '2024-07-01'
GROUP BY discount_band, horizon_days
