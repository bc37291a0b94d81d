WITH purchases AS (
    SELECT DISTINCT sku, email, day FROM ($customer_sales) WHERE sku <> '' AND day IS NOT NULL AND units > 0
)
SELECT sku, count(DISTINCT email) AS buyers, count(DISTINCT email) FILTER (gap IS NOT NULL) AS repeat_buyers,
    count(gap) AS gap_count, sum(gap)::DOUBLE / count(gap) AS mean_gap_days,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap_days,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) * 9 + 9) // 10] AS p90_gap_days
FROM (SELECT *, (day - lag(day) OVER (PARTITION BY sku, email ORDER BY day))::INT AS gap FROM purchases)
GROUP BY sku
