WITH habits AS (
    SELECT email, count(*)::INT AS purchase_days, max(day) AS last_purchase_date,
        median(gap)::DOUBLE AS median_gap_days, (DATE '2024-07-01' - max(day))::INT AS silent_days
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY email ORDER BY day) AS gap FROM ($purchase_days))
    GROUP BY email
),
spends AS (
    SELECT email, sum(revenue)::DOUBLE AS spend FROM ($customer_sales) WHERE day < DATE '2024-07-01' GROUP BY email
)
SELECT * FROM habits JOIN spends USING (email) WHERE purchase_days >= 3 AND silent_days > 2 * median_gap_days
