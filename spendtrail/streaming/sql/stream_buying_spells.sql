WITH days AS (
    SELECT email, day, count(*) AS lines, sum(revenue) AS amount,
        day - lag(day) OVER (PARTITION BY email ORDER BY day) AS gap
    FROM ($customer_sales)
    WHERE day IS NOT NULL
    GROUP BY email, day
)
SELECT email, min(day) AS start_date, max(day) AS end_date, sum(lines)::BIGINT AS line_count,
    sum(amount)::DOUBLE AS spend, DATE '2024-07-01' - max(day) > 60 AS lapsed
FROM (SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY email ORDER BY day) AS spell FROM days)
GROUP BY email, spell
