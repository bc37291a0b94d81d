WITH customers AS (SELECT list(day ORDER BY day) AS days FROM ($purchase_days) GROUP BY email),
waits AS (
    SELECT year(days[1])::INT AS first_year, (coalesce(days[2], DATE '2024-07-01') - days[1])::INT AS wait_days,
        count(days[2]) AS repeated, count(*) - count(days[2]) AS censored
    FROM customers
    GROUP BY first_year, wait_days
),
risks AS (
    SELECT first_year, wait_days,
        (sum(repeated + censored) OVER (PARTITION BY first_year ORDER BY wait_days DESC))::BIGINT AS at_risk,
        repeated, censored
    FROM waits
)
SELECT *, product(1 - repeated / at_risk) OVER (PARTITION BY first_year ORDER BY wait_days) AS survival FROM risks
