WITH customers AS (
    SELECT sum(revenue) FILTER (age <= 30) AS early, sum(revenue) FILTER (age <= 365) AS late, count(*) OVER () AS n
    FROM ($customer_sales)
    WHERE first_day + 365 <= DATE '2024-07-01'
    GROUP BY email
),
tiers AS (
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY early) - 1) // n)::INT AS tier_30,
        (1 + 5 * (rank() OVER (ORDER BY late) - 1) // n)::INT AS tier_365
    FROM customers
)
SELECT tier_30, tier_365, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY tier_30) AS share_of_tier_30,
    sum(early)::DOUBLE / count(*) AS avg_spend_30_days, sum(late)::DOUBLE / count(*) AS avg_spend_365_days
FROM tiers
GROUP BY tier_30, tier_365
