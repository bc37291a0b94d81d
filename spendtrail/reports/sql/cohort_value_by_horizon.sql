WITH cells AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort, horizon_days, count(*) AS customers,
        count(*) FILTER (mature) AS mature_customers, coalesce(sum(spend) FILTER (mature), 0)::DOUBLE AS spend,
        coalesce(sum(orders) FILTER (mature), 0)::BIGINT AS order_count,
        count(*) FILTER (mature AND orders >= 2) AS repeaters
    FROM ($horizon_values)
    GROUP BY cohort, horizon_days
)
SELECT * EXCLUDE (repeaters), spend / nullif(mature_customers, 0) AS spend_per_customer,
    spend / nullif(order_count, 0) AS aov, repeaters / nullif(mature_customers, 0) AS repeat_rate
FROM cells
