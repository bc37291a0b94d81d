WITH active AS (
    SELECT email, date_trunc('month', day) AS month, date_trunc('month', first_day) AS first_month,
        sum(revenue) AS spend
    FROM ($customer_sales)
    WHERE day IS NOT NULL
    GROUP BY ALL
),
states AS (
    SELECT month, coalesce(spend, previous_spend) AS amount,
        CASE
            WHEN spend IS NULL THEN 'lapsed'
            WHEN month = first_month THEN 'new'
            WHEN previous_spend IS NULL THEN 'reactivated'
            ELSE 'retained'
        END AS state
    FROM active
    FULL JOIN (SELECT email, month + INTERVAL 1 MONTH AS month, spend AS previous_spend FROM active)
        USING (email, month)
)
SELECT strftime(month, '%Y-%m') AS order_month,
    count(*) FILTER (state = 'new') AS new_customers,
    count(*) FILTER (state = 'retained') AS retained_customers,
    count(*) FILTER (state = 'reactivated') AS reactivated_customers,
    count(*) FILTER (state = 'lapsed') AS lapsed_customers,
    coalesce(sum(amount) FILTER (state = 'new'), 0)::DOUBLE AS new_revenue,
    coalesce(sum(amount) FILTER (state = 'retained'), 0)::DOUBLE AS retained_revenue,
    coalesce(sum(amount) FILTER (state = 'reactivated'), 0)::DOUBLE AS reactivated_revenue,
    coalesce(sum(amount) FILTER (state = 'lapsed'), 0)::DOUBLE AS lapsed_revenue
FROM states
GROUP BY month
