-- The values are found by iterating the defining equation until the discount has made the rest negligible.
WITH RECURSIVE months AS (
    SELECT email, year(day) * 12 + month(day) AS month, sum(revenue) AS spend
    FROM ($customer_sales)
    WHERE day < DATE '2024-07-01'
    GROUP BY ALL
),
grid AS (SELECT email, unnest(generate_series(min(month), 2024 * 12 + 6)) AS month FROM months GROUP BY email),
observed AS (
    SELECT month, least(month - max(if(spend IS NULL, NULL, month)) OVER own, 12)::INT AS months_idle,
        lead(spend) OVER own AS next_spend
    FROM grid LEFT JOIN months USING (email, month)
    WINDOW own AS (PARTITION BY email ORDER BY month)
),
states AS MATERIALIZED (
    SELECT months_idle, count(*) AS observations, count(next_spend) / count(*) AS buy_rate,
        coalesce(sum(next_spend), 0)::DOUBLE / count(*) AS next_revenue
    FROM observed
    WHERE month <= 2024 * 12 + 5
    GROUP BY months_idle
),
iterations (step, chain, worth) AS (
    SELECT 0, list(states ORDER BY months_idle), []::DOUBLE[] FROM states
    UNION ALL
    SELECT step + 1, chain, list_transform(chain, lambda state: state.next_revenue + 0.99 * (
        state.buy_rate * coalesce(worth[1], 0)
        + (1 - state.buy_rate) * coalesce(worth[least(state.months_idle + 1, 12) + 1], 0)
    ))
    FROM iterations
    WHERE step < 3000
)
SELECT *, (SELECT worth FROM iterations WHERE step = 3000)[months_idle + 1] AS future_value FROM states
