WITH mature AS (
    SELECT *, lag(spend) OVER (PARTITION BY email ORDER BY horizon_days) AS shorter_spend
    FROM ($horizon_values)
    WHERE mature
),
factors AS (
    SELECT horizon_days AS longer,
        if(sum(shorter_spend) > 0, sum(spend)::DOUBLE / sum(shorter_spend)::DOUBLE, 1) AS factor
    FROM mature
    GROUP BY horizon_days
),
longest AS (SELECT * FROM mature QUALIFY horizon_days = max(horizon_days) OVER (PARTITION BY email)),
projected AS (
    SELECT email, first_day, horizon_days, spend, spend::DOUBLE * coalesce(product(factor), 1) AS projection
    FROM longest LEFT JOIN factors ON longer > horizon_days
    GROUP BY email, first_day, horizon_days, spend
)
SELECT strftime(first_day, '%Y-%m') AS cohort, count(*) AS customers,
    count(*) FILTER (horizon_days = 365) AS complete_customers,
    sum(spend)::DOUBLE / count(*) AS observed_per_customer, avg(projection) AS projected_per_customer
FROM projected
GROUP BY cohort
