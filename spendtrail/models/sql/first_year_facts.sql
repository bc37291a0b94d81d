SELECT email,
    CASE
        WHEN first_day < DATE '2023-01-01' THEN 'train'
        WHEN first_day + 365 <= DATE '2024-07-01' THEN 'test'
        ELSE 'score'
    END AS data_split,
    (max(spend) FILTER (horizon_days = 30))::DOUBLE AS spend_30_days,
    (max(spend) FILTER (horizon_days = 365))::DOUBLE AS spend_365_days
FROM ($horizon_values)
WHERE mature
GROUP BY email, first_day
