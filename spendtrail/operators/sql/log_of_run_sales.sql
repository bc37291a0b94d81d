-- The customer log for each run date of run_sales(run_date, email, order_id, day, revenue).
SELECT email, min(day) AS first_order_date, max(day) AS latest_order_date,
    sum(revenue)::DOUBLE AS lifetime_spend,
    count(DISTINCT order_id)::INT AS lifetime_order_cnt,
    lifetime_spend / nullif(lifetime_order_cnt, 0) AS lifetime_aov,
    (sum(revenue) FILTER (age <= 30 AND tenure >= 30))::DOUBLE AS spend_30_days,
    if(max(tenure) >= 30, count(DISTINCT order_id) FILTER (age <= 30), NULL)::INT AS freq_30_days,
    spend_30_days / nullif(freq_30_days, 0) AS aov_30_days,
    (sum(revenue) FILTER (age <= 60 AND tenure >= 60))::DOUBLE AS spend_60_days,
    if(max(tenure) >= 60, count(DISTINCT order_id) FILTER (age <= 60), NULL)::INT AS freq_60_days,
    spend_60_days / nullif(freq_60_days, 0) AS aov_60_days,
    (sum(revenue) FILTER (age <= 90 AND tenure >= 90))::DOUBLE AS spend_90_days,
    if(max(tenure) >= 90, count(DISTINCT order_id) FILTER (age <= 90), NULL)::INT AS freq_90_days,
    spend_90_days / nullif(freq_90_days, 0) AS aov_90_days,
    (sum(revenue) FILTER (age <= 120 AND tenure >= 120))::DOUBLE AS spend_120_days,
    if(max(tenure) >= 120, count(DISTINCT order_id) FILTER (age <= 120), NULL)::INT AS freq_120_days,
    spend_120_days / nullif(freq_120_days, 0) AS aov_120_days,
    (sum(revenue) FILTER (age <= 150 AND tenure >= 150))::DOUBLE AS spend_150_days,
    if(max(tenure) >= 150, count(DISTINCT order_id) FILTER (age <= 150), NULL)::INT AS freq_150_days,
    spend_150_days / nullif(freq_150_days, 0) AS aov_150_days,
    (sum(revenue) FILTER (age <= 180 AND tenure >= 180))::DOUBLE AS spend_180_days,
    if(max(tenure) >= 180, count(DISTINCT order_id) FILTER (age <= 180), NULL)::INT AS freq_180_days,
    spend_180_days / nullif(freq_180_days, 0) AS aov_180_days,
    (sum(revenue) FILTER (age <= 365 AND tenure >= 365))::DOUBLE AS spend_365_days,
    if(max(tenure) >= 365, count(DISTINCT order_id) FILTER (age <= 365), NULL)::INT AS freq_365_days,
    spend_365_days / nullif(freq_365_days, 0) AS aov_365_days,
    run_date - 1 AS partition_date
FROM (
    SELECT *, min(day) OVER (PARTITION BY run_date, email) AS won_on, day - won_on AS age, run_date - won_on AS tenure
    FROM (SELECT run_date, email, order_id, day, revenue FROM run_sales WHERE email <> '')
)
GROUP BY run_date, email
