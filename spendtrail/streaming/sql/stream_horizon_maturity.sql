-- A notice can only fall due when a row becomes known or when a row's day is N days old, so those dates are tried.
WITH sales AS (
    SELECT email, order_id, day, loaded_at::DATE + 1 AS known_on, revenue FROM ($customer_sales) WHERE day IS NOT NULL
),
knowledge AS (
    SELECT DISTINCT email, known_on, min(day) OVER (PARTITION BY email ORDER BY known_on) AS first_order_date FROM sales
),
tried AS (
    SELECT DISTINCT email, horizon_days, unnest([known_on, day + horizon_days]) AS notice_date
    FROM (SELECT *, unnest([30, 60, 90, 120, 150, 180, 365]) AS horizon_days FROM sales)
),
notices AS (
    SELECT tried.*, first_order_date
    FROM tried ASOF JOIN knowledge ON knowledge.email = tried.email AND notice_date >= known_on
    WHERE first_order_date + horizon_days <= notice_date AND notice_date <= DATE '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY tried.email, horizon_days ORDER BY notice_date) = 1
)
SELECT notices.*, sum(revenue)::DOUBLE AS spend, count(DISTINCT order_id)::INT AS order_count
FROM notices JOIN sales USING (email)
WHERE known_on <= notice_date AND day - first_order_date <= horizon_days
GROUP BY ALL
