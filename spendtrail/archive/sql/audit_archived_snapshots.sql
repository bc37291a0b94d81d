WITH rows AS ($typed_rows),
checked AS (
    SELECT partition_date, email, count(email) OVER (PARTITION BY partition_date, email) > 1 AS repeated,
        first_order_date > latest_order_date AS reversed,
        (spend_30_days IS NOT NULL) <> (first_order_date + 30 <= partition_date + 1)
        OR (spend_60_days IS NOT NULL) <> (first_order_date + 60 <= partition_date + 1)
        OR (spend_90_days IS NOT NULL) <> (first_order_date + 90 <= partition_date + 1)
        OR (spend_120_days IS NOT NULL) <> (first_order_date + 120 <= partition_date + 1)
        OR (spend_150_days IS NOT NULL) <> (first_order_date + 150 <= partition_date + 1)
        OR (spend_180_days IS NOT NULL) <> (first_order_date + 180 <= partition_date + 1)
        OR (spend_365_days IS NOT NULL) <> (first_order_date + 365 <= partition_date + 1) AS untimely,
        freq_60_days < freq_30_days
        OR freq_90_days < freq_60_days
        OR freq_120_days < freq_90_days
        OR freq_150_days < freq_120_days
        OR freq_180_days < freq_150_days
        OR freq_365_days < freq_180_days AS falling,
        abs(lifetime_aov * lifetime_order_cnt - lifetime_spend) > 0.001
        OR abs(aov_30_days * freq_30_days - spend_30_days) > 0.001
        OR abs(aov_60_days * freq_60_days - spend_60_days) > 0.001
        OR abs(aov_90_days * freq_90_days - spend_90_days) > 0.001
        OR abs(aov_120_days * freq_120_days - spend_120_days) > 0.001
        OR abs(aov_150_days * freq_150_days - spend_150_days) > 0.001
        OR abs(aov_180_days * freq_180_days - spend_180_days) > 0.001
        OR abs(aov_365_days * freq_365_days - spend_365_days) > 0.001 AS inconsistent
    FROM rows
),
counted AS (
    SELECT partition_date, count(*) AS typed_rows, count(DISTINCT email) FILTER (repeated) AS repeated_emails,
        count(*) FILTER (email IS NULL) AS no_email, count(*) FILTER (reversed) AS dates_reversed,
        count(*) FILTER (untimely) AS wrong_maturity, count(*) FILTER (falling) AS falling_counts,
        count(*) FILTER (inconsistent) AS wrong_aov
    FROM checked
    GROUP BY partition_date
),
dates AS (SELECT partition_date, count(*) FILTER (line_no > 1) AS data_lines FROM ($snapshot_lines) GROUP BY ALL)
SELECT partition_date, coalesce(typed_rows, 0) AS typed_rows, data_lines - coalesce(typed_rows, 0) AS bad_lines,
    coalesce(repeated_emails, 0) AS repeated_emails, coalesce(no_email, 0) AS no_email,
    coalesce(dates_reversed, 0) AS dates_reversed, coalesce(wrong_maturity, 0) AS wrong_maturity,
    coalesce(falling_counts, 0) AS falling_counts, coalesce(wrong_aov, 0) AS wrong_aov
FROM dates LEFT JOIN counted USING (partition_date)
