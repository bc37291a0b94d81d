SELECT fields[1] AS email, dates[2] AS first_order_date, dates[3] AS latest_order_date,
    numbers[4] AS lifetime_spend, counts[5] AS lifetime_order_cnt, numbers[6] AS lifetime_aov,
    numbers[7] AS spend_30_days, counts[8] AS freq_30_days, numbers[9] AS aov_30_days,
    numbers[10] AS spend_60_days, counts[11] AS freq_60_days, numbers[12] AS aov_60_days,
    numbers[13] AS spend_90_days, counts[14] AS freq_90_days, numbers[15] AS aov_90_days,
    numbers[16] AS spend_120_days, counts[17] AS freq_120_days, numbers[18] AS aov_120_days,
    numbers[19] AS spend_150_days, counts[20] AS freq_150_days, numbers[21] AS aov_150_days,
    numbers[22] AS spend_180_days, counts[23] AS freq_180_days, numbers[24] AS aov_180_days,
    numbers[25] AS spend_365_days, counts[26] AS freq_365_days, numbers[27] AS aov_365_days,
    partition_date, file_path, line_no
FROM (
    SELECT *,
        list_transform(fields, lambda cell:
            CASE WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell NOT LIKE '0000%'
                THEN try_cast(cell AS DATE) END) AS dates,
        list_transform(fields, lambda cell:
            CASE WHEN regexp_full_match(cell, $number_pattern) AND isfinite(try_cast(cell AS DOUBLE))
                THEN try_cast(cell AS DOUBLE) END) AS numbers,
        list_transform(numbers, lambda n: CASE WHEN n = floor(n) THEN try_cast(n AS INT) END) AS counts
    FROM ($snapshot_lines)
    WHERE line_no > 1 AND len(fields) = 27
)
