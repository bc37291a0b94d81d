WITH dates AS (
    SELECT partition_date, count(*) FILTER (line_no > 1 AND contains(line_text, '"')) AS quoted_lines
    FROM ($snapshot_lines)
    GROUP BY partition_date
)
SELECT 1 AS statement_no, NULL::DATE AS partition_date,
    'CREATE EXTERNAL TABLE IF NOT EXISTS customer_log (email STRING, first_order_date DATE, latest_order_date DATE, '
        || 'lifetime_spend DOUBLE, lifetime_order_cnt INT, lifetime_aov DOUBLE, '
        || array_to_string([
            format('spend_{0}_days DOUBLE, freq_{0}_days INT, aov_{0}_days DOUBLE', days)
            FOR days IN [30, 60, 90, 120, 150, 180, 365]
        ], ', ')
        || ') PARTITIONED BY (partition_date DATE) ROW FORMAT DELIMITED FIELDS TERMINATED BY '','' '
        || 'LOCATION ''snapshots/'' TBLPROPERTIES (''skip.header.line.count''=''1'')' AS statement,
    (SELECT coalesce(sum(quoted_lines), 0)::BIGINT FROM dates) AS quoted_lines
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY partition_date))::INT, partition_date,
    format('ALTER TABLE customer_log ADD IF NOT EXISTS PARTITION (partition_date = ''{}'')', partition_date::VARCHAR),
    quoted_lines
FROM dates
