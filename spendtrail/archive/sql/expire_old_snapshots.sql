WITH dates AS (SELECT partition_date, count(*) AS rows_before FROM ($typed_rows) GROUP BY partition_date),
judged AS (
    SELECT *, CASE
        WHEN partition_date >= DATE '2024-07-01' - 3 THEN 'recent'
        WHEN partition_date = max(partition_date) OVER (PARTITION BY year(partition_date), quarter(partition_date))
            THEN 'period_end'
        ELSE 'expired'
    END AS verdict
    FROM dates
)
SELECT partition_date, verdict, rows_before, if(verdict = 'expired', 0, rows_before) AS rows_after,
    verdict <> 'expired' AS registered
FROM judged
