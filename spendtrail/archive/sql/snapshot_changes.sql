WITH rows AS ($latest_rows),
steps AS (SELECT * FROM ($snapshot_dates) WHERE previous_date IS NOT NULL),
earlier AS (SELECT steps.partition_date AS step, rows.* FROM steps JOIN rows ON rows.partition_date = previous_date),
later AS (SELECT partition_date AS step, rows.* FROM steps JOIN rows USING (partition_date))
SELECT steps.partition_date, email, previous_date,
    CASE
        WHEN earlier.partition_date IS NULL THEN 'added'
        WHEN later.partition_date IS NULL THEN 'removed'
        WHEN earlier.latest_order_date IS DISTINCT FROM later.latest_order_date
            OR earlier.lifetime_order_cnt IS DISTINCT FROM later.lifetime_order_cnt
            OR (earlier.lifetime_spend IS NULL) <> (later.lifetime_spend IS NULL)
            OR abs(earlier.lifetime_spend - later.lifetime_spend) > 0.001 THEN 'changed'
    END AS change_kind,
    earlier.latest_order_date AS old_latest_date, later.latest_order_date AS new_latest_date,
    earlier.lifetime_order_cnt AS old_orders, later.lifetime_order_cnt AS new_orders,
    earlier.lifetime_spend AS old_spend, later.lifetime_spend AS new_spend
FROM earlier FULL JOIN later USING (step, email) JOIN steps ON steps.partition_date = step
WHERE change_kind IS NOT NULL
