WITH rows AS (
    SELECT email, partition_date, struct_pack(*COLUMNS(* EXCLUDE (email, partition_date))) AS content
    FROM ($latest_rows)
),
runs AS (
    SELECT *, date_no - row_number() OVER (PARTITION BY email, content ORDER BY date_no) AS run
    FROM rows JOIN ($snapshot_dates) USING (partition_date)
),
versions AS (
    SELECT email, min(partition_date) AS valid_from, last(next_date ORDER BY date_no) AS valid_to,
        count(*)::INT AS snapshot_count, content
    FROM runs
    GROUP BY email, content, run
)
SELECT * EXCLUDE (content), unnest(content) FROM versions
