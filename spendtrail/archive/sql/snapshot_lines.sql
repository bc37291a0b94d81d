-- The lines of log_archive's snapshot files, with their fields and partition date.
WITH text_lines AS (SELECT * FROM log_archive)
SELECT *,
    try_cast(regexp_extract(
        file_path, '^snapshots/partition_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[A-Za-z][A-Za-z0-9_-]*[.]csv\z', 1
    ) AS DATE) AS partition_date
FROM ($csv_lines)
WHERE year(partition_date) > 0
