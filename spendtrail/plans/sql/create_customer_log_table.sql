WITH counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM ($publish_daily_customer_log)) ON COLUMNS(*))
SELECT column_no::INT AS column_no, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
    column_name = 'partition_date' AS is_partition, counts.value AS filled_rows
FROM (SELECT *, row_number() OVER () AS column_no FROM (DESCRIBE $publish_daily_customer_log))
JOIN counts ON counts.name = column_name
