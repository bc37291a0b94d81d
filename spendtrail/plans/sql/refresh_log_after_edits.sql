WITH winners AS ($winning_edits),
affected AS (
    SELECT email FROM order_lines WHERE line_id IN (SELECT line_id FROM winners)
    UNION
    SELECT email FROM winners WHERE edit_kind = 'upsert'
),
merged AS ($merge_line_edits),
edited_log AS (WITH order_lines AS (SELECT * FROM merged) SELECT * FROM ($customer_log))
SELECT affected.email,
    CASE
        WHEN edited_log.email IS NULL THEN 'delete'
        WHEN affected.email IN (SELECT email FROM order_lines) THEN 'update'
        ELSE 'insert'
    END AS change_kind,
    edited_log.* EXCLUDE (email)
FROM affected LEFT JOIN edited_log ON edited_log.email = affected.email
WHERE affected.email <> ''
