WITH RECURSIVE loaded AS ($typed_sales),
deduplicated AS (SELECT DISTINCT * EXCLUDE (sku_name, loaded_at) FROM loaded),
merged AS (WITH order_lines AS (SELECT * FROM deduplicated) SELECT * FROM ($merge_line_edits)),
edited AS (WITH order_lines AS (SELECT * FROM merged) SELECT * FROM ($typed_sales)),
validated AS (
    SELECT * FROM edited
    WHERE (order_date <> '' AND day IS NULL OR quantity <> '' AND units IS NULL OR price <> '' AND unit_price IS NULL)
        IS NOT TRUE
),
forwards AS ($email_forwards),
walks (email, reached) AS (
    SELECT * FROM forwards UNION ALL SELECT email, new_email FROM walks JOIN forwards ON old_email = reached
),
readdressed AS (
    SELECT email AS former, coalesce(reached, email) AS email, revenue
    FROM validated LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT old_email FROM forwards)) USING (email)
),
forgotten AS (SELECT lower(trim(email, ' ')) AS folded FROM erasure_requests WHERE folded <> ''),
erased AS (
    SELECT revenue,
        if(lower(trim(former, ' ')) IN (FROM forgotten) OR lower(trim(email, ' ')) IN (FROM forgotten), NULL, email) AS email
    FROM readdressed
),
staged AS (
    SELECT 1 AS stage_no, email, revenue FROM loaded
    UNION ALL SELECT 2, email, revenue FROM deduplicated
    UNION ALL SELECT 3, email, revenue FROM edited
    UNION ALL SELECT 4, email, revenue FROM validated
    UNION ALL SELECT 5, email, revenue FROM readdressed
    UNION ALL SELECT 6, email, revenue FROM erased
    UNION ALL SELECT 7, email, sum(revenue) FROM erased WHERE email <> '' GROUP BY email
),
stages (stage_no, stage) AS (
    VALUES (1, 'loaded'), (2, 'deduplicated'), (3, 'edited'), (4, 'validated'), (5, 'readdressed'), (6, 'erased'),
        (7, 'published')
)
SELECT stage_no, stage, count(revenue) AS row_count, count(DISTINCT nullif(email, '')) AS customers,
    coalesce(sum(revenue) FILTER (email <> ''), 0)::DOUBLE AS customer_spend,
    coalesce(sum(revenue) FILTER (coalesce(email, '') = ''), 0)::DOUBLE AS anonymous_spend
FROM stages LEFT JOIN staged USING (stage_no)
GROUP BY ALL
