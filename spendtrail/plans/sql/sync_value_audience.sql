WITH exports (export_no, cutoff) AS (VALUES (1, TIMESTAMP '2024-06-01'), (2, TIMESTAMP 'infinity')),
spenders AS (
    SELECT export_no, cutoff, lower(trim(email, ' ')) AS folded, sum(revenue) AS spend
    FROM ($typed_sales) JOIN exports ON loaded_at < cutoff
    WHERE contains(email, '@')
    GROUP BY ALL
),
members AS (
    SELECT folded, max(spend) FILTER (export_no = 1) AS old_spend, max(spend) FILTER (export_no = 2) AS new_spend
    FROM spenders
    WHERE spend > 0
        AND NOT EXISTS (FROM erasure_requests WHERE lower(trim(email, ' ')) = folded AND requested_at < cutoff)
    GROUP BY folded
)
SELECT sha256(folded) AS email_hash,
    CASE WHEN old_spend IS NULL THEN 'add' WHEN new_spend IS NULL THEN 'remove' ELSE 'update' END AS action,
    new_spend::DOUBLE AS spend
FROM members
WHERE old_spend IS DISTINCT FROM new_spend
