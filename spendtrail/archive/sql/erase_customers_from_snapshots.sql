WITH requested AS (SELECT lower(trim(email, ' ')) AS email FROM erasure_requests WHERE trim(email, ' ') <> '')
SELECT partition_date, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
    count(*) FILTER (NOT erased) AS rows_after, coalesce(sum(lifetime_spend) FILTER (NOT erased), 0) AS spend_after
FROM (SELECT *, coalesce(lower(trim(email, ' ')) IN (SELECT email FROM requested), false) AS erased FROM ($typed_rows))
GROUP BY partition_date
