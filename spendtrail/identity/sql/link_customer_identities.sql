WITH RECURSIVE links AS (
    SELECT unnest([old_email, new_email]) AS here, unnest([new_email, old_email]) AS there
    FROM email_changes
    WHERE old_email <> '' AND new_email <> ''
),
own AS (SELECT email AS address, min(day) AS first_day, sum(revenue) AS spend FROM ($customer_sales) GROUP BY email),
reachable (email, address) AS (
    SELECT address, address FROM own
    UNION
    SELECT email, there FROM reachable JOIN links ON here = address
)
SELECT email, min(address) AS person_email, count(*) AS address_count, min(first_day) AS person_first_date,
    sum(spend)::DOUBLE AS person_spend
FROM reachable LEFT JOIN own USING (address)
GROUP BY email
