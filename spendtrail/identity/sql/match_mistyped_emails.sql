-- Two addresses are one slip apart if they become equal when a gap replaces one character or is inserted.
WITH addresses AS (
    SELECT lower(trim(email, ' ')) AS address, count(*) AS row_count
    FROM order_lines
    WHERE email LIKE '%@%'
    GROUP BY address
),
places AS (SELECT *, unnest(generate_series(0, length(address))) AS place FROM addresses),
gaps AS (
    SELECT address, row_count, left(address, place) AS head, substr(address, place + 1) AS tail FROM places
    UNION ALL
    SELECT address, row_count, left(address, place), substr(address, place + 2)
    FROM places
    WHERE place < length(address)
)
SELECT DISTINCT a.address AS email_a, b.address AS email_b, a.row_count AS rows_a, b.row_count AS rows_b,
    if(a.row_count >= b.row_count, a.address, b.address) AS likely_email
FROM gaps AS a JOIN gaps AS b ON a.head = b.head AND a.tail = b.tail AND a.address < b.address
